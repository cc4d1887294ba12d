"""Salted two-phase top-k equals a brute-force ranking, even with one hot group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickwork.operators.topk import top_k_per_group


def test_top_k_matches_brute_force_with_a_hot_group_and_ties(spark):
    rnd = random.Random(7)
    rows = [("hot", f"S{i:04d}", float(rnd.randint(0, 50))) for i in range(3000)]
    rows += [(f"g{j}", f"S{i:04d}", float(rnd.randint(0, 5))) for j in range(5) for i in range(7)]
    rows += [("tiny", "S0001", None)]
    df = spark.createDataFrame(rows, "grp string, symbol string, value double")
    got = top_k_per_group(df, ["grp"], [F.desc_nulls_last("value"), F.asc("symbol")], 5,
                          salt_col="symbol", buckets=8)
    actual = sorted((r["grp"], r["position"], r["symbol"]) for r in got.collect())
    expected = []
    for grp in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == grp]
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
        expected += [(grp, i + 1, r[1]) for i, r in enumerate(members[:5])]
    assert actual == sorted(expected)
