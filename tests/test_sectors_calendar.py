"""Hand-computed sector day, calendar, universe lists and audit cases."""

from __future__ import annotations

import pytest

from tests.builders import D, raw_frame, raw_row
from tickwork import schemas
from tickwork.operators import quality, sectors, universe

DAY = D(2024, 2, 1)


def _enriched(spark, rows):
    return spark.createDataFrame(
        [(sym, DAY, ret, 100.0, 10.0, 10, sector, "large_cap") for sym, ret, sector in rows],
        "symbol string, trade_date date, daily_return double, dollar_volume double, "
        "close_price double, volume long, sector string, market_cap_bucket string")


def test_sector_day_with_null_sector_ties_and_null_returns(spark):
    rows = [("A1", 0.03, "A"), ("N1", 0.03, None), ("B1", 0.02, "B"), ("B2", -0.01, "B"),
            ("B3", None, "B"), ("C1", 0.0, "C"), ("D1", None, "D")]
    perf = {r["sector"]: r for r in sectors.sector_performance(_enriched(spark, rows)).collect()}
    assert (perf["A"]["num_stocks"], perf["A"]["breadth_pct"], perf["A"]["daily_rank"]) == (1, 100.0, 1)
    assert perf[None]["daily_rank"] == 1 and perf[None]["sector_return"] == pytest.approx(0.03)
    b = perf["B"]
    assert b["num_stocks"] == 3 and b["sector_return"] == pytest.approx(0.005)
    assert b["sector_vol"] == pytest.approx(0.021213, abs=1e-6)
    assert (b["gainers"], b["losers"], b["breadth_pct"], b["daily_rank"]) == (1, 1, 33.3, 3)
    assert (perf["C"]["gainers"], perf["C"]["losers"], perf["C"]["breadth_pct"]) == (0, 0, 0.0)
    assert perf["C"]["daily_rank"] == 4
    assert perf["D"]["sector_return"] is None and perf["D"]["daily_rank"] == 5
    assert perf["A"]["sector_vol"] is None


def test_duplicate_dimension_rows_inflate_gainers_not_num_stocks(spark):
    staged = spark.createDataFrame(
        [("X", DAY, 0.01, 1.0, 1.0, 1)],
        "symbol string, trade_date date, daily_return double, dollar_volume double, "
        "close_price double, volume long")
    meta = spark.createDataFrame([("X", "Tech", "mid_cap"), ("X", "Tech", "mid_cap")],
                                 schemas.SYMBOL_META)
    perf = sectors.sector_performance(sectors.sector_enrichment(staged, meta)).first()
    assert perf["num_stocks"] == 1 and perf["gainers"] == 2


def test_universe_split_positions_and_versions(spark):
    lists = spark.createDataFrame([
        (1, "shard-a", D(2024, 1, 1), "  AAA , BBB,,  aaa ,AAA "),
        (2, "shard-a", D(2024, 1, 10), "CCC"),
        (3, "shard-b", D(2024, 1, 5), " BBB , DDD "),
    ], schemas.UNIVERSE_LISTS)
    members = [(r["list_id"], r["position"], r["symbol"]) for r in
               universe.universe_members(lists).orderBy("list_id", "position").collect()]
    assert members[:4] == [(1, 1, "AAA"), (1, 2, "BBB"), (1, 3, "aaa"), (1, 4, "AAA")]
    on = universe.universe_on_date(lists, D(2024, 1, 8), D(2024, 1, 10))
    got = {(r["run_date"], r["symbol"]) for r in on.collect()}
    assert (D(2024, 1, 8), "AAA") in got and (D(2024, 1, 8), "aaa") in got
    assert (D(2024, 1, 8), "DDD") in got and (D(2024, 1, 10), "CCC") in got
    assert (D(2024, 1, 10), "AAA") not in got
    assert sum(1 for d, s in got if d == D(2024, 1, 8) and s == "BBB") == 1


def test_overlapping_lists_give_each_pair_once_in_every_partition(spark):
    lists = spark.createDataFrame([
        (1, "shard-a", D(2024, 1, 1), "AAA,BBB,AAA"), (2, "shard-a", D(2024, 1, 10), "BBB"),
        (3, "shard-b", D(2024, 1, 3), "AAA"), (4, "shard-b", D(2024, 1, 4), "CCC"),
        (5, "shard-c", D(2024, 1, 12), "AAA," + ",".join(f"S{n}" for n in range(50))),
    ], schemas.UNIVERSE_LISTS)
    on = universe.universe_on_date(lists, D(2024, 1, 2), D(2024, 1, 15))
    got = [(r["symbol"], r["run_date"].day) for r in on.collect()]
    assert len(got) == len(set(got))
    days = {symbol: sorted(day for name, day in got if name == symbol) for symbol in ("AAA", "BBB", "CCC", "S7")}
    assert days == {"AAA": [2, 3, 4, 5, 8, 9, 12, 15], "BBB": [2, 3, 4, 5, 8, 9, 10, 11, 12, 15],
                    "CCC": [4, 5, 8, 9, 10, 11, 12, 15], "S7": [12, 15]}
    assert on.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_raw_audit_counts_cells_and_repeats(spark):
    rows = [raw_row("AAA", DAY, None, 2.0, 3.0, 2.5, None),
            raw_row("AAA", DAY, None, 2.0, 3.0, 2.5, None),
            raw_row("AAA", D(2024, 1, 31), 1.0, 2.0, 1.0, -1.0, 5.0, landing=DAY)]
    expected = spark.createDataFrame([(DAY, "AAA"), (DAY, "ZZZ")], "run_date date, symbol string")
    audit = {(r["symbol"], r["issue"]): r["n"] for r in
             quality.raw_audit(expected, raw_frame(spark, rows)).collect()}
    assert audit == {("AAA", "null_ohlcv"): 4, ("AAA", "inverted_range"): 2,
                     ("AAA", "non_positive_close"): 1, ("ZZZ", "no_rows"): 0}
