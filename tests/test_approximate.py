"""Approximate queries stay within their stated error of an exact brute-force answer."""

from __future__ import annotations

import math
from collections import defaultdict

from tickwork.plans import inputs, reports


def _within_rank(values, reported, target_rank, slack):
    ordered = sorted(values)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == reported]
    return any(abs(r - target_rank) <= slack for r in ranks)


def test_return_quantiles_are_data_values_near_their_rank(spark, odd_root):
    staged = inputs.staged(spark, odd_root).where("daily_return IS NOT NULL")
    by_day = defaultdict(list)
    for r in staged.select("trade_date", "daily_return").collect():
        by_day[r[0]].append(r[1])
    rows = reports.return_quantiles_daily(spark, odd_root).collect()
    assert len(rows) == len(by_day)
    for row in rows:
        values = by_day[row["trade_date"]]
        n = len(values)
        assert row["n"] == n
        for name, q in [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]:
            assert _within_rank(values, row[name], math.ceil(q * n), 0.01 * n + 1), (row, name)


def test_dollar_volume_median_is_near_the_middle_rank(spark, odd_root):
    enriched = inputs.enriched(spark, odd_root).where("dollar_volume IS NOT NULL")
    groups = defaultdict(list)
    for r in enriched.selectExpr("sector", "trunc(trade_date, 'month') AS m",
                                 "dollar_volume").collect():
        groups[(r[0], r[1])].append(r[2])
    rows = reports.dollar_volume_median_by_sector(spark, odd_root).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[(row["sector"], row["month"])]
        assert row["n"] == len(values)
        assert _within_rank(values, row["median_dollar_volume"], math.ceil(len(values) / 2),
                            0.01 * len(values) + 1)


def test_symbols_per_landing_within_five_percent(spark, odd_root):
    from tickwork.sources import tables
    per_day = defaultdict(list)
    for d, s in tables.raw_bars(spark, odd_root).select("landing_date", "symbol").collect():
        per_day[d].append(s)
    rows = reports.approx_symbols_per_landing(spark, odd_root).collect()
    assert len(rows) == len(per_day)
    for row in rows:
        symbols = per_day[row["landing_date"]]
        assert row["rows"] == len(symbols)
        assert abs(row["symbols"] - len(set(symbols))) <= 0.05 * len(set(symbols))
