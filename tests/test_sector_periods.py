"""Merged daily summaries agree with statistics over all bars of a period, within their stated errors."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.builders import D
from tickwork.plans import inputs, runs, sector_periods
from tickwork.sources.storage import Warehouse

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def _check(result: pd.DataFrame, bars: pd.DataFrame) -> None:
    bars = bars.assign(sector=bars["sector"].fillna("(none)"), day=pd.to_datetime(bars["trade_date"]))
    found = {(row.sector or "(none)", row.period, row.period_start): row for row in result.itertuples()}
    groups = {(sector, name, start.start_time.date()): rows for name, code in (("month", "M"), ("quarter", "Q"), ("year", "Y"))
              for (sector, start), rows in bars.groupby(["sector", bars["day"].dt.to_period(code)])}
    assert found.keys() == groups.keys() and len(found) == len(result)
    for key, rows in groups.items():
        row, returns = found[key], rows["daily_return"].dropna().sort_values().to_numpy()
        assert row.returns == len(returns)
        assert abs(row.symbols - rows["symbol"].nunique()) <= 0.05 * rows["symbol"].nunique()
        if not len(returns):
            assert all(math.isnan(value) for value in (row.worst_return, row.p05, row.p50, row.p95, row.best_return))
            continue
        assert (row.worst_return, row.best_return) == (returns[0], returns[-1])
        for name, share in QUANTILES.items():
            value, wanted, slack = getattr(row, name), math.ceil(share * len(returns)), 0.01 * len(returns) + 1
            low, high = returns.searchsorted(value) + 1, returns.searchsorted(value, "right")
            assert low <= high and low <= wanted + slack and high >= wanted - slack


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_period_stats_match_brute_force(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    result = runs.sector_period_stats(spark, root).toPandas()
    result["sector"] = result["sector"].where(result["sector"].notna(), None)
    for name in ("worst_return", "best_return", *QUANTILES):
        result[name] = result[name].astype(float)
    _check(result, inputs.enriched(spark, root).select("symbol", "trade_date", "daily_return", "sector").toPandas())


def test_a_changed_bar_replaces_only_its_own_date(spark, tmp_path):
    def bars(value):
        return spark.createDataFrame([("AAA", D(2024, 4, 1), 0.1, "Tech"), ("AAA", D(2024, 4, 2), value, "Tech")],
                                     "symbol string, trade_date date, daily_return double, sector string")

    warehouse = Warehouse(str(tmp_path))
    sector_periods.update_summaries(bars(0.2), warehouse)
    kept = sorted((tmp_path / "sector_summaries" / "trade_date=2024-04-01").glob("*.parquet"))
    sector_periods.update_summaries(bars(-0.5), warehouse, [D(2024, 4, 2)])
    assert sorted((tmp_path / "sector_summaries" / "trade_date=2024-04-01").glob("*.parquet")) == kept
    year = sector_periods.period_stats(sector_periods.read_summaries(spark, warehouse)).where("period = 'year'").first()
    assert (year.returns, year.worst_return, year.best_return, year.symbols) == (2, -0.5, 0.1, 1)
