"""Every deterministic query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.frames import compare, duck_connection
from tickwork.plans import report_sql, reports, runs

ORDERED = {"latest_risk_snapshot"}
NAMES = sorted(report_sql.REPORT_SQL)


def _query(name):
    return getattr(reports, name, None) or getattr(runs, name)


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    return duck_connection(odd_root)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql_on_odd_tables(spark, odd_root, odd_duck, name):
    df = _query(name)(spark, odd_root)
    problems = compare(df, odd_duck, report_sql.REPORT_SQL[name], ordered=name in ORDERED)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["bar_features", "rolling_metrics", "sector_performance",
                                  "raw_audit", "history_gaps"])
def test_core_queries_match_on_smallest_tables(spark, small_root, name):
    con = duck_connection(small_root)
    problems = compare(_query(name)(spark, small_root), con, report_sql.REPORT_SQL[name])
    assert not problems, "\n".join(problems)


def test_leaderboard_order(spark, odd_root, odd_duck):
    df = reports.sector_leaderboard(spark, odd_root)
    rows = [(r["trade_date"], r["daily_rank"]) for r in df.collect()]
    assert rows == sorted(rows, key=lambda x: (-x[0].toordinal(), x[1]))
