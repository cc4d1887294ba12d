"""Plan shape: no Python in the hot path, filters reach the scan, the dimension is
broadcast, and the whole rolling mart needs only two exchanges of the bar data."""

from __future__ import annotations

import datetime as dt

from tickwork.operators import quality
from tickwork.plans import inputs, jobs
from tickwork.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rolling_mart_has_no_python_and_two_exchanges(spark, odd_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = _formatted(inputs.mart(spark, odd_root))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    exchanges = [line for line in text.splitlines() if line.strip().startswith("(") is False
                 and "Exchange" in line and "hashpartitioning" in line.lower()]
    assert len(exchanges) <= 2, exchanges


def test_lookback_scan_prunes_landing_dates_at_the_scan(spark, odd_root):
    raw = tables.raw_bars(spark, odd_root)
    text = _formatted(jobs.lookback_scan(raw, dt.date(2026, 12, 31)))
    assert "PushedFilters" in text and "landing_date" in text.split("PushedFilters")[1][:300]


def test_scan_reads_only_needed_columns(spark, odd_root):
    raw = tables.raw_bars(spark, odd_root)
    from tickwork.operators import landing
    text = _formatted(landing.approx_symbols_per_landing(raw))
    schema_line = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "open" not in schema_line and "symbol" in schema_line


def test_sector_dimension_is_broadcast(spark, odd_root):
    text = _formatted(inputs.enriched(spark, odd_root))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_clean_bars_need_one_exchange(spark, odd_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = _plan(inputs.bars.clean_bars(tables.raw_bars(spark, odd_root)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Exchange hashpartitioning") == 1


def test_pairs_are_spread_over_all_shuffle_partitions(spark, odd_root):
    start, end = dt.date(2026, 1, 1), dt.date(2026, 3, 31)
    expected = inputs.expected_symbols(spark, odd_root, start, end)
    raw = tables.raw_bars(spark, odd_root)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for report in (inputs.universe.ingest_coverage(expected, raw, start, end), quality.raw_audit(expected, raw)):
        assert report.rdd.getNumPartitions() == parts


def test_audit_never_sends_all_file_counts_to_every_task(spark):
    day = dt.date(2026, 1, 5)
    expected = spark.createDataFrame([(day, "AAA"), (day, "BBB")], "run_date date, symbol string")
    counts = spark.createDataFrame([(day, "AAA", 3, 1, 0, 0)], (
        "landing_date date, symbol string, rows long, null_ohlcv long, inverted_range long, non_positive_close long"))
    plan = _plan(quality.audit_from_counts(expected, counts.limit(1)))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
