"""Late writes: history as of a time, merged corrections, row accounting and price outliers.

All expected rows are worked out by hand from the made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests.builders import D, raw_frame, raw_row
from tickwork import schemas
from tickwork.operators import analytics, bars, landing, quality, sectors
from tickwork.plans import jobs
from tickwork.session import stored_once
from tickwork.sources import storage
from tickwork.sources.storage import Warehouse

MON, TUE, WED, THU = D(2024, 3, 4), D(2024, 3, 5), D(2024, 3, 6), D(2024, 3, 7)
CUTOFF = dt.datetime(2024, 3, 7, 23, 0)


@pytest.fixture
def raw(spark):
    """Two symbols over three days; AAA's Tuesday is written again a week later with a new close."""
    rows = [raw_row(symbol, day, 10.0, 12.0, 9.0, 10.0 + n, 100.0)
            for symbol in ("AAA", "BBB") for n, day in enumerate((MON, TUE, WED))]
    rows.append(raw_row("AAA", TUE, 10.0, 22.0, 9.0, 20.0, 100.0, stamp="2024-03-12T08:00:00"))
    return raw_frame(spark, rows)


def test_history_as_of_shows_the_earlier_write(raw):
    before = bars.features_from_raw(landing.written_by(raw, CUTOFF), 1)
    closes = {(r.symbol, r.trade_date): (r.close, r.prev_close) for r in before.collect()}
    assert closes[("AAA", TUE)] == (11.0, 10.0) and closes[("AAA", WED)] == (12.0, 11.0)
    assert landing.written_by(raw, dt.datetime(2020, 1, 1)).count() == 0


def test_merge_restamps_only_the_bars_that_changed(spark, raw, tmp_path):
    warehouse = Warehouse(str(tmp_path / "wh"))
    old = landing.written_by(raw, CUTOFF)
    processed, _ = jobs.transform_range(spark, old, MON, WED, warehouse)
    jobs.history_load(spark, processed, MON, WED, "first", warehouse)
    meta = spark.createDataFrame([("AAA", "Tech", "large_cap")], schemas.SYMBOL_META)
    changes = {(r.symbol, r.trade_date, r.change) for r in jobs.merge_corrections(spark, raw, meta, CUTOFF, "merge", warehouse).collect()}
    assert changes == {("AAA", TUE, "update"), ("AAA", WED, "update")}
    stored = {(r.symbol, r.trade_date): (r.close, r.pipeline_run_id) for r in jobs.read_history(spark, warehouse).collect()}
    assert stored[("AAA", TUE)] == (20.0, "merge") and stored[("AAA", WED)][1] == "merge"
    assert {run for (symbol, day), (_, run) in stored.items() if symbol == "BBB" or day == MON} == {"first"}


def test_a_merge_looks_only_at_dates_that_later_writes_can_change(raw):
    assert bars.dates_decided_by(raw, landing.written_after(raw, CUTOFF)) == [TUE, WED]


def test_rows_stored_once_are_read_back_without_computing_them_again(raw):
    stored = stored_once(bars.features_from_raw(raw, 1))
    assert "Window" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert stored.count() == 6 and stored.exceptAll(bars.features_from_raw(raw, 1)).isEmpty()


def test_history_loads_the_stored_bars(spark, raw, tmp_path):
    warehouse = Warehouse(str(tmp_path / "wh"))
    processed, _ = jobs.transform_range(spark, raw, MON, WED, warehouse)
    loaded, rows = jobs.history_load(spark, None, MON, WED, "first", warehouse)
    assert rows == 6 and loaded.drop("pipeline_run_id").exceptAll(processed).isEmpty()


def test_every_landed_row_has_one_fate(spark):
    rows = [raw_row("AAA", MON, 1.0, 2.0, 1.0, 1.0, 5.0), raw_row("AAA", MON, 1.0, 2.0, 1.0, 1.0, 5.0),  # a repeat
            raw_row("AAA", MON, 1.0, 2.0, 1.0, 9.0, 5.0, stamp="2024-03-04T09:00:00"),  # an old write
            raw_row("BBB", MON, 1.0, 2.0, 1.0, 1.0, 5.0),  # delivered again on Tuesday
            raw_row("BBB", MON, 1.0, 2.0, 1.0, 1.5, 5.0, landing=TUE),
            raw_row("CCC", TUE, 1.0, 1.0, 2.0, 1.0, 5.0),  # inverted range
            raw_row("DDD", TUE, 1.0, 2.0, 1.0, 1.0, 0.0),  # no volume
            raw_row("EEE", None, 1.0, 2.0, 1.0, 1.0, 5.0, landing=TUE)]
    fates = {(r.landing_date, r.fate): r.rows for r in landing.row_fates(raw_frame(spark, rows)).collect()}
    assert fates == {(MON, "old_write"): 1, (MON, "repeat"): 1, (MON, "staged"): 1, (MON, "old_landing"): 1,
                     (TUE, "staged"): 1, (TUE, "quarantined"): 2, (TUE, "unstaged"): 1}


def test_price_outliers_compare_with_the_bars_around(spark):
    closes = [10.0, 11.0, 1000.0, 12.0, 13.0, 1.2]
    rows = [("AAA", MON + dt.timedelta(days=n), close) for n, close in enumerate(closes)] + [("ONE", MON, 5.0)]
    found = analytics.price_outliers(spark.createDataFrame(rows, "symbol string, trade_date date, close double")).collect()
    assert [(r.close, r.usual_close) for r in sorted(found, key=lambda r: r.trade_date)] == [(1000.0, 11.0), (1.2, 12.0)]


def test_one_day_reads_only_the_dates_it_needs(raw):
    plan = bars.run_slice(raw, TUE, TUE)._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT" not in plan.upper().replace("ISNOTNULL", "")


def test_few_dates_get_few_files_and_emptied_dates_are_forgotten(spark, tmp_path):
    rows = spark.range(1000).selectExpr("cast(id as string) symbol", "date'2024-03-04' trade_date")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        storage.replace_partitions(rows, str(tmp_path), "trade_date", MON, MON, ["symbol"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(list(tmp_path.glob("trade_date=*/*.parquet"))) == 1
    other = rows.selectExpr("symbol", "date'2024-03-05' trade_date")
    storage.replace_partitions(other, str(tmp_path), "trade_date", MON, TUE, ["symbol"])
    assert storage.stored_values(spark, str(tmp_path), rows.schema, "trade_date", MON, TUE) == [TUE]


def test_catalog_table_has_the_rows_of_its_store(spark, raw, tmp_path):
    warehouse = Warehouse(str(tmp_path / "wh"))
    processed, _ = jobs.transform_range(spark, raw, MON, WED, warehouse)
    jobs.history_load(spark, processed, MON, WED, "load", warehouse)
    jobs.register_history_table(spark, warehouse, "history_test")
    assert spark.table("history_test").count() == jobs.read_history(spark, warehouse).count() == 6


def test_failing_data_tests_raise(spark):
    report = spark.createDataFrame([("history", "not_null_close", 2, False)], "model string, check_name string, failing_rows long, passed boolean")
    with pytest.raises(jobs.AssertionsFailed):
        jobs.require_assertions(report)


def test_sector_names_fold_by_unicode_rules(spark):
    names = ["STRASSE", "straße", " Strasse ", "Tech", None]
    meta = spark.createDataFrame([(str(n), name, "x") for n, name in enumerate(names)], schemas.SYMBOL_META)
    assert {(r.sector, r.normalised) for r in sectors.sector_name_variants(meta).collect()} == {(name, "strasse") for name in names[:3]}


def test_nan_cells_are_audited_as_missing(spark):
    counts = quality.file_issue_counts(raw_frame(spark, [raw_row("AAA", MON, 1.0, 2.0, float("nan"), 1.0, 5.0)])).first()
    assert (counts.null_ohlcv, counts.inverted_range) == (1, 0)


def test_files_are_counted_without_sorting_their_rows(raw):
    counts = quality.file_issue_counts(raw)
    assert "Window" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.symbol, r.landing_date): r.rows for r in counts.collect()} == {
        (symbol, day): 1 for symbol in ("AAA", "BBB") for day in (MON, TUE, WED)}


def test_strict_run_blocks_dates_with_audit_issues(spark, tmp_path):
    rows = [raw_row("AAA", MON, 1.0, 2.0, 1.0, 1.0, 5.0), raw_row("AAA", TUE, 1.0, 2.0, 1.0, 1.0, 5.0),
            raw_row("BBB", TUE, 1.0, 2.0, None, 1.0, 5.0), raw_row("AAA", WED, 1.0, 2.0, 1.0, 2.0, 5.0)]
    raw, warehouse = raw_frame(spark, rows), Warehouse(str(tmp_path / "wh"))
    gates = spark.createDataFrame([(MON, 1, 0, 1, "ok"), (TUE, 2, 1, 1, "ok"), (WED, 1, 0, 1, "ok"), (THU, 0, 0, 0, "no_symbols")],
                                  "run_date date, landed_symbols long, rejected long, written long, gate string")
    expected = spark.createDataFrame([(day, symbol) for day in (MON, TUE, WED, THU) for symbol in ("AAA", "BBB")], "run_date date, symbol string")
    gated = jobs.audit_gates(gates, quality.raw_audit(expected, raw))
    found = {r.run_date: (r.issues, r.gate, r.loaded) for r in jobs.strict_run(spark, raw, gated, MON, THU, "strict", warehouse).collect()}
    assert found == {MON: (0, "ok", 1), TUE: (1, "audit", 0), WED: (0, "ok", 1), THU: (0, "no_symbols", 0)}
    stored = {r.trade_date: r.prev_close for r in jobs.read_history(spark, warehouse).collect()}
    assert stored == {MON: None, WED: 1.0}
    with pytest.raises(jobs.GateFailed):
        jobs.strict_run(spark, raw, gated.where(f"run_date = date'{TUE}'"), TUE, TUE, "strict", warehouse)
