"""Named job runs, each ``(spark, root) -> DataFrame`` over the input tables under ``root``.

Each run writes into a fresh warehouse folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns what the job stored
or reports. Dates default to the span of the data: the newest landing date
for a daily run, all delivered trade dates for a backfill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import bars, calendar, landing, quality, rolling, sectors, universe
from tickwork.plans import delivery_index as deliveries
from tickwork.plans import inputs, jobs, marts, published, sector_periods
from tickwork.session import scratch_path, stored_once
from tickwork.sources import tables
from tickwork.sources.storage import Warehouse


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse folder for one run, under the shared checkpoint folder."""
    return Warehouse(scratch_path(spark, "warehouse"))


def _run_id(kind: str, day: dt.date) -> str:
    return f"{kind}__{day.isoformat()}T13:30:00"


def raw_zone_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the current landing zone into landing-date partitions and read it back."""
    raw = tables.raw_bars(spark, root)
    return jobs.compact_raw_zone(spark, raw, new_warehouse(spark).compact_zone)


def delivery_index(spark: SparkSession, root: str) -> DataFrame:
    """Store the landing zone with its delivery index and return the index."""
    warehouse = new_warehouse(spark)
    zone = jobs.compact_raw_zone(spark, tables.raw_bars(spark, root), warehouse.compact_zone)
    landings = [row[0] for row in zone.select("landing_date").distinct().collect()]  # bounded by the calendar
    deliveries.update_index(spark, warehouse, landings)
    return deliveries.read_index(spark, warehouse)


def sector_period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per trade date and sector and merge them into months, quarters and years."""
    warehouse = new_warehouse(spark)
    sector_periods.update_summaries(inputs.enriched(spark, root), warehouse)
    return sector_periods.period_stats(sector_periods.read_summaries(spark, warehouse))


def lookback_scan(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Current rows of the newest landing date and the calendar day before it."""
    raw = tables.raw_bars(spark, root)
    if run_date is None:
        run_date = inputs.landing_bounds(raw)[1]
    return jobs.lookback_scan(raw, run_date)


def daily_transform(spark: SparkSession, root: str, run_date: dt.date | None = None
                    ) -> DataFrame:
    """Quarantine and process the newest landing date; return its stored processed bars."""
    raw = tables.raw_bars(spark, root)
    if run_date is None:
        run_date = inputs.landing_bounds(raw)[1]
    warehouse = new_warehouse(spark)
    jobs.daily_transform(spark, raw, run_date, warehouse)
    return jobs.read_processed(spark, warehouse, run_date, run_date)


def _full_span(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """From the first delivered bar date to the newest landing date."""
    row = raw.agg(F.min("date"), F.max("date"), F.max("landing_date")).first()
    return row[0], max(row[1], row[2])


def history_load(spark: SparkSession, root: str) -> DataFrame:
    """Process and load every delivered trade date into a new history table."""
    raw = tables.raw_bars(spark, root)
    start, end = _full_span(raw)
    warehouse = new_warehouse(spark)
    jobs.transform_range(spark, raw, start, end, warehouse)
    loaded, _ = jobs.history_load(spark, None, start, end, _run_id("backfill", end),
                                  warehouse)
    return loaded


def range_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily flow over every delivered trade date in one job."""
    raw = tables.raw_bars(spark, root)
    start, end = _full_span(raw)
    return jobs.range_backfill(spark, raw, tables.symbol_meta(spark, root), start, end,
                               _run_id("backfill", end), new_warehouse(spark))


def backfill_resume(spark: SparkSession, root: str) -> DataFrame:
    """Redo the run dates whose latest logged run did not succeed; return them with that run."""
    raw, runs, holidays = (tables.raw_bars(spark, root), tables.pipeline_runs(spark, root),
                           tables.holidays(spark, root))
    found = jobs.runs_to_redo(runs, holidays, raw)
    jobs.resume_backfill(spark, raw, tables.symbol_meta(spark, root), runs, holidays,
                         "resume", new_warehouse(spark))
    return found


def history_correction_merge(spark: SparkSession, root: str,
                             cutoff: dt.datetime | None = None) -> DataFrame:
    """Load history as it stood at the cutoff, merge all later writes into it and
    rebuild the marts; return the bars that changed.

    The default cutoff is midnight UTC ninety days before the newest landing.
    """
    raw = tables.raw_bars(spark, root)
    cutoff = cutoff or inputs.default_cutoff(raw)
    warehouse = new_warehouse(spark)
    before = landing.written_by(raw, cutoff)
    if not before.isEmpty():
        start, end = _full_span(before)
        jobs.transform_range(spark, before, start, end, warehouse)
        jobs.history_load(spark, None, start, end, _run_id("backfill", end), warehouse)
    return jobs.merge_corrections(spark, raw, tables.symbol_meta(spark, root), cutoff,
                                  "correction_merge", warehouse)


def mart_build(spark: SparkSession, root: str) -> DataFrame:
    """Load history, then rebuild staging and both marts from it; rows per model."""
    return _load_and_build(spark, root, new_warehouse(spark))


def sql_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load history, build the marts and publish all layers as named tables; one row per table."""
    warehouse = new_warehouse(spark)
    _load_and_build(spark, root, warehouse)
    published.publish_tables(spark, warehouse)
    return published.published_tables(spark)


def _load_and_build(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    raw = tables.raw_bars(spark, root)
    start, end = _full_span(raw)
    jobs.transform_range(spark, raw, start, end, warehouse)
    jobs.history_load(spark, None, start, end, _run_id("backfill", end), warehouse)
    return jobs.build_marts(spark, jobs.read_history(spark, warehouse),
                            tables.symbol_meta(spark, root), warehouse)


def mart_refresh(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Store both marts as of the cutoff, refresh them with all later writes and return the rows that changed.

    The default cutoff is midnight UTC ninety days before the newest landing.
    """
    raw, meta, warehouse = tables.raw_bars(spark, root), tables.symbol_meta(spark, root), new_warehouse(spark)
    cutoff = cutoff or inputs.default_cutoff(raw)
    before = stored_once(rolling.staged_bars(bars.features_from_raw(landing.written_by(raw, cutoff), 1)))
    marts.write_marts(rolling.rolling_metrics(before), sectors.sector_performance(sectors.sector_enrichment(before, meta)), warehouse)
    dates = bars.dates_decided_by(raw, landing.written_after(raw, cutoff))
    return marts.refresh_marts(spark, stored_once(bars.features_from_raw(raw, 1)), meta, warehouse, dates)


def daily_run(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """The daily entry point for the newest landing date; one summary row."""
    raw = tables.raw_bars(spark, root)
    if run_date is None:
        run_date = inputs.landing_bounds(raw)[1]
    return jobs.daily_run(spark, raw, tables.universe_lists(spark, root),
                          tables.symbol_meta(spark, root), tables.holidays(spark, root),
                          run_date, _run_id("scheduled", run_date), new_warehouse(spark))


def mart_assertions(spark: SparkSession, root: str) -> DataFrame:
    """Run the nine data tests on history and staging; raise when any finds failing rows."""
    history = inputs.features(spark, root)
    return jobs.require_assertions(quality.mart_assertions(history, rolling.staged_bars(history)))


def row_count_gates(spark: SparkSession, root: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Per run date, the counts the run checks and the gate that stops it."""
    raw = tables.raw_bars(spark, root)
    if start is None or end is None:
        start, end = inputs.landing_bounds(raw)
    expected = inputs.expected_symbols(spark, root, start, end)
    summary = quality.run_summary(universe.ingest_coverage(expected, raw, start, end),
                                  quality.raw_audit(expected, raw))
    classified = bars.classified_rows(raw)
    run_dates = calendar.weekdays(spark, start, end, "run_date")
    return quality.row_count_gates(
        run_dates, summary, bars.quarantine_from_classified(classified),
        bars.bar_features(bars.clean_from_classified(classified), 1))


def strict_run(spark: SparkSession, root: str, start: dt.date | None = None,
               end: dt.date | None = None, max_issues: int = 0) -> DataFrame:
    """Run a range of dates with the raw audit as a blocking gate; one row per run date."""
    raw = tables.raw_bars(spark, root)
    if start is None or end is None:
        start, end = inputs.landing_bounds(raw)
    audit = quality.raw_audit(inputs.expected_symbols(spark, root, start, end), raw)
    gated = jobs.audit_gates(row_count_gates(spark, root, start, end), audit, max_issues)
    return jobs.strict_run(spark, raw, gated, start, end, _run_id("strict", end), new_warehouse(spark))


def run_log(spark: SparkSession, root: str, start: dt.date | None = None,
            end: dt.date | None = None) -> DataFrame:
    """Run a range of dates (by default the logged ones) and return the records it adds to the log."""
    runs = tables.pipeline_runs(spark, root)
    if start is None or end is None:
        start, end = runs.agg(F.min("logical_date"), F.max("logical_date")).first()
    gates = row_count_gates(spark, root, start, end).where("gate = 'ok'").select("run_date").collect()
    warehouse = new_warehouse(spark)
    runs.write.parquet(warehouse.run_log)
    run_id = f"range__{dt.datetime.now(dt.timezone.utc).isoformat()}"
    jobs.range_backfill(spark, tables.raw_bars(spark, root), tables.symbol_meta(spark, root), start, end,
                        run_id, warehouse, passed={row[0] for row in gates})
    return (spark.read.parquet(warehouse.run_log).where(F.col("run_id").startswith(run_id))
            .select("logical_date", "run_id", "run_type", "state", "started_at", "ended_at"))
