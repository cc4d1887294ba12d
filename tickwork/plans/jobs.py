"""The daily flow as Spark jobs: land, compact, transform, load, build marts, test.

Every job is safe to rerun. Writes replace whole date partitions (dynamic
overwrite) and empty the partitions of their range that a rerun no longer
produces, so a rerun never appends copies. Jobs check for an empty result
*before* they replace anything. The classified bars a job reads several times
are written once to the shared checkpoint folder, which both reuses the
work and cuts the lineage, so a lost executor only repeats the last stage.

A range job over ``[start, end]`` reads only the rows it needs
(:func:`tickwork.operators.bars.run_slice`) and gives exactly what running
each date alone gives.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork import schemas
from tickwork.functions.columns import null_safe_differs, utc_instant
from tickwork.operators import bars, landing, quality, rolling, sectors, universe
from tickwork.operators.calendar import flag_holidays, trading_calendar, weekdays
from tickwork.plans import delivery_index, marts, published
from tickwork.session import apply_defaults, checkpoint_root
from tickwork.sources import feeds, storage
from tickwork.sources.storage import Warehouse


LOG = logging.getLogger("tickwork.jobs")


class GateFailed(RuntimeError):
    """A run stopped at a gate before replacing stored data."""


class AssertionsFailed(RuntimeError):
    """One or more blocking data tests found failing rows."""


def _ts_type(fields: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, types[name]) for name in fields])


_TYPES = {
    "symbol": T.StringType(), "trade_date": T.DateType(), "landing_date": T.DateType(),
    "open": T.DoubleType(), "high": T.DoubleType(), "low": T.DoubleType(),
    "close": T.DoubleType(), "volume": T.LongType(), "prev_close": T.DoubleType(),
    "daily_return": T.DoubleType(), "vwap": T.DoubleType(), "dollar_volume": T.DoubleType(),
    "intraday_range_pct": T.DoubleType(), "gap_pct": T.DoubleType(),
    "is_green": T.BooleanType(), "ingested_at": T.TimestampType(),
    "processed_at": T.TimestampType(), "pipeline_run_id": T.StringType(),
}
PROCESSED_SCHEMA = _ts_type(schemas.PROCESSED_COLUMNS, _TYPES)
HISTORY_SCHEMA = _ts_type(schemas.HISTORY_COLUMNS, _TYPES)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("landing_date", T.DateType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])


def run_clock(clock: dt.datetime | None = None) -> dt.datetime:
    """The run's processing instant as an aware UTC datetime (naive input is read as UTC)."""
    now = clock or dt.datetime.now(dt.timezone.utc)
    return now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)


def _stamp(clock: dt.datetime | None):
    """One processing timestamp for the whole run, as a literal."""
    return F.lit(run_clock(clock)).cast("timestamp")


# ---- landing zone ---------------------------------------------------------------------------

def land_raw_files(rows: DataFrame, zone: str) -> None:
    """Write landed rows as one file per ``(landing_date, symbol)``.

    A rewritten pair replaces only that pair's files (dynamic overwrite on
    both partition columns); pairs the write does not contain keep theirs.
    """
    (rows.select(*schemas.RAW_COLUMNS)
     .repartition("landing_date", "symbol")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("landing_date", "symbol").parquet(zone))


def ingest_universe(spark: SparkSession, requests: DataFrame, fetch: Callable[[tuple], pd.DataFrame | None],
                    source: str, warehouse: Warehouse, clock: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetch the bars of every request (``run_date``, ``symbol``) from a provider and land them.

    Landed rows replace earlier ones of the same landing date and symbol; other symbols keep
    theirs. Returns the landed rows and the failed requests with their errors, which are also
    stored. A run date on which no symbol lands fails: it is logged as failed and, if no
    date of the run has any, :class:`GateFailed` is raised.
    """
    apply_defaults(spark)
    started = run_clock(clock)
    fetched = feeds.fetch_answers(requests, fetch).checkpoint(eager=True)  # each provider call is made once
    stamp = started.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")
    landed = fetched.where("error is null").select(
        F.col("run_date").alias("landing_date"), "symbol", *feeds.BAR_FIELDS, F.lit(stamp).alias("ingested_at"),
        F.lit(source).alias("source"))
    failed = fetched.where("error is not null").select("run_date", "symbol", "error")
    failed.write.mode("append").parquet(warehouse.failed_fetches)

    dates = fetched.groupBy("run_date").agg(F.count_if(F.col("error").isNull()).alias("landed")).collect()  # a row per date
    filled = sorted(row.run_date for row in dates if row.landed)
    for state, days in (("success", filled), ("failed", sorted(row.run_date for row in dates if not row.landed))):
        record_runs(spark, warehouse, days, f"ingest__{stamp}", state, started, run_clock())
    if not filled:
        raise GateFailed("no symbol landed on any run date")
    pair = ["landing_date", "symbol"]
    kept = storage.read_store(spark, warehouse.compact_zone, schemas.RAW_BARS).where(
        F.col("landing_date").isin(filled)).join(landed.select(pair), pair, "left_anti")
    rows = kept.select(schemas.RAW_COLUMNS).unionByName(landed).checkpoint(eager=True)  # before its source is replaced
    storage.replace_partitions(rows, warehouse.compact_zone, "landing_date", sort_cols=["symbol"], owned=filled)
    delivery_index.update_index(spark, warehouse, filled)
    return read_raw_zone(spark, warehouse.compact_zone).join(landed.select(pair).distinct(), pair, "left_semi").select(
        schemas.RAW_COLUMNS), failed


def read_raw_zone(spark: SparkSession, zone: str, skip_unreadable: bool = False) -> DataFrame:
    """Read a landing zone (either layout) back with the raw schema.

    With ``skip_unreadable`` a corrupt file is skipped instead of failing the
    read, as the audit does: its symbol then shows up as ``no_rows`` for that
    landing date rather than stopping the run.
    """
    if skip_unreadable:
        reader = (spark.read.schema(schemas.RAW_BARS).option("basePath", zone)
                  .option("ignoreCorruptFiles", True))
        return reader.parquet(zone).select(*schemas.RAW_COLUMNS)
    return storage.read_store(spark, zone, schemas.RAW_BARS).select(*schemas.RAW_COLUMNS)


def unreadable_landings(spark: SparkSession, zone: str) -> list[dt.date]:
    """Landing dates of a stored zone with a file that can't be opened.

    Only files that gave no rows are opened again one by one: damaged ones, and those of emptied dates.
    """
    rows = spark.read.schema(schemas.RAW_BARS).option("basePath", zone).option("ignoreCorruptFiles", True).parquet(zone)
    place = r"landing_date=.*"
    read = {row[0] for row in rows.select(F.regexp_extract(F.input_file_name(), place, 0)).distinct().collect()}
    found = set()
    for path in rows.inputFiles():
        name = re.search(place, path).group()
        if name not in read:
            try:
                spark.read.schema(schemas.RAW_BARS).parquet(path).count()
            except Exception as error:
                LOG.warning("unreadable file %s: %s", path, str(error).partition("\n")[0])
                found.add(dt.date.fromisoformat(name[13:23]))
    return sorted(found)


def audit_stored_zone(spark: SparkSession, expected: DataFrame, zone: str) -> DataFrame:
    """The raw audit of a stored zone, in which damaged files stop nothing.

    A landing date with a damaged file says nothing reliable about any symbol: each expected one gets
    the single issue ``unreadable`` there. All other dates are audited as usual.
    """
    damaged = F.col("landing_date").isin(unreadable_landings(spark, zone))
    lost = expected.select(F.col("run_date").alias("landing_date"), "symbol").where(damaged).select(
        "landing_date", "symbol", F.lit("unreadable").alias("issue"), F.lit(0).cast("long").alias("n"))
    return quality.raw_audit(expected, read_raw_zone(spark, zone, skip_unreadable=True)).where(~damaged).unionByName(lost)


def register_views(spark: SparkSession, history: DataFrame, meta: DataFrame) -> None:
    """Expose staging and both marts as temporary SQL views over ``history``.

    Views are plain logical plans: SQL over them is optimised together with
    the views' own filters and projections, like any DataFrame.
    """
    staged = rolling.staged_bars(history)
    staged.createOrReplaceTempView("staged_bars")
    rolling.rolling_metrics(staged).createOrReplaceTempView("rolling_metrics")
    sectors.sector_performance(sectors.sector_enrichment(staged, meta)).createOrReplaceTempView(
        "sector_performance")


def raw_landing(spark: SparkSession, raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep the current landing zone in the one-file-per-write layout and read it back."""
    land_raw_files(bars.current_rows(raw), warehouse.raw_zone)
    return read_raw_zone(spark, warehouse.raw_zone)


def compact_raw_zone(spark: SparkSession, raw: DataFrame, target: str,
                     start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rewrite the current landing zone into landing-date partitions of few sorted files.

    The current rows are staged once under the checkpoint folder. Their
    per-date row counts are compared with those of a separate pass over the
    source, which adds up the latest write of each file, and only then are the
    landing dates replaced in ``target``; other dates are left alone.
    Compacting twice gives the same rows.
    """
    apply_defaults(spark)
    checkpoint_root(spark)
    if start is None or end is None:
        start, end = raw.agg(F.min("landing_date"), F.max("landing_date")).first()
        if start is None:
            return read_raw_zone(spark, target)
    wanted = raw.where(F.col("landing_date").between(F.lit(start), F.lit(end)))
    staged = bars.current_rows(wanted).checkpoint(eager=True)
    writes = wanted.groupBy("landing_date", "symbol", utc_instant("ingested_at").alias("written")).count()
    expected = (writes.groupBy("landing_date", "symbol").agg(F.max_by("count", "written").alias("n"))
                .groupBy("landing_date").agg(F.sum("n").alias("n")))
    got = staged.groupBy("landing_date").agg(F.count(F.lit(1)).alias("m"))
    mismatched = (expected.join(got, "landing_date", "full")
                  .where(~F.col("n").eqNullSafe(F.col("m"))).limit(5).collect())
    if mismatched:
        raise RuntimeError(f"compaction row counts differ for {mismatched}; nothing replaced")
    storage.replace_partitions(staged, target, "landing_date", start, end, sort_cols=["symbol"])
    return read_raw_zone(spark, target)


def lookback_scan(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """Current rows landed on ``run_date`` or the calendar day before.

    Bad, undated and repeated rows are kept. The landing-date filter prunes
    partitions of a zone partitioned by landing date. Fails when both days
    are absent.
    """
    lo = F.date_sub(F.lit(run_date).cast("date"), 1)
    wanted = raw.where(F.col("landing_date").between(lo, F.lit(run_date).cast("date")))
    rows = bars.current_rows(wanted)
    if rows.isEmpty():
        raise GateFailed(f"no landed rows on {run_date} or the day before")
    return rows


# ---- transform and load ---------------------------------------------------------------------

@dataclass
class RunCounts:
    """Row counts a run checks: rejected (quarantined) and written (processed) rows."""

    rejected: int = 0
    written: int = 0


def _classified(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Classified rows a run over ``[start, end]`` needs, stored once with their previous bars.

    A long range that covers every delivered date and landing needs the whole
    table, so it skips the slice joins and classifies the table directly.
    """
    checkpoint_root(raw.sparkSession)
    covers_all = False
    if (end - start).days > 31:
        lo_date, hi_date, lo_land, hi_land = raw.agg(
            F.min("date"), F.max("date"), F.min("landing_date"), F.max("landing_date")).first()
        covers_all = (lo_date is not None and start <= min(lo_date, lo_land)
                      and end >= max(hi_date, hi_land))
    classified = (bars.classified_rows(raw) if covers_all
                  else bars.classified_slice(raw, start, end, 1))
    return bars.stored_verdicts(classified)


def _processed_rows(classified: DataFrame, start: dt.date, end: dt.date,
                    clock: dt.datetime | None) -> DataFrame:
    feats = bars.features_from_stored(classified, 1)
    return (feats.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
            .withColumn("processed_at", _stamp(clock)))


def _quarantine_rows(classified: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return (bars.quarantine_from_classified(classified)
            .where(F.col("landing_date").between(F.lit(start), F.lit(end))))


def transform_range(spark: SparkSession, raw: DataFrame, start: dt.date, end: dt.date,
                    warehouse: Warehouse, clock: dt.datetime | None = None,
                    classified: DataFrame | None = None) -> tuple[DataFrame, RunCounts]:
    """Quarantine bad rows landed in the range and write processed bars of its dates.

    Fails before replacing anything when the range has no processed rows.
    Returns the processed rows (derived from the stored bars, the
    same rows that were stored) and the run's counts. A caller
    that already classified the range passes ``classified`` to reuse it.
    """
    apply_defaults(spark)
    if classified is None:
        classified = _classified(raw, start, end)
    clock = run_clock(clock)  # one processing time for the stored and the returned rows
    processed = _processed_rows(classified, start, end, clock)
    if processed.isEmpty():
        raise GateFailed(f"no processed rows for {start}..{end}; nothing replaced")
    counts = RunCounts()
    counts.rejected = storage.replace_partitions(
        _quarantine_rows(classified, start, end), warehouse.quarantine, "landing_date",
        start, end, sort_cols=["symbol"])
    counts.written = storage.replace_partitions(
        classified, warehouse.processed, "trade_date", start, end, sort_cols=["symbol"],
        finish=lambda rows: _processed_rows(rows, start, end, clock))
    return processed.select(*schemas.PROCESSED_COLUMNS), counts


def read_processed(spark: SparkSession, warehouse: Warehouse, start: dt.date,
                   end: dt.date) -> DataFrame:
    """Stored processed bars of ``[start, end]``."""
    stored = storage.read_store(spark, warehouse.processed, PROCESSED_SCHEMA)
    return (stored.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
            .select(*schemas.PROCESSED_COLUMNS))


def daily_transform(spark: SparkSession, raw: DataFrame, run_date: dt.date,
                    warehouse: Warehouse, clock: dt.datetime | None = None
                    ) -> tuple[DataFrame, RunCounts]:
    """The daily transform of one run date (a range of one day)."""
    return transform_range(spark, raw, run_date, run_date, warehouse, clock)


def transform_stored_day(spark: SparkSession, run_date: dt.date, warehouse: Warehouse,
                         clock: dt.datetime | None = None) -> tuple[DataFrame, RunCounts]:
    """The daily transform of one run date from the stored zone; only landings that the
    delivery index lists for it are opened."""
    rows = delivery_index.rows_for_run(spark, warehouse, run_date, run_date)
    return daily_transform(spark, rows, run_date, warehouse, clock)


def history_load(spark: SparkSession, processed: DataFrame | None, start: dt.date, end: dt.date,
                 run_id: str, warehouse: Warehouse) -> tuple[DataFrame, int]:
    """Load processed bars of ``[start, end]`` into the history table, stamped with ``run_id``.

    Without ``processed``, the stored processed bars are loaded. They lie in one folder
    per date already, so they are neither computed again nor shuffled.
    Creates the history store partitioned by ``trade_date`` if absent,
    replaces only the loaded dates, empties dates of the range that have no
    bars any more, and fails before replacing when nothing would be loaded.
    """
    apply_defaults(spark)
    storage.ensure_store(spark, warehouse.history, HISTORY_SCHEMA, "trade_date")
    source = read_processed(spark, warehouse, start, end) if processed is None else processed
    rows = (source.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
            .select(*schemas.PROCESSED_COLUMNS)
            .withColumn("pipeline_run_id", F.lit(run_id)))
    if rows.isEmpty():
        raise GateFailed(f"nothing to load for {start}..{end}; history unchanged")
    loaded = storage.replace_partitions(rows, warehouse.history, "trade_date", start, end,
                                        sort_cols=["symbol"], in_place=processed is None)
    published.follow_stores(spark, warehouse)
    return read_history(spark, warehouse, start, end), loaded


def register_history_table(spark: SparkSession, warehouse: Warehouse,
                           name: str = "history") -> None:
    """Declare the typed history table over its folder in the session catalog.

    Call it again after a load to list newly stored dates.
    """
    storage.ensure_store(spark, warehouse.history, HISTORY_SCHEMA, "trade_date")
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in HISTORY_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"PARTITIONED BY (trade_date) LOCATION '{warehouse.history}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def read_history(spark: SparkSession, warehouse: Warehouse, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    hist = storage.read_store(spark, warehouse.history, HISTORY_SCHEMA)
    if start is not None and end is not None:
        hist = hist.where(F.col("trade_date").between(F.lit(start), F.lit(end)))
    return hist.select(*schemas.HISTORY_COLUMNS)


# ---- marts ---------------------------------------------------------------------------------

def require_assertions(report: DataFrame) -> DataFrame:
    """Raise :class:`AssertionsFailed` when any data test failed; return the report's few rows."""
    rows = report.collect()
    failed = [row for row in rows if not row["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['check_name']}={r['failing_rows']}" for r in failed)
        raise AssertionsFailed(f"data tests failed: {names}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def load_dimension(spark: SparkSession, meta: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the stored symbol dimension whole; conflicted symbols are flagged, not blocked."""
    sectors.symbol_dimension(meta).write.mode("overwrite").parquet(warehouse.dimension)
    return spark.read.parquet(warehouse.dimension)


def update_marts(spark: SparkSession, history: DataFrame, meta: DataFrame, warehouse: Warehouse) -> None:
    """Test history, then refresh the stored marts; build them in full if the dimension is new or has changed."""
    columns = ["symbol", "sector", "market_cap_bucket"]
    stored = storage.read_store(spark, warehouse.dimension, schemas.SYMBOL_META).select(columns)
    now = meta.select(columns)
    if stored.isEmpty() or not (now.exceptAll(stored).isEmpty() and stored.exceptAll(now).isEmpty()):
        build_marts(spark, history, meta, warehouse)
        return
    require_assertions(quality.mart_assertions(history, rolling.staged_bars(history)))
    marts.refresh_marts(spark, history, now, warehouse)
    published.follow_stores(spark, warehouse)


def build_marts(spark: SparkSession, history: DataFrame, meta: DataFrame,
                warehouse: Warehouse) -> DataFrame:
    """Test history and staging, then rebuild both marts in full from them.

    Returns one row per built model with its row count. The two mart tables
    are replaced whole; a failing data test raises before that.
    """
    apply_defaults(spark)
    dim = load_dimension(spark, meta, warehouse).select("symbol", "sector", "market_cap_bucket")
    staged = rolling.staged_bars(history)
    require_assertions(quality.mart_assertions(history, staged))
    marts.write_marts(rolling.rolling_metrics(staged), sectors.sector_performance(sectors.sector_enrichment(staged, dim)), warehouse)
    published.follow_stores(spark, warehouse)
    mart_stored = marts.read_rolling_mart(spark, warehouse)
    sector_stored = marts.read_sector_mart(spark, warehouse)
    counts = [("staged_bars", staged), ("rolling_metrics", mart_stored),
              ("sector_performance", sector_stored)]
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
              for name, df in counts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---- whole flows ---------------------------------------------------------------------------

def range_backfill(spark: SparkSession, raw: DataFrame, meta: DataFrame, start: dt.date,
                   end: dt.date, run_id: str, warehouse: Warehouse,
                   clock: dt.datetime | None = None,
                   passed: set[dt.date] | None = None) -> DataFrame:
    """Run the whole daily flow over ``[start, end]`` in one job; safe to rerun.

    Quarantines bad rows landed in the range, replaces processed and history
    partitions of the range only, rebuilds both marts over all history and
    runs the data tests. Each weekday of the range gets a record in the run log:
    a success for the dates in ``passed`` (by default those that got bars), a
    failure for the others. Returns the history rows of the range.
    """
    started = run_clock(clock)
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    days = [day for day in days if day.weekday() < 5]
    try:
        transform_range(spark, raw, start, end, warehouse, clock)
        loaded, _ = history_load(spark, None, start, end, run_id, warehouse)
        build_marts(spark, read_history(spark, warehouse), meta, warehouse)
    except Exception:
        record_runs(spark, warehouse, days, run_id, "failed", started, run_clock())
        raise
    filled = passed if passed is not None else {
        r[0] for r in loaded.select("trade_date").distinct().collect()}
    for state, dates in (("success", filled.intersection(days)), ("failed", set(days) - filled)):
        record_runs(spark, warehouse, sorted(dates), run_id, state, started, run_clock())
    return loaded


def date_islands(dates: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Group sorted dates into runs of consecutive weekdays (weekends bridge a run)."""
    spans: list[tuple[dt.date, dt.date]] = []
    for day in sorted(dates):
        if spans:
            lo, hi = spans[-1]
            gap = (day - hi).days
            bridged = all((hi + dt.timedelta(days=k)).weekday() >= 5 for k in range(1, gap))
            if gap == 1 or bridged:
                spans[-1] = (lo, day)
                continue
        spans.append((day, day))
    return spans



def runs_to_redo(runs: DataFrame, holidays: DataFrame, raw: DataFrame) -> DataFrame:
    """Run dates whose latest run did not succeed (or that never ran).

    Candidates are the Monday-Friday non-holiday dates from the first logged
    run through the newest landing. The latest run of a date has the greatest
    ``started_at`` (ties: greatest ``run_id``).
    """
    lo = runs.agg(F.min("logical_date")).first()[0]
    hi = raw.agg(F.max("landing_date")).first()[0]
    days = weekdays(runs.sparkSession, lo, hi, "run_date")
    days = flag_holidays(days, "run_date", holidays).where(~F.col("is_holiday"))
    newest = Window.partitionBy("logical_date").orderBy(F.desc("started_at"), F.desc("run_id"))
    latest = (runs.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
              .select(F.col("logical_date").alias("run_date"),
                      F.col("state").alias("last_state"), F.col("run_id").alias("last_run_id")))
    return (days.select("run_date").join(latest, "run_date", "left")
            .where(F.col("last_state").isNull() | (F.col("last_state") != "success"))
            .select("run_date", "last_state", "last_run_id"))


RUN_LOG_SCHEMA = ("run_id string, logical_date date, run_type string, state string, "
                  "started_at timestamp, ended_at timestamp")


def record_runs(spark: SparkSession, warehouse: Warehouse, dates: list[dt.date], run_id: str,
                state: str, started: dt.datetime, ended: dt.datetime | None) -> None:
    """Append one run record per date to the warehouse run log."""
    rows = [(f"{run_id}__{d.isoformat()}", d, "manual", state, run_clock(started),
             run_clock(ended) if ended else None) for d in dates]
    if rows:
        spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(
            warehouse.run_log)


def all_runs(spark: SparkSession, runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """The given run log plus the runs recorded in the warehouse."""
    from tickwork.schemas import PIPELINE_RUNS
    recorded = storage.read_store(spark, warehouse.run_log, PIPELINE_RUNS)
    return runs.select(*PIPELINE_RUNS.fieldNames()).unionByName(
        recorded.select(*PIPELINE_RUNS.fieldNames()))


def resume_backfill(spark: SparkSession, raw: DataFrame, meta: DataFrame, runs: DataFrame,
                    holidays: DataFrame, run_id: str, warehouse: Warehouse,
                    clock: dt.datetime | None = None) -> DataFrame:
    """Redo only the run dates whose latest run did not succeed, then rebuild the marts.

    The dates to redo are grouped into runs of consecutive weekdays; each is
    transformed and loaded as one range, so succeeded dates between them are
    left untouched. Each redone date is recorded in the warehouse run log, as a
    success where it got bars, so a resume right after a successful one finds
    nothing. Returns the dates redone.
    """
    started = run_clock(clock)
    todo = runs_to_redo(all_runs(spark, runs, warehouse), holidays, raw)
    dates = [r[0] for r in todo.select("run_date").collect()]
    done = []
    for lo, hi in date_islands(dates):
        island = [d for d in dates if lo <= d <= hi]
        try:
            transform_range(spark, raw, lo, hi, warehouse, clock)
            loaded, _ = history_load(spark, None, lo, hi, run_id, warehouse)
            filled = {r[0] for r in loaded.select("trade_date").distinct().collect()}
        except GateFailed:
            filled = set()
        record_runs(spark, warehouse, [day for day in island if day not in filled], run_id,
                    "failed", started, run_clock())
        done.extend(day for day in island if day in filled)
    if done:
        build_marts(spark, read_history(spark, warehouse), meta, warehouse)
        record_runs(spark, warehouse, done, run_id, "success", started, run_clock())
    return spark.createDataFrame([(d,) for d in done], "run_date date")


FEATURE_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "prev_close", "daily_return",
                         "vwap", "dollar_volume", "intraday_range_pct", "gap_pct", "is_green"]


def history_changes(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Bars that change once writes after ``cutoff`` (a UTC instant) are taken into account.

    Old features use only rows ingested at or before the cutoff, new features
    all rows. A revised close also updates the next bar, whose previous
    close changes. ``change`` is ``insert``, ``delete`` or ``update``. Only the
    trade dates that the later writes can change are computed and compared.
    """
    dates = bars.dates_decided_by(raw, landing.written_after(raw, cutoff))
    old, new = (bars.features_on_dates(rows, dates) for rows in (landing.written_by(raw, cutoff), raw))
    o = old.select("symbol", "trade_date", *FEATURE_VALUE_COLUMNS,
                   F.lit(True).alias("_in_old")).alias("o")
    n = new.select("symbol", "trade_date", *FEATURE_VALUE_COLUMNS,
                   F.lit(True).alias("_in_new")).alias("n")
    joined = o.join(n, ["symbol", "trade_date"], "full")
    change = (F.when(F.col("o._in_old").isNull(), "insert")
              .when(F.col("n._in_new").isNull(), "delete")
              .when(null_safe_differs(FEATURE_VALUE_COLUMNS, "o", "n"), "update"))
    return (joined.select("symbol", "trade_date", change.alias("change"))
            .where(F.col("change").isNotNull()))


def merge_corrections(spark: SparkSession, raw: DataFrame, meta: DataFrame,
                      cutoff: dt.datetime, run_id: str, warehouse: Warehouse,
                      clock: dt.datetime | None = None) -> DataFrame:
    """Apply later corrections to history as one merge, then refresh the marts.

    Every trade date holding an insert, update or delete is rewritten from
    the new features in one partition replace (deleted-only dates are
    emptied); other dates are untouched. Bars that did not change keep the
    processing time and run id they are stored with. Returns the changes applied.
    """
    apply_defaults(spark)
    changes = history_changes(raw, cutoff).checkpoint(eager=True)
    dates = sorted(r[0] for r in changes.select("trade_date").distinct().collect())
    if dates:
        storage.ensure_store(spark, warehouse.history, HISTORY_SCHEMA, "trade_date")
        key = ["symbol", "trade_date"]
        stored = (read_history(spark, warehouse).where(F.col("trade_date").isin(dates))
                  .select(*key, F.col("processed_at").alias("_at"), F.col("pipeline_run_id").alias("_run"))
                  .join(changes.select(*key), key, "left_anti"))
        rows = (bars.features_on_dates(raw, dates)
                .join(stored, key, "left")
                .withColumn("processed_at", F.coalesce("_at", _stamp(clock)))
                .withColumn("pipeline_run_id", F.coalesce("_run", F.lit(run_id)))
                .select(*schemas.HISTORY_COLUMNS).checkpoint(eager=True))  # before its source is replaced
        storage.replace_partitions(rows, warehouse.history, "trade_date",
                                   sort_cols=["symbol"], owned=dates)
        published.follow_stores(spark, warehouse)
        update_marts(spark, read_history(spark, warehouse), meta, warehouse)
    return changes


DAILY_RUN_SCHEMA = ("run_date date, is_trading_day boolean, ingested long, failed long, "
                    "issues long, rejected long, written long, gate string, loaded long")


def daily_run(spark: SparkSession, raw: DataFrame, lists: DataFrame, meta: DataFrame,
              holidays: DataFrame, run_date: dt.date, run_id: str, warehouse: Warehouse,
              clock: dt.datetime | None = None) -> DataFrame:
    """The daily entry point for one run date; returns its one-row summary.

    Audits the files landed on the date, quarantines its bad rows, writes its
    processed bars, loads them into history with ``run_id``, runs the data
    tests and refreshes both marts. The market-day flag is reported but does
    not stop the run. The gates (nothing landed, nothing to write) stop the
    run before anything is replaced. The summary is logged even when a step
    fails; the failure is then raised.
    """
    apply_defaults(spark)
    day = F.lit(run_date).cast("date")
    summary = {"run_date": run_date, "is_trading_day": None, "ingested": 0, "failed": 0,
               "issues": 0, "rejected": 0, "written": 0, "gate": "no_symbols", "loaded": 0}
    started, state = run_clock(clock), "failed"
    try:
        cal = trading_calendar(holidays, run_date, run_date).first()
        summary["is_trading_day"] = bool(cal["is_trading_day"])
        landed_today = raw.where(F.col("landing_date") == day)
        expected = universe.universe_on_date(lists, run_date, run_date)
        coverage = universe.ingest_coverage(expected, landed_today, run_date, run_date)
        audit = quality.raw_audit(expected, landed_today)
        row = quality.run_summary(coverage, audit).first()
        if row is not None:
            summary.update(ingested=row["ingested"], failed=row["failed"], issues=row["issues"])
        classified = _classified(raw, run_date, run_date)
        summary["rejected"] = (bars.quarantine_from_classified(classified)
                               .where(F.coalesce("trade_date", "landing_date") == day).count())
        summary["written"] = (bars.features_from_stored(classified, 1)
                              .where(F.col("trade_date") == day).count())
        summary["gate"] = ("no_symbols" if summary["ingested"] == 0 else
                           "no_rows" if summary["written"] == 0 else "ok")
        if summary["gate"] == "ok":
            transform_range(spark, raw, run_date, run_date, warehouse, clock, classified=classified)
            loaded, n = history_load(spark, None, run_date, run_date, run_id, warehouse)
            summary["loaded"] = n
            update_marts(spark, read_history(spark, warehouse), meta, warehouse)
            state = "success"
    finally:
        LOG.info("run summary %s", summary)
        record_runs(spark, warehouse, [run_date], run_id, state, started, run_clock())
    return spark.createDataFrame([tuple(summary[k] for k in (
        "run_date", "is_trading_day", "ingested", "failed", "issues", "rejected", "written",
        "gate", "loaded"))], DAILY_RUN_SCHEMA)


def audit_gates(gates: DataFrame, audit: DataFrame, max_issues: int = 0) -> DataFrame:
    """Row-count gates with the raw audit as one more gate.

    ``gates`` comes from :func:`tickwork.operators.quality.row_count_gates` and
    ``audit`` from :func:`tickwork.operators.quality.raw_audit`. Files without rows
    are no issue here. ``loaded`` is what a run loads for the date.
    """
    issues = (audit.where("issue != 'no_rows'").groupBy(F.col("landing_date").alias("run_date"))
              .agg(F.count("*").alias("issues")))
    gate = (F.when(F.col("gate") == "no_symbols", "no_symbols")
            .when(F.col("issues") > max_issues, "audit").otherwise(F.col("gate")))
    return (gates.join(issues, "run_date", "left").na.fill(0, ["issues"]).withColumn("gate", gate)
            .select("run_date", "landed_symbols", "issues", "gate",
                    F.when(F.col("gate") == "ok", F.col("written")).otherwise(0).alias("loaded")))


def strict_run(spark: SparkSession, raw: DataFrame, gated: DataFrame, start: dt.date, end: dt.date,
               run_id: str, warehouse: Warehouse, clock: dt.datetime | None = None) -> DataFrame:
    """Load the dates of ``[start, end]`` that pass every gate of ``gated``; leave the others as stored.

    Bad rows are quarantined for all dates. Features come from all clean bars, so a
    blocked date does not change its neighbours. Raises :class:`GateFailed` when a
    single date is asked for and blocked. Returns ``gated``, from :func:`audit_gates`.
    """
    apply_defaults(spark)
    gated = gated.checkpoint(eager=True)
    classified = _classified(raw, start, end)
    storage.replace_partitions(_quarantine_rows(classified, start, end), warehouse.quarantine,
                               "landing_date", start, end, sort_cols=["symbol"])
    passed = [r[0] for r in gated.where("gate = 'ok'").select("run_date").collect()]
    if start == end and not passed:
        raise GateFailed(f"{start} is blocked: {gated.first()}")
    if passed:
        storage.ensure_store(spark, warehouse.history, HISTORY_SCHEMA, "trade_date")
        rows = (_processed_rows(classified, start, end, clock).where(F.col("trade_date").isin(passed))
                .withColumn("pipeline_run_id", F.lit(run_id)).select(*schemas.HISTORY_COLUMNS))
        storage.replace_partitions(rows, warehouse.history, "trade_date", sort_cols=["symbol"], owned=passed)
        published.follow_stores(spark, warehouse)
    return gated
