"""Data-quality reports: raw audit, run summary, quarantine counts, gates and assertions.

The raw audit reports and never blocks; the mart assertions are the blocking
tests of a run (see :func:`tickwork.plans.jobs.require_assertions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwork.functions.columns import utc_instant
from tickwork.operators.bars import missing_if_nan
from tickwork.session import dealt_by


def file_issue_counts(raw: DataFrame) -> DataFrame:
    """Per ``(landing_date, symbol)`` file: current rows and the three audit counts.

    Repeated rows count each time (via ``copies``); undated rows count too. A NaN
    cell counts as NULL. Rows are counted per write before the latest write of each
    file is chosen, so only counts are shuffled and nothing is sorted.
    """
    cell = {name: missing_if_nan(name) for name in ["open", "high", "low", "close", "volume"]}
    writes = raw.groupBy("landing_date", "symbol", utc_instant("ingested_at").alias("_written")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(sum(value.isNull().cast("long") for value in cell.values())).alias("null_ohlcv"),
        F.count_if(cell["high"] < cell["low"]).alias("inverted_range"),
        F.count_if(cell["close"] <= 0).alias("non_positive_close"),
    ).where(F.col("_written").isNotNull())
    return writes.groupBy("landing_date", "symbol").agg(*[
        F.max_by(name, "_written").alias(name)
        for name in ["rows", "null_ohlcv", "inverted_range", "non_positive_close"]])


def raw_audit(expected: DataFrame, raw: DataFrame) -> DataFrame:
    """Issues per expected ``(landing_date, symbol)``: ``no_rows`` or the non-zero cell/row counts.

    ``expected`` has columns ``run_date`` and ``symbol`` (see
    :func:`tickwork.operators.universe.universe_on_date`).
    """
    return audit_from_counts(expected, file_issue_counts(raw))


def audit_from_counts(expected: DataFrame, counts: DataFrame) -> DataFrame:
    """Audit issues of expected files from stored per-file counts (see :func:`file_issue_counts`).

    Stored counts take so little space in files that Spark would send all of them to every task;
    the hint has both sides sorted instead.
    """
    wanted = dealt_by(expected.select(F.col("run_date").alias("landing_date"), "symbol"), "landing_date", "symbol")
    joined = wanted.join(counts.hint("merge"), ["landing_date", "symbol"], "left")
    issues = F.when(
        F.col("rows").isNull(),
        F.array(F.struct(F.lit("no_rows").alias("issue"), F.lit(0).cast("long").alias("n"))),
    ).otherwise(F.array(*[
        F.struct(F.lit(name).alias("issue"), F.col(name).cast("long").alias("n"))
        for name in ["null_ohlcv", "inverted_range", "non_positive_close"]]))
    exploded = joined.select("landing_date", "symbol", F.inline(issues))
    return exploded.where((F.col("issue") == "no_rows") | (F.col("n") > 0))


def run_summary(coverage: DataFrame, audit: DataFrame) -> DataFrame:
    """Per run date with expected symbols: landed and failed counts, failed names, issues.

    The failed names of one date are bounded by that date's universe, which is
    why collecting them into a sorted array is safe.
    """
    exp = coverage.where("expected")
    per_day = exp.groupBy("run_date").agg(
        F.count_if(F.col("landed")).alias("ingested"),
        F.count_if(~F.col("landed")).alias("failed"),
        F.sort_array(F.collect_list(F.when(~F.col("landed"), F.col("symbol"))))
        .alias("failed_symbols"))
    issues = (audit.where(F.col("issue") != "no_rows")
              .groupBy(F.col("landing_date").alias("run_date"))
              .agg(F.count(F.lit(1)).alias("issues")))
    return (per_day.join(issues, "run_date", "left")
            .select("run_date", "ingested", "failed", "failed_symbols",
                    F.coalesce("issues", F.lit(0)).cast("long").alias("issues")))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per landing date and reason (a row counts under each of its reasons)."""
    return (quarantine.select("landing_date", F.explode("reasons").alias("reason"))
            .groupBy("landing_date", "reason").agg(F.count(F.lit(1)).alias("rows")))


def row_count_gates(run_dates: DataFrame, summary: DataFrame, quarantine: DataFrame,
                    features: DataFrame) -> DataFrame:
    """Per run date: landed symbols, rejected and written rows, and the gate that stops the run.

    ``no_symbols`` when nothing landed, ``no_rows`` when nothing would be
    written, else ``ok``. A run stops at a failing gate before it replaces
    stored data.
    """
    rejected = (quarantine
                .select(F.coalesce("trade_date", "landing_date").alias("run_date"))
                .groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected")))
    written = (features.groupBy(F.col("trade_date").alias("run_date"))
               .agg(F.count(F.lit(1)).alias("written")))
    landed = summary.select("run_date", F.col("ingested").alias("landed_symbols"))
    out = (run_dates.select("run_date")
           .join(landed, "run_date", "left")
           .join(rejected, "run_date", "left")
           .join(written, "run_date", "left"))
    zero = F.lit(0).cast("long")
    out = out.select("run_date",
                     F.coalesce("landed_symbols", zero).alias("landed_symbols"),
                     F.coalesce("rejected", zero).alias("rejected"),
                     F.coalesce("written", zero).alias("written"))
    gate = (F.when(F.col("landed_symbols") == 0, "no_symbols")
            .when(F.col("written") == 0, "no_rows").otherwise("ok"))
    return out.withColumn("gate", gate)


# The nine blocking data tests: (model, check name, predicate a row must satisfy).
# A predicate that evaluates to NULL passes, as in SQL data tests.
ASSERTIONS = [
    ("history", "not_null_symbol", "symbol IS NOT NULL"),
    ("history", "not_null_trade_date", "trade_date IS NOT NULL"),
    ("history", "not_null_close", "close IS NOT NULL"),
    ("staging", "not_null_symbol", "symbol IS NOT NULL"),
    ("staging", "not_null_trade_date", "trade_date IS NOT NULL"),
    ("staging", "not_null_close_price", "close_price IS NOT NULL"),
    ("staging", "not_null_volume", "volume IS NOT NULL"),
    ("staging", "close_price_non_negative", "close_price >= 0"),
    ("staging", "high_not_below_low", "high_price >= low_price"),
]


def mart_assertions(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Failing-row counts of the nine data tests, one aggregation pass per model."""
    frames = []
    for model, df in (("history", history), ("staging", staging)):
        checks = [(name, pred) for m, name, pred in ASSERTIONS if m == model]
        counts = df.agg(*[
            F.count_if(F.coalesce(~F.expr(pred), F.lit(False))).alias(name)
            for name, pred in checks])
        frames.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(name).alias("check_name"),
                     F.col(name).cast("long").alias("failing_rows"))
            for name, _ in checks]))))
    out = frames[0].unionByName(frames[1])
    return out.withColumn("passed", F.col("failing_rows") == 0)


def symbol_coverage(raw: DataFrame, bars: DataFrame, clean: DataFrame, quarantine: DataFrame,
                    gaps: DataFrame) -> DataFrame:
    """Per symbol: life span, bar keys, clean bars, quarantined rows and missing trading days."""
    symbols = raw.select("symbol").distinct()
    spans = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("bars"))
    n_clean = clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("clean"))
    n_quar = quarantine.groupBy("symbol").agg(F.count(F.lit(1)).alias("quarantined"))
    n_gaps = gaps.groupBy("symbol").agg(F.count(F.lit(1)).alias("missing_days"))
    out = (symbols.join(spans, "symbol", "left").join(n_clean, "symbol", "left")
           .join(n_quar, "symbol", "left").join(n_gaps, "symbol", "left"))
    zero = F.lit(0).cast("long")
    return out.select("symbol", "first_date", "last_date",
                      F.coalesce("bars", zero).alias("bars"),
                      F.coalesce("clean", zero).alias("clean"),
                      F.coalesce("quarantined", zero).alias("quarantined"),
                      F.coalesce("missing_days", zero).alias("missing_days"))

