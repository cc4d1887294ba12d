"""Landing-zone metrics: late data, rewrites, repeated deliveries and ingest volume.

All of them start from :func:`tickwork.operators.bars.deliveries` (distinct raw
rows with their copy count), so repeated rows are counted exactly without
being shuffled one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.columns import utc_instant
from tickwork.operators import bars, rolling
from tickwork.operators.bars import deliveries


def _file_summaries(raw: DataFrame) -> DataFrame:
    """One row per ``(landing_date, symbol)`` file with counts over its current write."""
    rows = deliveries(raw)
    pair = Window.partitionBy("symbol", "landing_date")
    marked = rows.withColumn("_current",
                             F.col("ingested_ts") == F.max("ingested_ts").over(pair))
    current_copies = F.when(F.col("_current"), F.col("copies")).otherwise(0)
    return marked.groupBy("landing_date", "symbol").agg(
        F.sum(current_copies).alias("rows"),
        F.sum(F.when(F.col("date") < F.col("landing_date"), current_copies).otherwise(0))
        .alias("back_dated_rows"),
        F.sum(F.when(F.col("date").isNull(), current_copies).otherwise(0)).alias("undated_rows"),
        F.max_by("ingested_at", "ingested_ts").alias("_latest_stamp"),
        F.count_distinct("ingested_ts").alias("_instants"),
    )


def late_rows_by_landing(raw: DataFrame) -> DataFrame:
    """Per landing date: current rows, back-dated and undated rows, late and rewritten files.

    A file is late when its current write's UTC day (the date part of the
    stamp) is after its landing date, and rewritten when the landing holds more
    than one distinct write instant for it.
    """
    files = _file_summaries(raw)
    late = F.to_date(F.substring("_latest_stamp", 1, 10)) > F.col("landing_date")
    return files.groupBy("landing_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("back_dated_rows").cast("long").alias("back_dated_rows"),
        F.sum("undated_rows").cast("long").alias("undated_rows"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(late).alias("late_files"),
        F.count_if(F.col("_instants") > 1).alias("rewritten_files"),
    )


def repeated_bar_keys(raw: DataFrame) -> DataFrame:
    """Bar keys delivered by more than one write, and whether the deliveries disagree.

    A write is a distinct ``(landing_date, ingest instant)``; versions count
    distinct price/volume tuples with NULLs equal.
    """
    rows = deliveries(raw).where(F.col("date").isNotNull())
    prices = F.struct("open", "high", "low", "close", "volume")
    return (rows.groupBy("symbol", F.col("date").alias("trade_date"))
            .agg(F.count_distinct(F.struct("landing_date", "ingested_ts")).alias("writes"),
                 F.count_distinct("landing_date").alias("landings"),
                 F.count_distinct(prices).alias("versions"))
            .where(F.col("writes") > 1)
            .withColumn("revised", F.col("versions") > 1))


def approx_symbols_per_landing(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing date, an estimate of distinct symbols (HyperLogLog++) and the exact row count.

    The sketch is merged map-side, so the cost is one pass and a tiny
    shuffle even when one landing date holds a large share of all rows.
    """
    return raw.groupBy("landing_date").agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
        F.count(F.lit(1)).alias("rows"))


def row_fates(raw: DataFrame) -> DataFrame:
    """How many landed rows of each landing date met which fate; the fates add up to all rows.

    In the order in which they apply: ``old_write`` (its file was written again),
    ``old_landing`` (a later landing delivered the same bar), ``repeat`` (an exact
    copy within its file), ``quarantined``, ``unstaged`` (clean, but unfit for the
    marts) and ``staged``.
    """
    current = bars.current_deliveries(raw)
    newest = F.max("landing_date").over(Window.partitionBy("symbol", "date"))
    replaced = F.col("date").isNotNull() & (F.col("landing_date") < newest)
    delivered = (current.select("landing_date", "copies", replaced.alias("replaced")).groupBy("landing_date")
                 .agg(F.sum("copies").alias("current"),
                      F.sum(F.when(F.col("replaced"), F.col("copies")).otherwise(0)).alias("old_landing")))
    kept = F.size("reasons") == 0
    staged = F.coalesce(rolling.staging_condition(), F.lit(False))
    resolved = (bars.resolved_rows(current).withColumn("reasons", bars.reasons_column()).groupBy("landing_date")
                .agg(F.count_if(~kept).alias("quarantined"), F.count_if(kept & ~staged).alias("unstaged"),
                     F.count_if(kept & staged).alias("staged")))
    fates = (raw.groupBy("landing_date").agg(F.count("*").alias("landed"))
             .join(delivered, "landing_date").join(resolved, "landing_date", "left")
             .na.fill(0, ["quarantined", "unstaged", "staged"]))
    passed = F.col("quarantined") + F.col("unstaged") + F.col("staged")
    counted = fates.select("landing_date", F.explode(F.create_map(
        F.lit("old_write"), F.col("landed") - F.col("current"), F.lit("old_landing"), F.col("old_landing"),
        F.lit("repeat"), F.col("current") - F.col("old_landing") - passed, F.lit("quarantined"), F.col("quarantined"),
        F.lit("unstaged"), F.col("unstaged"), F.lit("staged"), F.col("staged"))).alias("fate", "rows"))
    return counted.where("rows > 0")


def _is_written_by(cutoff: dt.datetime) -> Column:
    instant = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=dt.timezone.utc)
    return F.coalesce(utc_instant("ingested_at") <= F.lit(instant).cast("timestamp"), F.lit(False))


def written_by(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The landed rows written at or before ``cutoff``; a time without zone is UTC."""
    return raw.where(_is_written_by(cutoff))


def written_after(raw: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """All landed rows that :func:`written_by` leaves out."""
    return raw.where(~_is_written_by(cutoff))
