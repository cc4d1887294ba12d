"""Universe lists: which symbols the ingester must fetch on each run date.

A list is versioned: a version applies from its ``valid_from`` until the next
version of the same list. Names are split on commas, trimmed, and compared
exactly (case kept).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.columns import is_weekend, split_names
from tickwork.session import dealt_by


def universe_members(lists: DataFrame) -> DataFrame:
    """One row per listed name of each list version, with its 1-based position."""
    return lists.select(
        "list_id", "list_name", "valid_from",
        F.posexplode(split_names("symbols")).alias("_pos", "symbol"),
    ).select("list_id", "list_name", "valid_from",
             (F.col("_pos") + 1).cast("int").alias("position"), "symbol")


def version_spans(lists: DataFrame) -> DataFrame:
    """Each list version with ``valid_to``: the day before the list's next version (or NULL)."""
    by_list = Window.partitionBy("list_name").orderBy("valid_from")
    return lists.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_list), 1))


def universe_on_date(lists: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct ``(run_date, symbol)`` pairs the ingester must fetch, Monday-Friday in range.

    The spans in which lists name a symbol are cut so that none overlaps an earlier one.
    Each then expands into its run dates, and no pair arises twice. Names are dealt over
    all shuffle partitions before that, as a short list expands into very many rows.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    spans = version_spans(lists)
    first = F.greatest("valid_from", lo)
    last = F.least(F.coalesce("valid_to", hi), hi)
    members = spans.select(
        F.explode(split_names("symbols")).alias("symbol"), first.alias("_first"),
        last.alias("_last")).where(F.col("_first") <= F.col("_last"))
    earlier = (Window.partitionBy("symbol").orderBy("_first", "_last")
               .rowsBetween(Window.unboundedPreceding, -1))
    uncovered = (dealt_by(members, "symbol")
                 .withColumn("_first", F.greatest("_first", F.date_add(F.max("_last").over(earlier), 1)))
                 .where(F.col("_first") <= F.col("_last")))
    days = uncovered.select(
        F.explode(F.sequence("_first", "_last")).alias("run_date"), "symbol")
    return days.where(~is_weekend("run_date"))


def landed_pairs(raw: DataFrame) -> DataFrame:
    """Distinct ``(landing_date, symbol)`` pairs with any row, whatever its content."""
    return raw.select("landing_date", "symbol").distinct()


def ingest_coverage(expected: DataFrame, raw: DataFrame, start: dt.date,
                    end: dt.date) -> DataFrame:
    """Per run date, expected symbols that landed or failed, plus landings nobody asked for."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    landed = (landed_pairs(raw)
              .where(F.col("landing_date").between(lo, hi) & ~is_weekend("landing_date"))
              .select(F.col("landing_date").alias("run_date"), "symbol",
                      F.lit(True).alias("landed")))
    wanted = dealt_by(expected.select("run_date", "symbol", F.lit(True).alias("expected")), "run_date", "symbol")
    return (wanted.join(landed, ["run_date", "symbol"], "full")
            .select("run_date", "symbol",
                    F.coalesce("expected", F.lit(False)).alias("expected"),
                    F.coalesce("landed", F.lit(False)).alias("landed")))
