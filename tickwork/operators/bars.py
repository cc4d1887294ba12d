"""From delivered raw rows to clean daily bars and their per-bar features.

Resolution rules, applied in this order:

1. **Current write.** A landing file is one ``(landing_date, symbol)`` write; a
   later write replaces it, so only rows carrying the greatest ingest instant of
   their pair are current.
2. **Bar.** A current row with a date is a delivery of bar ``(symbol, date)``.
   When several landings deliver the same bar, the greatest landing date wins.
   Exact repeated rows count once.
3. **Classification.** A bar is bad when differing rows remain for its key, or
   its close, volume, high or low is NULL, or ``high < low``, or ``close <= 0``.
   Undated current rows are bad too. Bad rows go to quarantine with every
   reason that applies; nothing is silently lost.

Partitioning. Raw rows are hash-partitioned once by ``symbol``. The collapse of exact
copies and every later window (current write, bar resolution, previous close
and all rolling frames) is keyed by ``symbol`` plus something else and reuses
that single exchange. A symbol holds at most one bar per calendar day and a
bounded number of deliveries of each, so no symbol partition can grow with the
size of the universe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork import schemas
from tickwork.functions.columns import pct_change, safe_ratio, utc_instant
from tickwork.session import dealt_by, stored_once

# Quarantine reasons, in the order a row lists them.
REASONS = ["null_date", "duplicate_key", "null_close", "null_volume", "null_range",
           "inverted_range", "non_positive_close"]


def deliveries(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their number of exact ``copies`` and parsed ``ingested_ts``.

    The result is hash-partitioned by ``symbol``.
    """
    return (dealt_by(raw, "symbol").groupBy(*schemas.RAW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("ingested_ts", utc_instant("ingested_at")))


def needed_by_run(raw: DataFrame, start, end, max_gap_days: int | None = 1) -> Column:
    """Condition on the raw rows that a run over ``[start, end]`` needs.

    * rows dated in ``[start - max_gap_days, end]`` (all earlier dates when
      ``max_gap_days`` is None): the bars of the range and their lookback;
    * undated rows landed in the range;
    * every delivery on the other dates that a landing in the range delivered, so
      rows landed in the range are classified exactly as over the whole table.

    The dates that the range's landings delivered are collected (the calendar bounds
    them) and applied as a literal filter, so the scan skips the rest of the zone.
    """
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date")
    d = F.col("date")
    in_dates = d <= hi if max_gap_days is None else d.between(F.date_sub(lo, max_gap_days), hi)
    landed_in_range = F.col("landing_date").between(lo, hi)
    outside = sorted(r[0] for r in raw.where(landed_in_range & ~in_dates).select("date").distinct().collect())
    needed = in_dates | (d.isNull() & landed_in_range)
    return needed | d.isin(outside) if outside else needed


def run_slice(raw: DataFrame, start, end, max_gap_days: int | None = 1) -> DataFrame:
    """The raw rows that :func:`needed_by_run` selects."""
    return raw.where(needed_by_run(raw, start, end, max_gap_days))


def latest_only(rows: DataFrame) -> DataFrame:
    """The rows of the latest write of each ``(landing_date, symbol)`` file, by their ``ingested_ts``."""
    pair = Window.partitionBy("symbol", "landing_date")
    return (rows.withColumn("_latest", F.max("ingested_ts").over(pair))
            .where(F.col("ingested_ts") == F.col("_latest"))
            .drop("_latest"))


def current_writes(raw: DataFrame) -> DataFrame:
    """Rows of the latest writes for :func:`resolved_rows`, which drops repeats itself: copies are not counted."""
    return latest_only(dealt_by(raw, "symbol").withColumn("ingested_ts", utc_instant("ingested_at")))


def current_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct rows of the latest write of each ``(landing_date, symbol)`` file.

    Keeps ``copies`` so callers that count repeated rows can do so exactly.
    """
    return latest_only(deliveries(raw))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Turn distinct rows with a ``copies`` count back into repeated rows."""
    return (rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("_copy"))


def current_rows(raw: DataFrame) -> DataFrame:
    """The current landing zone: every row of the latest write of each file.

    Exact repeats inside a file stay repeated; all ten raw columns pass through.
    """
    return expand_copies(current_deliveries(raw)).select(*schemas.RAW_COLUMNS)


def missing_if_nan(name: str) -> Column:
    """A NaN cell counts as missing (NULL), so it is quarantined like one."""
    return F.when(~F.isnan(name), F.col(name))


def resolved_rows(current: DataFrame) -> DataFrame:
    """Typed bar rows after bar resolution, each distinct row once, with ``versions``.

    ``current`` is the output of :func:`current_writes`. Undated rows are
    kept (they are quarantined); dated rows keep only the greatest landing date
    of their ``(symbol, date)`` key. ``versions`` counts the distinct rows left
    for the key (1 for undated rows).
    """
    key = Window.partitionBy("symbol", "date")
    kept = (current
            .withColumn("_last_landing", F.max("landing_date").over(key))
            .where(F.col("date").isNull() | (F.col("landing_date") == F.col("_last_landing"))))
    typed = kept.select(
        "symbol",
        F.col("date").alias("trade_date"),
        "landing_date",
        *[missing_if_nan(name).alias(name) for name in ("open", "high", "low", "close")],
        missing_if_nan("volume").try_cast("long").alias("volume"),
        "ingested_at", "ingested_ts",
    ).dropDuplicates()
    versions = F.count(F.lit(1)).over(Window.partitionBy("symbol", "trade_date"))
    return typed.withColumn(
        "versions", F.when(F.col("trade_date").isNull(), F.lit(1)).otherwise(versions))


def reasons_column() -> Column:
    """Array of every quarantine reason that applies to a resolved row, in ``REASONS`` order."""
    c = F.col
    applies = {
        "null_date": c("trade_date").isNull(),
        "duplicate_key": c("versions") > 1,
        "null_close": c("close").isNull(),
        "null_volume": c("volume").isNull(),
        "null_range": c("high").isNull() | c("low").isNull(),
        "inverted_range": c("high") < c("low"),
        "non_positive_close": c("close") <= 0,
    }
    return F.array_compact(F.array(*[F.when(applies[r], F.lit(r)) for r in REASONS]))


def classified_rows(raw: DataFrame) -> DataFrame:
    """Resolved rows of the current landing zone with their ``reasons`` array.

    An empty array marks a clean bar. This is the shared input of
    :func:`clean_bars` and :func:`quarantined_rows`.
    """
    return resolved_rows(current_writes(raw)).withColumn("reasons", reasons_column())


def classified_slice(raw: DataFrame, start, end, max_gap_days: int | None = 1) -> DataFrame:
    """Classified rows of :func:`run_slice`: exact for bars dated in the range (with
    their lookback) and for every row landed in the range."""
    return classified_where(raw, needed_by_run(raw, start, end, max_gap_days))


def classified_where(raw: DataFrame, wanted: Column) -> DataFrame:
    """Classified rows of the part of ``raw`` that meets ``wanted``, which selects every delivery of its bars.

    Later writes of their files may hold other bars, so the landings of these rows are read
    whole. The calendar bounds their number, and all other landings are skipped.
    """
    landings = landing_dates(raw.where(wanted))
    current = current_writes(raw.where(F.col("landing_date").isin(landings))).where(wanted)
    return resolved_rows(current).withColumn("reasons", reasons_column())


def clean_from_classified(classified: DataFrame) -> DataFrame:
    return (classified.where(F.size("reasons") == 0)
            .select("symbol", "trade_date", "open", "high", "low", "close", "volume",
                    "landing_date", F.col("ingested_ts").alias("ingested_at")))


def stored_verdicts(classified: DataFrame) -> DataFrame:
    """Classified rows written once for several readers, each clean bar with its previous one.

    Previous bars are looked up before writing, while all rows of a symbol are still together,
    so that :func:`features_of` the stored ones needs no further shuffle.
    """
    rows = classified.withColumn("clean", F.size("reasons") == 0)
    return stored_once(previous_bars(rows, "clean"))


def features_from_stored(verdicts: DataFrame, max_gap_days: int | None = 1) -> DataFrame:
    """Features of the clean bars among :func:`stored_verdicts`."""
    return features_of(verdicts.where("clean").withColumn("ingested_at", F.col("ingested_ts")), max_gap_days)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.size("reasons") > 0).select(*schemas.QUARANTINE_COLUMNS)


def clean_bars(raw: DataFrame) -> DataFrame:
    """One typed, clean bar per ``(symbol, trade_date)``: the input of every feature."""
    return clean_from_classified(classified_rows(raw))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every distinct bad row of the current landing zone, with all its reasons."""
    return quarantine_from_classified(classified_rows(raw))


def resolved_bars(raw: DataFrame) -> DataFrame:
    """Distinct dated bar rows after resolution, before the clean test."""
    return (resolved_rows(current_writes(raw)).where(F.col("trade_date").isNotNull())
            .drop("versions"))


def previous_bars(clean: DataFrame, *within: str) -> DataFrame:
    """Each bar with ``before_close`` and ``before_date`` of its symbol's previous one, among rows equal in ``within``."""
    line = Window.partitionBy("symbol", *within).orderBy("trade_date")
    return clean.withColumns({"before_close": F.lag("close").over(line), "before_date": F.lag("trade_date").over(line)})


def bar_features(clean: DataFrame, max_gap_days: int | None = 1) -> DataFrame:
    """Previous close and six per-bar features for each clean bar.

    ``max_gap_days=1`` takes the previous close only from the calendar day
    before (so Mondays and days after a holiday have none), as a daily job
    that reads one day of lookback does. ``None`` takes it from the symbol's
    previous clean bar however far back.

    Returns are fractions; ``intraday_range_pct`` and ``gap_pct`` are
    percentages; ``vwap`` is the typical price ``(high + low + close) / 3``.
    """
    return features_of(previous_bars(clean), max_gap_days)


def features_of(clean: DataFrame, max_gap_days: int | None = 1) -> DataFrame:
    """:func:`bar_features` of bars that already went through :func:`previous_bars`."""
    c = F.col
    prev_close = c("before_close")
    if max_gap_days is not None:
        prev_close = F.when(F.datediff("trade_date", "before_date") <= max_gap_days, prev_close)
    return clean.withColumn("prev_close", prev_close).select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "prev_close",
        safe_ratio(c("close") - c("prev_close"), "prev_close").alias("daily_return"),
        ((c("high") + c("low") + c("close")) / 3).alias("vwap"),
        (c("close") * c("volume").cast("double")).alias("dollar_volume"),
        F.when(c("open") != 0, (c("high") - c("low")) / c("open") * 100)
        .alias("intraday_range_pct"),
        pct_change("open", "prev_close").alias("gap_pct"),
        (c("close") >= c("open")).alias("is_green"),
        "ingested_at",
    )


def features_from_raw(raw: DataFrame, max_gap_days: int | None = 1) -> DataFrame:
    return bar_features(clean_bars(raw), max_gap_days)


def features_on_dates(raw: DataFrame, trade_dates: list[dt.date]) -> DataFrame:
    """Features of the bars of some trade dates, from the rows of ``raw`` that decide them."""
    needed = sorted({day - dt.timedelta(days=back) for day in trade_dates for back in (0, 1)})
    classified = classified_where(raw, F.col("date").isin(needed))
    return (bar_features(clean_from_classified(classified), 1)
            .where(F.col("trade_date").isin(trade_dates)).select(*schemas.FEATURE_COLUMNS))


def landing_dates(rows: DataFrame) -> list[dt.date]:
    """The landing dates of ``rows``; bounded by the calendar."""
    return sorted(row[0] for row in rows.select("landing_date").distinct().collect())


def dates_decided_by(raw: DataFrame, writes: DataFrame) -> list[dt.date]:
    """Trade dates on which ``writes``, some of the rows of ``raw``, can change features."""
    return dates_decided_in(raw, landing_dates(writes))


def dates_decided_in(raw: DataFrame, landings: list[dt.date]) -> list[dt.date]:
    """Trade dates on which new writes of some landing dates, held by ``raw``, can change features.

    A newer write of a file retires the older one, so every bar of these landings may change,
    and with its close the bar of the day after. The calendar bounds the number of dates.
    """
    days = {row[0] for row in raw.where(F.col("landing_date").isin(landings) & F.col("date").isNotNull())
            .select("date").distinct().collect()}
    return sorted(days | {day + dt.timedelta(days=1) for day in days})
