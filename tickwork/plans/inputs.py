"""Shared building blocks of the named queries: the layers every report starts from.

Each function reads the input tables under ``root`` and composes operators;
nothing here writes or collects rows, except :func:`landing_bounds` and its
siblings, which fetch two scalar dates to default a date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.operators import bars, rolling, sectors, universe
from tickwork.sources import tables


def landing_bounds(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """Least and greatest landing date (one small aggregate over one column)."""
    row = raw.agg(F.min("landing_date"), F.max("landing_date")).first()
    return row[0], row[1]


def default_cutoff(raw: DataFrame) -> dt.datetime:
    """Midnight UTC ninety days before the newest landing."""
    return dt.datetime.combine(landing_bounds(raw)[1] - dt.timedelta(days=90), dt.time(),
                               tzinfo=dt.timezone.utc)


def universe_bounds(lists: DataFrame) -> tuple[dt.date, dt.date]:
    """First list version's start through the end of the year of the newest version."""
    row = lists.agg(F.min("valid_from"), F.max("valid_from")).first()
    return row[0], dt.date(row[1].year, 12, 31)


def holiday_bounds(holidays: DataFrame) -> tuple[dt.date, dt.date]:
    """The calendar years the holiday table covers."""
    row = holidays.agg(F.min("holiday_date"), F.max("holiday_date")).first()
    return dt.date(row[0].year, 1, 1), dt.date(row[1].year, 12, 31)


def features(spark: SparkSession, root: str, max_gap_days: int | None = 1) -> DataFrame:
    return bars.features_from_raw(tables.raw_bars(spark, root), max_gap_days)


def staged(spark: SparkSession, root: str) -> DataFrame:
    return rolling.staged_bars(features(spark, root))


def mart(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_metrics(staged(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_enrichment(staged(spark, root), tables.symbol_meta(spark, root))


def sector_mart(spark: SparkSession, root: str) -> DataFrame:
    return sectors.sector_performance(enriched(spark, root))


def expected_symbols(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    return universe.universe_on_date(tables.universe_lists(spark, root), start, end)
