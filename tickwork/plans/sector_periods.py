"""Sector statistics over months, quarters and years from stored daily summaries.

Each trade date and sector has one small summary: exact counts and extremes, a quantile
sketch of its returns and a distinct-count sketch of its symbols. Summaries of any
days merge into those of a longer period, so no bar is read again. A changed bar
replaces the summaries of its own date only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork.session import apply_defaults
from tickwork.sources import storage
from tickwork.sources.storage import Warehouse

SKETCH_SIZE = 800  # keeps the rank error of a quantile near 0.4 %
SYMBOL_BITS = 14  # keeps the error of a symbol count near 1 %
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("trade_date", T.DateType()), T.StructField("sector", T.StringType()),
    T.StructField("returns", T.LongType()), T.StructField("worst_return", T.DoubleType()),
    T.StructField("best_return", T.DoubleType()), T.StructField("return_sketch", T.BinaryType()),
    T.StructField("symbol_sketch", T.BinaryType())])


def daily_summaries(enriched: DataFrame) -> DataFrame:
    """One summary per trade date and sector of bars with their sector; NULL is a sector too."""
    value = F.col("daily_return")
    return enriched.groupBy("trade_date", "sector").agg(
        F.count(value).alias("returns"), F.min(value).alias("worst_return"), F.max(value).alias("best_return"),
        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("return_sketch"),
        F.hll_sketch_agg("symbol", SYMBOL_BITS).alias("symbol_sketch"))


def period_stats(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into one row per sector and calendar month, quarter and year."""
    periods = F.array(*(F.struct(F.lit(name).alias("period"), F.trunc("trade_date", name).alias("period_start"))
                        for name in ("month", "quarter", "year")))
    merged = summaries.withColumn("_in", F.explode(periods)).groupBy("sector", "_in.period", "_in.period_start").agg(
        F.sum("returns").alias("returns"), F.min("worst_return").alias("worst_return"),
        F.max("best_return").alias("best_return"),
        F.kll_merge_agg_double(F.when(F.col("returns") > 0, F.col("return_sketch")), SKETCH_SIZE).alias("_returns"),
        F.hll_union_agg("symbol_sketch").alias("_symbols"))
    quantiles = [F.when(F.col("returns") > 0, F.kll_sketch_get_quantile_double("_returns", F.lit(share))).alias(name)
                 for name, share in QUANTILES.items()]
    return merged.select("sector", "period", "period_start", "returns", "worst_return", *quantiles, "best_return",
                         F.hll_sketch_estimate("_symbols").alias("symbols"))


def update_summaries(enriched: DataFrame, warehouse: Warehouse, dates: list[dt.date] | None = None) -> None:
    """Store the summaries of ``dates`` anew, or of all dates of ``enriched``; other dates stay as they are."""
    apply_defaults(enriched.sparkSession)
    rows = enriched if dates is None else enriched.where(F.col("trade_date").isin(dates))
    storage.replace_partitions(daily_summaries(rows), warehouse.sector_summaries, "trade_date", owned=dates)


def read_summaries(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return storage.read_store(spark, warehouse.sector_summaries, SUMMARY_SCHEMA)
