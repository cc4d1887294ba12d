"""Declared schemas of every input table and of each layer the jobs produce.

Every read declares its schema, so a file that drifts from it fails loudly
instead of silently changing types downstream.
"""

from pyspark.sql import types as T

RAW_BARS = T.StructType([
    T.StructField("landing_date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("source", T.StringType()),
])

SYMBOL_META = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("market_cap_bucket", T.StringType()),
])

UNIVERSE_LISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("symbols", T.StringType()),
])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("label", T.StringType()),
])

PIPELINE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("logical_date", T.DateType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])

TABLES = {
    "raw_bars": RAW_BARS,
    "symbol_meta": SYMBOL_META,
    "universe_lists": UNIVERSE_LISTS,
    "holidays": HOLIDAYS,
    "pipeline_runs": PIPELINE_RUNS,
}

RAW_COLUMNS = [f.name for f in RAW_BARS.fields]

# Quarantined rows keep the delivered ingest stamp and every reason that applies.
QUARANTINE_COLUMNS = ["symbol", "trade_date", "landing_date", "open", "high", "low",
                      "close", "volume", "ingested_at", "reasons"]

# Per-bar feature columns in output order.
FEATURE_COLUMNS = ["symbol", "trade_date", "open", "high", "low", "close", "volume",
                   "prev_close", "daily_return", "vwap", "dollar_volume",
                   "intraday_range_pct", "gap_pct", "is_green", "ingested_at"]

PROCESSED_COLUMNS = FEATURE_COLUMNS + ["processed_at"]
HISTORY_COLUMNS = PROCESSED_COLUMNS + ["pipeline_run_id"]

ROLLING_COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price",
                   "close_price", "volume", "daily_return", "vwap", "dollar_volume",
                   "intraday_range_pct", "gap_pct", "is_green", "return_5d_avg",
                   "return_20d_avg", "vol_10d", "vol_20d", "avg_volume_20d",
                   "volume_ratio_20d", "roc_5d", "roc_20d", "drawdown_from_20d_high",
                   "sharpe_20d", "vol_regime", "trend_label"]
