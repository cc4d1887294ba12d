"""Staging and the rolling-metrics mart.

Staging keeps bars fit for the marts (``close > 0``, ``volume > 0``,
``high >= low``, dated) and renames the four prices. Returns are never
recomputed after staging: a zero-volume bar is dropped here but has already
supplied the next bar's previous close.

Rolling frames count *staged rows*, not calendar days, and have no minimum
length, so warm-up rows use what they have. All frames and lags share one
``Window.partitionBy("symbol").orderBy("trade_date")`` ordering, so Catalyst
evaluates them in one sort of data already hash-partitioned by symbol.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork import schemas
from tickwork.functions.columns import PERIODS_PER_YEAR, annualised, pct_change, safe_ratio

# Yearly risk-free rate used by the Sharpe ratio.
RISK_FREE_RATE = 0.05
# Annualised-volatility thresholds of the regime labels: above HIGH is
# high_vol, above MEDIUM is medium_vol, anything else low_vol.
HIGH_VOL = 0.35
MEDIUM_VOL = 0.18
# 20-row rate of change (percent) beyond which a bar is in an up or down trend.
TREND_PCT = 5


def staging_condition() -> "F.Column":
    c = F.col
    return ((c("close") > 0) & (c("volume") > 0) & (c("high") >= c("low"))
            & c("trade_date").isNotNull())


def staged_bars(features: DataFrame) -> DataFrame:
    """History bars fit for the marts, with the four prices renamed ``*_price``."""
    return (features.where(staging_condition())
            .select("symbol", "trade_date",
                    F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                    F.col("low").alias("low_price"), F.col("close").alias("close_price"),
                    "volume", "prev_close", "daily_return", "vwap", "dollar_volume",
                    "intraday_range_pct", "gap_pct", "is_green", "ingested_at"))


def staging_drops(features: DataFrame) -> DataFrame:
    """Feature rows staging leaves out (only ``volume <= 0`` can cause it for clean bars)."""
    return (features.where(~F.coalesce(staging_condition(), F.lit(False)))
            .select("symbol", "trade_date", "volume", "close"))


def _last(n: int):
    return Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(n - 1), 0)


def rolling_metrics(staged: DataFrame, risk_free_rate: float = RISK_FREE_RATE,
                    periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """One mart row per staged bar: carried features plus every rolling metric and label.

    * ``return_5d_avg`` / ``return_20d_avg``: mean of non-NULL returns in the
      last 5 / 20 rows (NULL returns take a slot but are ignored).
    * ``vol_10d`` / ``vol_20d``: sample standard deviation of those returns,
      not annualised; NULL below two values.
    * ``avg_volume_20d``: mean volume of the last 20 rows, current included.
    * ``volume_ratio_20d``: volume over the mean of the up to 20 rows before
      the current one; NULL on the first row or a zero mean.
    * ``roc_5d`` / ``roc_20d``: percent change of close over 5 / 20 rows.
    * ``drawdown_from_20d_high``: percent below the highest close of 20 rows.
    * ``sharpe_20d``: ``(return_20d_avg - rf / periods) / vol_20d * sqrt(periods)``
      when ``vol_20d > 0``.
    * ``vol_regime``, ``trend_label``: fixed-threshold labels; warm-up rows with
      NULL inputs are ``low_vol`` and ``sideways``.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    c = F.col
    daily_rf = float(risk_free_rate) / float(periods)
    windowed = staged.select(
        "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
        "volume", "daily_return", "vwap", "dollar_volume", "intraday_range_pct",
        "gap_pct", "is_green",
        F.avg("daily_return").over(_last(5)).alias("return_5d_avg"),
        F.avg("daily_return").over(_last(20)).alias("return_20d_avg"),
        F.stddev_samp("daily_return").over(_last(10)).alias("vol_10d"),
        F.stddev_samp("daily_return").over(_last(20)).alias("vol_20d"),
        F.avg("volume").over(_last(20)).alias("avg_volume_20d"),
        F.avg("volume").over(by_symbol.rowsBetween(-20, -1)).alias("_prior_volume_20d"),
        F.lag("close_price", 5).over(by_symbol).alias("_close_5_back"),
        F.lag("close_price", 20).over(by_symbol).alias("_close_20_back"),
        F.max("close_price").over(_last(20)).alias("_high_close_20d"),
    )
    annual_vol = annualised("vol_20d", periods)
    return windowed.select(
        *schemas.ROLLING_COLUMNS[:schemas.ROLLING_COLUMNS.index("volume_ratio_20d")],
        safe_ratio(c("volume").cast("double"), "_prior_volume_20d").alias("volume_ratio_20d"),
        pct_change("close_price", "_close_5_back").alias("roc_5d"),
        pct_change("close_price", "_close_20_back").alias("roc_20d"),
        pct_change("close_price", "_high_close_20d").alias("drawdown_from_20d_high"),
        F.when(c("vol_20d") > 0,
               (c("return_20d_avg") - F.lit(daily_rf)) / c("vol_20d")
               * F.lit(math.sqrt(periods))).alias("sharpe_20d"),
        F.when(annual_vol > HIGH_VOL, "high_vol")
        .when(annual_vol > MEDIUM_VOL, "medium_vol")
        .otherwise("low_vol").alias("vol_regime"),
        F.when(pct_change("close_price", "_close_20_back") > TREND_PCT, "uptrend")
        .when(pct_change("close_price", "_close_20_back") < -TREND_PCT, "downtrend")
        .otherwise("sideways").alias("trend_label"),
    )


def latest_risk_snapshot(mart: DataFrame, rows: int = 10) -> DataFrame:
    """The most recent risk rows: newest trade date first, then symbol."""
    return (mart.orderBy(F.desc("trade_date"), F.asc("symbol")).limit(rows)
            .select("symbol", "trade_date", "vol_regime", "sharpe_20d",
                    "drawdown_from_20d_high"))


def mart_preview(mart: DataFrame, rows: int = 5) -> DataFrame:
    """A handful of mart rows for a quick look."""
    return mart.limit(rows)
