"""A benchmark index of the most traded symbols, and how well each metric foretells returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork import schemas
from tickwork.functions.columns import month_start
from tickwork.operators.analytics import price_outliers
from tickwork.operators.calendar import flag_holidays, non_trading_reason
from tickwork.operators.topk import top_k_per_group

METRICS = schemas.ROLLING_COLUMNS[schemas.ROLLING_COLUMNS.index("return_5d_avg"):schemas.ROLLING_COLUMNS.index("vol_regime")]
MIN_SYMBOLS = 3  # fewer say nothing about an order
START_LEVEL = 1000.0


def traded_returns(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """Clean bars that were traded on a trading day at a plausible price, with the return since
    the symbol's previous such bar, however far back."""
    outliers = price_outliers(clean).select("symbol", "trade_date")
    traded = flag_holidays(clean.where("volume > 0"), "trade_date", holidays).where(non_trading_reason("trade_date").isNull())
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return traded.join(outliers, ["symbol", "trade_date"], "left_anti").select(
        "symbol", "trade_date", "close", "volume", (F.col("close") / before - 1).alias("return"))


def liquid_index(traded: DataFrame, size: int = 20) -> DataFrame:
    """An equal-weight index of the ``size`` symbols with the greatest turnover in the quarter before.

    Members stay for their quarter, also when they stop trading. The running product is taken
    over one row per trade date.
    """
    quarter = F.trunc("trade_date", "quarter")
    turnover = traded.groupBy(F.add_months(quarter, 3).alias("quarter"), "symbol").agg(
        F.sum(F.col("close") * F.col("volume")).alias("turnover"))
    members = top_k_per_group(turnover, ["quarter"], [F.desc("turnover"), F.asc("symbol")], size, "symbol")
    daily = traded.withColumn("quarter", quarter).join(members.select("quarter", "symbol"), ["quarter", "symbol"]).groupBy(
        "trade_date").agg(F.count("return").alias("members"), F.avg("return").alias("index_return")).where("members > 0")
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("level", START_LEVEL * F.product(1 + F.col("index_return")).over(so_far))


def _mean_rank(value: str) -> Column:
    """Rank of ``value`` among the day's rows of its metric; equal values share their mean rank."""
    day = Window.partitionBy("metric", "trade_date")
    return F.rank().over(day.orderBy(value)) + (F.count("*").over(Window.partitionBy("metric", "trade_date", value)) - 1) / 2


def signal_strength(mart: DataFrame, horizon: int = 20) -> DataFrame:
    """Monthly mean of the daily rank correlation between each metric and the return over the next ``horizon`` rows.

    A day counts if at least three symbols have both values and neither side is all equal. Each
    window holds the symbols of one day, so it grows with the universe and not with history.
    """
    later = F.lead("close_price", horizon).over(Window.partitionBy("symbol").orderBy("trade_date"))
    ahead = mart.withColumn("forward", later / F.col("close_price") - 1).where("forward is not null")
    long = ahead.unpivot(["trade_date", "forward"], METRICS, "metric", "value").where("value is not null")
    ranked = long.select("metric", "trade_date", _mean_rank("value").alias("a"), _mean_rank("forward").alias("b"))
    daily = ranked.groupBy("metric", "trade_date").agg(
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"), F.count("*").alias("n"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varied"))
    return daily.where((F.col("n") >= MIN_SYMBOLS) & F.col("varied")).groupBy("metric", month_start("trade_date").alias("month")).agg(
        F.count("*").alias("days"), F.avg("correlation").alias("mean_correlation"))
