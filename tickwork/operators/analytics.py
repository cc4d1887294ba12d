"""Read-side reports over staging and the rolling mart.

Per-symbol reports reuse the symbol partitioning of the mart; per-day reports
are algebraic aggregations (partial aggregates combine before the shuffle) or
salted top-k, so a single trading day holding every symbol stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.columns import annualised, month_start, week_start
from tickwork.operators.topk import top_k_per_group


def market_breadth_daily(staged: DataFrame) -> DataFrame:
    """Advancing, declining, unchanged and return-less symbols per trade date."""
    r = F.col("daily_return")
    return staged.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(r > 0).alias("advancers"),
        F.count_if(r < 0).alias("decliners"),
        F.count_if(r == 0).alias("unchanged"),
        F.count_if(r.isNull()).alias("no_return"),
    ).withColumn("ad_ratio", F.when(F.col("decliners") != 0,
                                    F.col("advancers") / F.col("decliners")))


def top_movers_daily(staged: DataFrame, k: int = 5) -> DataFrame:
    """Per trade date the ``k`` best (gainer) and ``k`` worst (loser) daily returns."""
    rows = staged.where(F.col("daily_return").isNotNull()).select(
        "trade_date", "symbol", "daily_return")
    gainers = top_k_per_group(rows, ["trade_date"],
                              [F.desc("daily_return"), F.asc("symbol")], k, "symbol")
    losers = top_k_per_group(rows, ["trade_date"],
                             [F.asc("daily_return"), F.asc("symbol")], k, "symbol")
    cols = ["trade_date", "side", F.col("position").cast("int").alias("position"),
            "symbol", "daily_return"]
    return (gainers.withColumn("side", F.lit("gainer")).select(*cols)
            .unionByName(losers.withColumn("side", F.lit("loser")).select(*cols)))


def regime_transitions(mart: DataFrame) -> DataFrame:
    """Mart rows whose volatility regime differs from the symbol's previous row."""
    series = Window.partitionBy("symbol").orderBy("trade_date")
    return (mart.select("symbol", "trade_date", "vol_regime",
                        F.lag("vol_regime").over(series).alias("from_regime"),
                        F.lag("trade_date").over(series).alias("prev_date"))
            .where(F.col("from_regime").isNotNull()
                   & (F.col("from_regime") != F.col("vol_regime")))
            .select("symbol", "trade_date", "prev_date", "from_regime",
                    F.col("vol_regime").alias("to_regime")))


def trend_streaks(mart: DataFrame) -> DataFrame:
    """Maximal runs of consecutive mart rows with the same trend label, per symbol."""
    series = Window.partitionBy("symbol").orderBy("trade_date")
    changed = F.coalesce(F.lag("trend_label").over(series) != F.col("trend_label"),
                         F.lit(True)).cast("int")
    runs = (mart.select("symbol", "trade_date", "trend_label", changed.alias("_new"))
            .withColumn("_run", F.sum("_new").over(
                series.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("symbol", "_run")
            .agg(F.min("trade_date").alias("start_date"),
                 F.max("trade_date").alias("end_date"),
                 F.first("trend_label").alias("trend_label"),
                 F.count(F.lit(1)).alias("length"))
            .select("symbol", "start_date", "end_date", "trend_label", "length"))


def max_drawdown_by_symbol(mart: DataFrame) -> DataFrame:
    """Per symbol, the deepest drop below the 20-row high and the first date it was hit."""
    dd = F.col("drawdown_from_20d_high")
    return (mart.where(dd.isNotNull())
            .groupBy("symbol")
            .agg(F.min(dd).alias("worst_drawdown"),
                 F.min_by("trade_date", F.struct(dd, F.col("trade_date"))).alias("worst_date"),
                 F.count(F.lit(1)).alias("rows")))


def monthly_returns(staged: DataFrame) -> DataFrame:
    """Per symbol and month: bars, compounded return, first and last close."""
    return (staged.withColumn("month", month_start("trade_date"))
            .groupBy("symbol", "month")
            .agg(F.count(F.lit(1)).alias("bars"),
                 (F.coalesce(F.product(F.col("daily_return") + 1), F.lit(1.0)) - 1)
                 .alias("compounded_return"),
                 F.min_by("close_price", "trade_date").alias("first_close"),
                 F.max_by("close_price", "trade_date").alias("last_close")))


def weekly_bars(staged: DataFrame) -> DataFrame:
    """Each symbol's staged daily bars resampled into Monday-based weekly bars."""
    return (staged.withColumn("week", week_start("trade_date"))
            .groupBy("symbol", "week")
            .agg(F.min_by("open_price", "trade_date").alias("open_price"),
                 F.max("high_price").alias("high_price"),
                 F.min("low_price").alias("low_price"),
                 F.max_by("close_price", "trade_date").alias("close_price"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bars"),
                 F.max("trade_date").alias("last_date")))


def symbol_return_stats(staged: DataFrame) -> DataFrame:
    """Per symbol, summary statistics of its daily returns over all staged history."""
    r = F.col("daily_return")
    return (staged.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"), F.count(r).alias("returns"),
                 F.avg(r).alias("mean_return"), F.stddev_samp(r).alias("stdev_return"),
                 F.min(r).alias("min_return"), F.max(r).alias("max_return"),
                 F.min("close_price").alias("min_close"),
                 F.max("close_price").alias("max_close"))
            .select("symbol", "bars", "returns", "mean_return", "stdev_return",
                    annualised("stdev_return").alias("annual_vol"), "min_return",
                    "max_return", "min_close", "max_close"))


def regime_distribution_daily(mart: DataFrame) -> DataFrame:
    """Per trade date, symbols in each volatility regime and each trend label."""
    def n(column: str, value: str):
        return F.count_if(F.col(column) == value).alias(value)

    return mart.groupBy("trade_date").agg(
        n("vol_regime", "high_vol"), n("vol_regime", "medium_vol"), n("vol_regime", "low_vol"),
        n("trend_label", "uptrend"), n("trend_label", "downtrend"),
        n("trend_label", "sideways"))


def volume_surge_events(mart: DataFrame, k: float = 3.0) -> DataFrame:
    """Bars trading at least ``k`` times the average volume of the 20 staged rows before."""
    return (mart.where(F.col("volume_ratio_20d") >= k)
            .select("symbol", "trade_date", "volume", "volume_ratio_20d", "daily_return"))


def gap_events(staged: DataFrame, g: float = 5.0) -> DataFrame:
    """Bars that opened at least ``g`` percent away from the previous close."""
    return (staged.where(F.abs("gap_pct") >= g)
            .select("symbol", "trade_date", "prev_close", "open_price", "gap_pct",
                    F.when(F.col("gap_pct") > 0, "up").otherwise("down").alias("direction")))


QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def return_quantiles_daily(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per trade date, approximate cross-sectional quantiles of daily returns.

    ``percentile_approx`` keeps a mergeable sketch per task; the rank error is
    at most ``n / accuracy``.
    """
    q = F.percentile_approx("daily_return", QUANTILES, accuracy)
    return (staged.where(F.col("daily_return").isNotNull())
            .groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("trade_date", "n", *[F.col("_q")[i].alias(name) for i, name in
                                         enumerate(["p05", "p25", "p50", "p75", "p95"])]))


def beta_20d(staged: DataFrame, rows: int = 20) -> DataFrame:
    """Per staged bar, the symbol's beta to the equal-weight market over its last ``rows`` rows.

    The market return of a day is the mean ``daily_return`` of all staged bars
    that day. That aggregate has one row per calendar day, so it is broadcast
    and the bars are not shuffled by date. Beta is the sample covariance of the
    symbol's and the market's returns over the frame divided by the market's
    sample variance; NULL with fewer than two return pairs or a zero market
    variance. Frames count staged rows, as the other rolling metrics do.
    """
    market = (staged.groupBy("trade_date")
              .agg(F.avg("daily_return").alias("market_return")))
    paired = staged.select("symbol", "trade_date", "daily_return").join(
        F.broadcast(market), "trade_date", "left")
    frame = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(-(rows - 1), 0)
    both = F.col("daily_return").isNotNull() & F.col("market_return").isNotNull()
    r = F.when(both, F.col("daily_return"))
    m = F.when(both, F.col("market_return"))
    cov = F.covar_samp(r, m).over(frame)
    var = F.var_samp(m).over(frame)
    return paired.select("symbol", "trade_date", "daily_return", "market_return",
                         F.when(var > 0, cov / var).alias("beta_20d"))


def price_outliers(clean: DataFrame, factor: float = 10.0, reach: int = 5) -> DataFrame:
    """Clean bars whose close is ``factor`` times above or below the symbol's usual close.

    The usual close is the median over up to ``reach`` clean bars before and after the
    bar, without the bar itself; a symbol's only bar has none and is never listed.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    around = F.array_sort(F.concat(F.collect_list("close").over(by_symbol.rowsBetween(-reach, -1)),
                                   F.collect_list("close").over(by_symbol.rowsBetween(1, reach))))
    count = F.size("_around")
    median = (F.get("_around", F.floor((count - 1) / 2).cast("int")) + F.get("_around", F.floor(count / 2).cast("int"))) / 2
    usual = F.col("usual_close")
    return (clean.select("symbol", "trade_date", "close", around.alias("_around"))
            .withColumn("usual_close", median)
            .where((F.col("close") >= factor * usual) | (F.col("close") <= usual / factor))
            .select("symbol", "trade_date", "close", "usual_close", (F.col("close") / usual).alias("ratio")))
