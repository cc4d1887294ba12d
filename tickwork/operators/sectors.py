"""The symbol dimension, sector enrichment and the sector-performance mart.

Sector names are free text and are used exactly as given: a name with a
trailing space or another case is a different sector (see
:func:`sector_name_variants` to find such splits). Symbols missing from the
dimension form the NULL sector, which is grouped and ranked like any other.
Duplicate dimension rows repeat a bar once per row; that inflates row-based
counts such as ``gainers`` but not the distinct-symbol count ``num_stocks``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.columns import month_start
from tickwork.operators.joins import join_dimension
from tickwork.operators.topk import top_k_per_group

# Python workers may not have this package installed; ship the pandas
# function below with the task instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def symbol_dimension(meta: DataFrame) -> DataFrame:
    """Every dimension row as given, flagged ``conflicted`` when its symbol has several rows."""
    per_symbol = Window.partitionBy("symbol")
    return meta.select("symbol", "sector", "market_cap_bucket",
                       (F.count(F.lit(1)).over(per_symbol) > 1).alias("conflicted"))


def sector_enrichment(staged: DataFrame, meta: DataFrame) -> DataFrame:
    """Staged bars with sector and size bucket attached (left join on exact symbol)."""
    bars = staged.select("symbol", "trade_date", "daily_return", "dollar_volume",
                         "close_price", "volume")
    dim = meta.select("symbol", "sector", "market_cap_bucket")
    return join_dimension(bars, dim, "symbol", "left").select(
        "symbol", "trade_date", "daily_return", "dollar_volume", "close_price", "volume",
        "sector", "market_cap_bucket")


def sector_daily(enriched: DataFrame) -> DataFrame:
    """Per ``(trade_date, sector)`` aggregates of the sector mart (everything but the windows).

    The aggregation is algebraic (partial aggregates combine map-side), so a
    sector holding most of the market costs no more than a small one. The
    distinct-symbol count marks each symbol's first row of a day and sector
    with a window keyed by ``symbol`` (bars arrive hash-partitioned by symbol,
    so this is a local sort, not a shuffle) and then counts the marks, which
    keeps the whole aggregation to one partially aggregated exchange.
    """
    r = F.col("daily_return")
    per_symbol = Window.partitionBy("trade_date", "sector", "symbol").orderBy("symbol")
    marked = enriched.withColumn("_first", F.row_number().over(per_symbol) == 1)
    return marked.groupBy("trade_date", "sector").agg(
        F.count_if("_first").alias("num_stocks"),
        F.avg(r).alias("sector_return"),
        F.stddev_samp(r).alias("sector_vol"),
        F.sum("dollar_volume").alias("sector_dollar_volume"),
        F.count_if(r > 0).alias("gainers"),
        F.count_if(r < 0).alias("losers"),
        F.max(r).alias("best_stock_return"),
        F.min(r).alias("worst_stock_return"),
    )


def sector_windows(daily: DataFrame) -> DataFrame:
    """Add the five-day trend, breadth and daily rank to :func:`sector_daily` rows.

    Both windows run over the aggregate, which has one row per day and sector.
    """
    trend = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(-4, 0)
    by_day = Window.partitionBy("trade_date").orderBy(F.desc_nulls_last("sector_return"))
    return daily.select(
        "trade_date", "sector", "num_stocks", "sector_return", "sector_vol",
        "sector_dollar_volume", "gainers", "losers", "best_stock_return",
        "worst_stock_return",
        F.avg("sector_return").over(trend).alias("sector_return_5d_avg"),
        F.round(F.col("gainers") / F.col("num_stocks") * 100, 1).alias("breadth_pct"),
        F.rank().over(by_day).cast("long").alias("daily_rank"),
    )


def sector_performance(enriched: DataFrame) -> DataFrame:
    """One row per ``(trade_date, sector)``: return, dispersion, turnover, breadth, trend, rank."""
    return sector_windows(sector_daily(enriched))


def sector_leaderboard(perf: DataFrame) -> DataFrame:
    """Each day's sectors from best to worst return, newest day first."""
    return (perf.select("trade_date", "sector", "sector_return", "breadth_pct", "daily_rank")
            .orderBy(F.desc("trade_date"), F.asc("daily_rank")))


def sector_rank_changes(perf: DataFrame) -> DataFrame:
    """Each sector's rank against its previous day in the mart (positive = moved up)."""
    series = Window.partitionBy("sector").orderBy("trade_date")
    prev = F.lag("daily_rank").over(series)
    return perf.select("trade_date", "sector", "daily_rank", prev.alias("prev_rank"),
                       (prev - F.col("daily_rank")).alias("rank_change"))


def relative_strength(enriched: DataFrame, perf: DataFrame) -> DataFrame:
    """Each enriched bar's return against its sector's mean return that day.

    The sector aggregate has one row per day and sector. It is a derived
    frame, so its size is checked by adaptive execution from the real shuffle
    output (no extra pass): small, it is broadcast at run time; large, the
    join stays a shuffle join. Sectors match null-safely, so the NULL sector
    joins its own aggregate.
    """
    agg = perf.select(F.col("trade_date").alias("_d"), F.col("sector").alias("_s"),
                      "sector_return")
    joined = enriched.join(
        agg, (F.col("trade_date") == F.col("_d")) & F.col("sector").eqNullSafe(F.col("_s")),
        "left")
    return joined.select("symbol", "trade_date", "sector", "daily_return", "sector_return",
                         (F.col("daily_return") - F.col("sector_return")).alias("excess_return"))


def unmapped_symbols(staged: DataFrame, meta: DataFrame) -> DataFrame:
    """Traded symbols with no exact match in the dimension (they form the NULL sector)."""
    known = meta.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return (join_dimension(staged, known, "symbol", "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("bars"), F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date")))


def _folded(names: pd.Series) -> pd.Series:
    """Names without white space at their ends, folded so that case never tells them apart."""
    return names.map(lambda name: name.strip().casefold())


def sector_name_variants(meta: DataFrame) -> DataFrame:
    """Raw sector names that collapse onto one name once trimmed and case-folded.

    Only the distinct names are folded, with Unicode rules (``STRASSE`` and
    ``straße`` are one name), which Spark's ``lower`` does not apply.
    """
    per_name = meta.where(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count_distinct("symbol").alias("symbols"))
    per_raw = per_name.withColumn("normalised", F.pandas_udf(_folded, "string")("sector"))
    spread = Window.partitionBy("normalised")
    return (per_raw.withColumn("_raw_forms", F.count(F.lit(1)).over(spread))
            .where(F.col("_raw_forms") > 1)
            .select("sector", "normalised", "symbols"))


def liquidity_leaders(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Per day and sector, the ``k`` symbols with the largest dollar volume."""
    rows = enriched.select("trade_date", "sector", "symbol", "dollar_volume").distinct()
    ranked = top_k_per_group(rows, ["trade_date", "sector"],
                             [F.desc_nulls_last("dollar_volume"), F.asc("symbol")], k,
                             salt_col="symbol")
    return ranked.select("trade_date", "sector", F.col("position").cast("int"), "symbol",
                         "dollar_volume")


def risk_snapshot_by_sector(mart: DataFrame, meta: DataFrame) -> DataFrame:
    """Per sector, how many symbols sit in each volatility regime on their latest mart row."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    latest = (mart.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
              .select("symbol", "trade_date", "vol_regime"))
    dim = meta.select("symbol", "sector").distinct()
    tagged = join_dimension(latest, dim, "symbol", "left")

    def in_regime(name: str):
        return F.count_distinct(F.when(F.col("vol_regime") == name, F.col("symbol")))

    return tagged.groupBy("sector").agg(
        F.count_distinct("symbol").alias("symbols"),
        in_regime("high_vol").alias("high_vol"),
        in_regime("medium_vol").alias("medium_vol"),
        in_regime("low_vol").alias("low_vol"),
        F.max("trade_date").alias("latest_date"),
    )


def sector_monthly_summary(perf: DataFrame) -> DataFrame:
    """Per sector and month: days, compounded equal-weight return, mean breadth, best day."""
    return (perf.withColumn("month", month_start("trade_date"))
            .groupBy("sector", "month")
            .agg(F.count(F.lit(1)).alias("days"),
                 (F.coalesce(F.product(F.col("sector_return") + 1), F.lit(1.0)) - 1)
                 .alias("compounded_return"),
                 F.avg("breadth_pct").alias("mean_breadth_pct"),
                 F.max("sector_return").alias("best_day_return")))


def dollar_volume_median(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sector and month, an approximate median of per-bar dollar volume.

    ``percentile_approx`` is a mergeable sketch: each task summarises its rows
    and only the sketches are shuffled, so a dominant sector costs no extra.
    """
    return (enriched.where(F.col("dollar_volume").isNotNull())
            .withColumn("month", month_start("trade_date"))
            .groupBy("sector", "month")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("dollar_volume", 0.5, accuracy)
                 .alias("median_dollar_volume")))


_PAIR_SUMS = ("sector_a string, sector_b string, dates long, sx double, sy double, "
              "sxx double, syy double, sxy double, min_x double, max_x double, "
              "min_y double, max_y double")


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial co-moment sums for every sector pair over the dates of one task.

    Each task holds whole dates (the input is partitioned by date). It pivots
    its rows into a dates x sectors matrix and reduces it to one row per
    sector pair, so only a sectors x sectors summary leaves the task.
    """
    frames = list(batches)
    if not frames:
        return
    rows = pd.concat(frames, ignore_index=True)
    wide = rows.pivot_table(index="trade_date", columns="sector", values="sector_return",
                            aggfunc="first")
    names = np.array(wide.columns, dtype=object)
    order = np.argsort(names)
    names = names[order]
    x = wide.to_numpy(dtype=float)[:, order]
    present = ~np.isnan(x)
    m = present.astype(float)
    v = np.where(present, x, 0.0)
    dates = m.T @ m
    sx = v.T @ m           # sum of sector i's return over dates shared with j
    sxx = (v * v).T @ m
    sxy = v.T @ v
    big = np.where(present, x, np.inf)
    small = np.where(present, x, -np.inf)
    s = len(names)
    out = []
    for i in range(s):
        for j in range(i + 1, s):
            if dates[i, j] == 0:
                continue
            both = present[:, i] & present[:, j]
            out.append((names[i], names[j], int(dates[i, j]), sx[i, j], sx[j, i],
                        sxx[i, j], sxx[j, i], sxy[i, j],
                        float(np.min(big[both, i])), float(np.max(small[both, i])),
                        float(np.min(big[both, j])), float(np.max(small[both, j]))))
    if out:
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _PAIR_SUMS.split(", ")])


def sector_return_correlation(perf: DataFrame) -> DataFrame:
    """Pearson correlation of daily sector returns for each sector pair ``a < b``.

    Computed from co-moment sums: each task turns its dates into per-pair
    partial sums (a matrix product), and the partial sums are added up per
    pair. No per-date pair rows are ever materialised. NULL when the pair
    shares fewer than three dates or either series is constant on them.
    """
    rows = (perf.where(F.col("sector").isNotNull() & F.col("sector_return").isNotNull())
            .select("trade_date", "sector", "sector_return")
            .repartition("trade_date"))
    sums = rows.mapInPandas(_pair_sums, _PAIR_SUMS)
    total = sums.groupBy("sector_a", "sector_b").agg(
        F.sum("dates").alias("dates"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
        F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy"),
        F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"),
        F.min("min_y").alias("min_y"), F.max("max_y").alias("max_y"))
    n = F.col("dates").cast("double")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    var_x = F.col("sxx") - F.col("sx") * F.col("sx") / n
    var_y = F.col("syy") - F.col("sy") * F.col("sy") / n
    usable = ((F.col("dates") >= 3) & (F.col("min_x") < F.col("max_x"))
              & (F.col("min_y") < F.col("max_y")) & (var_x > 0) & (var_y > 0))
    return total.select("sector_a", "sector_b", "dates",
                        F.when(usable, cov / F.sqrt(var_x * var_y)).alias("correlation"))
