"""Forecasting volatility regimes from what followed similar rows in the past.

The classifier is a table of counts: mart rows are put into cells by their volatility, and
each cell forecasts the regime that most often followed it 20 rows later. Counts don't
depend on the order or the spread of the data, so the same history always gives the same
forecast. The table has a few hundred cells, whatever the number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwork.functions.columns import annualised, safe_ratio

ROWS_AHEAD = 20
VOL_STEP = 0.03  # of yearly volatility
MOST_STEPS = 30
MIN_CELL_ROWS = 100


def _cell() -> Column:
    """Regime, yearly volatility in steps, and whether the last ten rows were calmer or wilder than that."""
    steps = F.least(F.floor(annualised("vol_20d") / VOL_STEP), F.lit(MOST_STEPS))
    recent = safe_ratio("vol_10d", "vol_20d")
    return F.concat_ws(" ", "vol_regime", F.coalesce(steps.cast("string"), F.lit("-")),
                       F.when(recent < 0.8, "calmer").when(recent > 1.2, "wilder").otherwise("same"))


def most_frequent(rows: DataFrame, by: str, least: int = 1) -> DataFrame:
    """The most frequent ``actual`` for each value of ``by`` with enough rows; ties go to the last by name."""
    counts = rows.groupBy(by, "actual").agg(F.count("*").alias("n"))
    return counts.groupBy(by).agg(F.max(F.struct("n", "actual"))["actual"].alias(f"after_{by}"), F.sum("n").alias("n")).where(
        F.col("n") >= least).select(by, f"after_{by}")


def regime_forecast(mart: DataFrame, split: dt.date) -> DataFrame:
    """Forecast the regime 20 mart rows ahead for every row of the rolling mart from ``split`` on.

    Learns only from rows whose outcome is dated before ``split``, and judges a row by its own
    metrics, so later bars never change a forecast. A cell with few rows forecasts as all rows of
    its regime do, and a regime never seen before the split stays. Returns ``symbol``,
    ``trade_date``, ``vol_regime``, ``predicted`` and ``actual`` (NULL where fewer than 20 rows follow).
    """
    by_symbol = Window.partitionBy("symbol").orderBy("trade_date")
    rows = mart.select("symbol", "trade_date", "vol_regime", _cell().alias("cell"),
                       F.lead("vol_regime", ROWS_AHEAD).over(by_symbol).alias("actual"),
                       F.lead("trade_date", ROWS_AHEAD).over(by_symbol).alias("known_on"))
    learned = rows.where(F.col("known_on") < F.lit(split))
    return (rows.where(F.col("trade_date") >= F.lit(split))
            .join(F.broadcast(most_frequent(learned, "cell", MIN_CELL_ROWS)), "cell", "left")
            .join(F.broadcast(most_frequent(learned, "vol_regime")), "vol_regime", "left")
            .select("symbol", "trade_date", "vol_regime",
                    F.coalesce("after_cell", "after_vol_regime", "vol_regime").alias("predicted"), "actual"))
