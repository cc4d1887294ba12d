"""Regime forecasts: learned from the past only, repeatable, and no worse than no change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwork.operators import forecast
from tickwork.plans import inputs


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return inputs.mart(spark, f"{data_dir}/sf0.01").cache()


@pytest.fixture(scope="module")
def split(mart):
    return mart.agg(F.max("trade_date")).first()[0] - dt.timedelta(days=365)


def test_forecast_is_no_worse_than_no_change(mart, split):
    rows = forecast.regime_forecast(mart, split).cache()
    assert rows.count() == mart.where(F.col("trade_date") >= F.lit(split)).count()
    assert {row[0] for row in rows.select("predicted").distinct().collect()} <= {"high_vol", "medium_vol", "low_vol"}
    known, right, same = rows.dropna(subset="actual").agg(
        F.count("*"), F.avg((F.col("predicted") == F.col("actual")).cast("int")), F.avg((F.col("vol_regime") == F.col("actual")).cast("int"))).first()
    assert known > 1000 and right >= same - 0.02


def test_later_bars_change_no_forecast(mart, split):
    key = ["symbol", "trade_date", "predicted"]
    until = split + dt.timedelta(days=60)
    early = forecast.regime_forecast(mart.where(F.col("trade_date") <= F.lit(until)).repartition(7), split).select(key)
    late = forecast.regime_forecast(mart, split).where(F.col("trade_date") <= F.lit(until)).select(key)
    assert early.count() > 0 and early.exceptAll(late).isEmpty() and late.exceptAll(early).isEmpty()


def test_label_is_the_regime_twenty_rows_on(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(30)]
    rows = [("AAA", day, "high_vol" if n >= 20 else "low_vol", None, None) for n, day in enumerate(days)]
    mart = spark.createDataFrame(rows, "symbol string, trade_date date, vol_regime string, vol_10d double, vol_20d double")
    found = forecast.regime_forecast(mart, days[5]).orderBy("trade_date").collect()
    assert [row.actual for row in found] == ["high_vol"] * 5 + [None] * 20
    assert [row.predicted for row in found] == [row.vol_regime for row in found]  # nothing was known before the split
    learned = forecast.regime_forecast(mart, days[25]).collect()
    assert {row.predicted for row in learned} == {"high_vol"}
