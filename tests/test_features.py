"""Hand-computed per-bar features, rolling metrics and labels."""

from __future__ import annotations

import math

import pytest

from tests.builders import D, FOUR_BARS, raw_frame, raw_row
from tickwork.operators import bars, rolling


def approx(x, rel=1e-6):
    """Hand-computed values are given to six decimals."""
    return pytest.approx(x, rel=rel, abs=1e-6)


def _features(spark, rows, gap=1):
    return {r["trade_date"]: r for r in
            bars.features_from_raw(raw_frame(spark, rows), gap).collect()}


def test_features_take_previous_close_from_the_day_before_only(spark):
    f = _features(spark, FOUR_BARS)
    wed, thu, fri, mon = (f[D(2024, 1, d)] for d in (3, 4, 5, 8))
    assert wed["prev_close"] is None and wed["daily_return"] is None and wed["gap_pct"] is None
    assert wed["vwap"] == approx(100) and wed["dollar_volume"] == approx(100000)
    assert wed["intraday_range_pct"] == approx(8) and wed["is_green"] is True
    assert thu["prev_close"] == 100 and thu["daily_return"] == approx(0.1)
    assert thu["vwap"] == approx(107) and thu["dollar_volume"] == approx(220000)
    assert thu["intraday_range_pct"] == approx(13) and thu["gap_pct"] == approx(0)
    assert fri["daily_return"] == approx(-0.1) and fri["vwap"] == approx(106)
    assert fri["intraday_range_pct"] == approx(19.008264) and fri["gap_pct"] == approx(10)
    assert fri["is_green"] is False
    assert mon["prev_close"] is None and mon["daily_return"] is None
    assert mon["vwap"] == approx(103) and mon["intraday_range_pct"] == approx(14)


def test_features_across_gaps_use_previous_clean_bar(spark):
    mon = _features(spark, FOUR_BARS, None)[D(2024, 1, 8)]
    assert mon["prev_close"] == 99
    assert mon["daily_return"] == approx(0.040404)
    assert mon["gap_pct"] == approx(1.010101)


def _mart(spark, rows):
    feats = bars.features_from_raw(raw_frame(spark, rows), 1)
    return {r["trade_date"]: r for r in rolling.rolling_metrics(rolling.staged_bars(feats))
            .collect()}


def test_rolling_metrics_on_four_bars(spark):
    m = _mart(spark, FOUR_BARS)
    r1, r2, r3, r4 = (m[D(2024, 1, d)] for d in (3, 4, 5, 8))
    assert r1["return_20d_avg"] is None and r1["vol_20d"] is None
    assert r1["avg_volume_20d"] == approx(1000) and r1["volume_ratio_20d"] is None
    assert r1["drawdown_from_20d_high"] == approx(0) and r1["sharpe_20d"] is None
    assert (r1["vol_regime"], r1["trend_label"]) == ("low_vol", "sideways")
    assert r2["return_20d_avg"] == approx(0.1) and r2["vol_20d"] is None
    assert r2["avg_volume_20d"] == approx(1500) and r2["volume_ratio_20d"] == approx(2)
    assert r3["return_20d_avg"] == approx(0, rel=1) and r3["vol_20d"] == approx(0.141421)
    assert r3["avg_volume_20d"] == approx(2000) and r3["volume_ratio_20d"] == approx(2)
    assert r3["drawdown_from_20d_high"] == approx(-10)
    assert r3["sharpe_20d"] == approx(-0.022272, rel=1e-4)
    assert r3["vol_regime"] == "high_vol"
    assert r4["avg_volume_20d"] == approx(1750) and r4["volume_ratio_20d"] == approx(0.5)
    assert r4["drawdown_from_20d_high"] == approx(-6.363636)
    for row in (r1, r2, r3, r4):
        assert row["return_5d_avg"] == row["return_20d_avg"]
        assert row["vol_10d"] == row["vol_20d"]
        assert row["roc_5d"] is None and row["roc_20d"] is None


def _series(n, closes=None, start=D(2024, 1, 1)):
    """``n`` consecutive calendar-day bars (weekends included, so every day has a lookback)."""
    import datetime as dt
    rows = []
    for i in range(n):
        c = closes[i] if closes else 100.0 + i
        day = start + dt.timedelta(days=i)
        rows.append(raw_row("BBB", day, c, c + 1, c - 1, c, 1000.0 + i))
    return rows


def test_rate_of_change_starts_after_its_lag_and_ratio_uses_prior_rows(spark):
    m = _mart(spark, _series(25))
    ordered = [m[k] for k in sorted(m)]
    assert ordered[4]["roc_5d"] is None and ordered[5]["roc_5d"] is not None
    assert ordered[19]["roc_20d"] is None and ordered[20]["roc_20d"] is not None
    row21 = ordered[20]
    # Row 21: the 20-row average no longer holds row 1, the prior-20 average does.
    vols = [1000.0 + i for i in range(25)]
    assert row21["avg_volume_20d"] == approx(sum(vols[1:21]) / 20)
    assert row21["volume_ratio_20d"] == approx(vols[20] / (sum(vols[0:20]) / 20))


def test_constant_close_has_zero_vol_and_no_sharpe(spark):
    m = _mart(spark, _series(6, closes=[50.0] * 6))
    last = m[max(m)]
    assert last["vol_20d"] == 0 and last["sharpe_20d"] is None


def test_trend_threshold_is_strict(spark):
    closes = [100.0] * 20 + [105.0]
    m = _mart(spark, _series(21, closes=closes))
    last = m[max(m)]
    assert last["roc_20d"] == approx(5) and last["trend_label"] == "sideways"
    closes = [100.0] * 20 + [95.0]
    last = _mart(spark, _series(21, closes=closes))
    assert last[max(last)]["trend_label"] == "sideways"


def test_sharpe_uses_the_exact_daily_risk_free_rate(spark):
    m = _mart(spark, _series(3, closes=[100.0, 110.0, 99.0]))
    r = m[max(m)]
    expected = (r["return_20d_avg"] - 0.05 / 252) / r["vol_20d"] * math.sqrt(252)
    assert r["sharpe_20d"] == pytest.approx(expected, rel=1e-12)
