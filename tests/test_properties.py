"""Properties over generated bars: order does not matter, later bars never change earlier
mart rows, drawdown is never positive and breadth stays within 0-100."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import raw_frame, raw_row
from tickwork.operators import bars, rolling, sectors
from tickwork import schemas

START = dt.date(2024, 1, 1)

bar_values = st.tuples(
    st.one_of(st.none(), st.floats(1, 200)),          # open (may be missing)
    st.floats(1, 200), st.floats(0, 20),                # close, range width
    st.one_of(st.none(), st.integers(0, 5000)),         # volume (may be missing)
)


@st.composite
def generated_rows(draw):
    """Made-up bars for two symbols over up to 30 days, some dirty or repeated."""
    rows = []
    for symbol in ("PPP", "QQQ"):
        days = draw(st.integers(3, 30))
        for i in range(days):
            o, c, width, v = draw(bar_values)
            day = START + dt.timedelta(days=i)
            rows.append(raw_row(symbol, day, o, c + width / 2, c - width / 2, c,
                                None if v is None else float(v)))
            if draw(st.booleans()) and i % 7 == 0:
                rows.append(rows[-1])
    return rows


def _mart_rows(spark, rows):
    feats = bars.features_from_raw(raw_frame(spark, rows))
    return {(r["symbol"], r["trade_date"]): tuple(r) for r in
            rolling.rolling_metrics(rolling.staged_bars(feats)).collect()}


@settings(max_examples=4, deadline=None)
@given(generated_rows(), st.randoms(use_true_random=False))
def test_order_does_not_matter_and_later_bars_change_nothing_earlier(spark, rows, rnd):
    base = _mart_rows(spark, rows)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    assert _mart_rows(spark, shuffled) == base
    last = max(r[2] for r in rows)
    later = rows + [raw_row("PPP", last + dt.timedelta(days=1), 50.0, 55.0, 45.0, 52.0, 10.0)]
    extended = _mart_rows(spark, later)
    assert all(extended[k] == v for k, v in base.items())
    assert all(v[schemas.ROLLING_COLUMNS.index("drawdown_from_20d_high")] is None
               or v[schemas.ROLLING_COLUMNS.index("drawdown_from_20d_high")] <= 0
               for v in extended.values())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]),
                          st.one_of(st.none(), st.floats(-0.2, 0.2))), min_size=1, max_size=30))
def test_breadth_stays_within_bounds(spark, members):
    rows = [(f"S{i}", START, ret, 1.0, 1.0, 1, sector, None)
            for i, (sector, ret) in enumerate(members)]
    enriched = spark.createDataFrame(
        rows, "symbol string, trade_date date, daily_return double, dollar_volume double, "
              "close_price double, volume long, sector string, market_cap_bucket string")
    for r in sectors.sector_performance(enriched).collect():
        assert 0.0 <= r["breadth_pct"] <= 100.0
        assert r["gainers"] + r["losers"] <= r["num_stocks"]

