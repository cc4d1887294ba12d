"""Small hand-built inputs for unit tests (all rows are invented for the tests)."""

from __future__ import annotations

import datetime as dt

from tickwork import schemas

D = dt.date


def raw_row(symbol, day, o, h, l, c, v, landing=None, stamp=None, source="eod_feed"):
    """One delivered raw row; by default landed on its own date at 13:30 UTC."""
    landing = landing or day
    stamp = stamp or f"{landing.isoformat()}T13:30:00"
    return (landing, symbol, day, o, h, l, c, v, stamp, source)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_BARS)


# One symbol over four bars (Wed, Thu, Fri, then Monday after a weekend).
FOUR_BARS = [
    raw_row("AAA", D(2024, 1, 3), 100.0, 104.0, 96.0, 100.0, 1000.0),
    raw_row("AAA", D(2024, 1, 4), 100.0, 112.0, 99.0, 110.0, 2000.0),
    raw_row("AAA", D(2024, 1, 5), 121.0, 121.0, 98.0, 99.0, 3000.0),
    raw_row("AAA", D(2024, 1, 8), 100.0, 110.0, 96.0, 103.0, 1000.0),
]
