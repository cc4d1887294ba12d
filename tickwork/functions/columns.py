"""Scalar column expressions shared by the operators."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trading periods per year used to annualise daily figures.
PERIODS_PER_YEAR = 252


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or zero (never an error)."""
    den = _col(den)
    return F.when(den != 0, _col(num) / den)


def pct_change(current: str | Column, base: str | Column) -> Column:
    """Percentage change ``(current - base) / base * 100``; NULL on a NULL or zero base."""
    base = _col(base)
    return F.when(base != 0, (_col(current) - base) / base * 100)


def annualised(daily: str | Column, periods: int = PERIODS_PER_YEAR) -> Column:
    """Scale a daily standard deviation to a yearly one."""
    return _col(daily) * F.lit(math.sqrt(periods))


def utc_instant(text: str | Column) -> Column:
    """Parse an ISO ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` UTC stamp into a timestamp.

    The stamp carries no zone, so ``Z`` is appended: the instant is then the
    same whatever the session time zone. Unparseable text becomes NULL.
    """
    return F.concat(_col(text), F.lit("Z")).try_cast("timestamp")


def is_weekend(day: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_col(day)).isin(1, 7)


def week_start(day: str | Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", _col(day)).cast("date")


def month_start(day: str | Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(_col(day), "month")


def split_names(text: str | Column) -> Column:
    """Split a comma-separated list into an array of trimmed, non-empty names."""
    parts = F.transform(F.split(_col(text), ","),
                        lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda x: x != "")


def null_safe_differs(columns: list[str], left: str, right: str) -> Column:
    """True when any of ``columns`` differs between two aliased sides, NULLs equal."""
    checks = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, checks)
