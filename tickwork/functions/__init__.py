"""Column-expression helpers: every function returns a ``Column`` built from
Spark built-ins, so it stays inside whole-stage code generation."""

from tickwork.functions.columns import (
    annualised,
    is_weekend,
    month_start,
    null_safe_differs,
    pct_change,
    safe_ratio,
    split_names,
    utc_instant,
    week_start,
)

__all__ = ["annualised", "is_weekend", "month_start", "null_safe_differs", "pct_change",
           "safe_ratio", "split_names", "utc_instant", "week_start"]
