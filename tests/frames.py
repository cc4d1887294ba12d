"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = ["raw_bars", "symbol_meta", "universe_lists", "holidays", "pipeline_runs"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each input table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _pair_close(only_a: Counter, only_e: Counter) -> tuple[Counter, Counter]:
    """Cancel rows that differ only by floating-point noise."""
    left = list(only_a.elements())
    right = list(only_e.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def sql_rows(con, sql: str):
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def compare(df, con, sql: str, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and a reference query, as readable lines."""
    cols, expected = sql_rows(con, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        return problems
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
        if a != e:
            problems.append(f"ordered rows differ; first spark={a[:3]} sql={e[:3]}")
        return problems
    a, e = normalise_rows(actual), normalise_rows(expected)
    if a != e:
        only_a, only_e = _pair_close(a - e, e - a)
    else:
        only_a = only_e = Counter()
    if only_a or only_e:
        problems.append(f"{sum(only_a.values())} rows only in spark, "
                        f"{sum(only_e.values())} only in sql "
                        f"(spark {len(actual)}, sql {len(expected)})")
        for row in list(only_a)[:3]:
            problems.append(f"  spark: {row}")
        for row in list(only_e)[:3]:
            problems.append(f"  sql:   {row}")
    return problems
