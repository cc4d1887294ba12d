"""Joins against small dimension tables, broadcast only behind a size check.

The explicit check is for stored dimension tables, where reading ``n + 1``
rows stops early. A derived frame (an aggregate, say) is left to adaptive
execution, which measures the real shuffle output and switches to a
broadcast join only when that side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task. Symbol and
# calendar dimensions are far below it; beyond it the join falls back to a
# shuffle join that adaptive execution may still convert at run time.
BROADCAST_ROW_LIMIT = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    table and proves the bound before anything is broadcast.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``fact`` to a dimension, broadcasting the dimension when it is proven small."""
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return fact.join(dim, on, how)
