"""Exact top-k per group that stays spread out when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into before the final ranking.
SALT_BUCKETS = 32


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_col: str, position_col: str = "position",
                    buckets: int = SALT_BUCKETS) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them from 1.

    The ranking runs in two phases. Rows are first ranked within
    ``(group, hash(salt_col) % buckets)``; only the best ``k`` of each bucket
    survive, so the final per-group window sees at most ``k * buckets`` rows
    however large the group is. ``order`` must be a total order within a group
    (end it with a unique column) for the result to be deterministic.
    """
    bucket = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn("_bucket", bucket)
            .withColumn("_bucket_rank", F.row_number().over(first))
            .where(F.col("_bucket_rank") <= k)
            .withColumn(position_col, F.row_number().over(final))
            .where(F.col(position_col) <= k)
            .drop("_bucket", "_bucket_rank"))
