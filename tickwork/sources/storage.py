"""Partitioned Parquet stores that jobs replace idempotently.

Writes use dynamic partition overwrite: a write replaces exactly the
partitions it produces and leaves every other partition as it was. A
partition a rerun no longer produces is emptied explicitly by overwriting that
partition's folder with zero rows, so reruns never leave stale data behind.
Plain Parquet gives no atomic multi-partition commit; run one writer per
store at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of everything the daily flow stores, under one root URI."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_zone(self) -> str:
        """Landing zone, one folder per landing date and symbol (one file per write)."""
        return self._at("raw_zone")

    @property
    def compact_zone(self) -> str:
        """Compacted landing zone, one folder per landing date, rows sorted by symbol."""
        return self._at("raw_compact")

    @property
    def delivery_index(self) -> str:
        """Which landing dates hold the bars of each trade date, one folder per landing date."""
        return self._at("delivery_index")

    @property
    def failed_fetches(self) -> str:
        """Provider requests that landed nothing, with their errors (appended)."""
        return self._at("failed_fetches")

    @property
    def quarantine(self) -> str:
        return self._at("quarantine")

    @property
    def processed(self) -> str:
        return self._at("processed")

    @property
    def history(self) -> str:
        return self._at("history")

    @property
    def dimension(self) -> str:
        return self._at("dimension/symbol_meta")

    @property
    def run_log(self) -> str:
        """Runs this library performed (appended; a log keeps every attempt)."""
        return self._at("run_log")

    @property
    def rolling_mart(self) -> str:
        return self._at("marts/rolling_metrics")

    @property
    def sector_mart(self) -> str:
        return self._at("marts/sector_performance")

    @property
    def sector_summaries(self) -> str:
        """Mergeable daily statistics per sector, one folder per trade date."""
        return self._at("sector_summaries")

    @property
    def pending_bars(self) -> str:
        """Changed bars that a refresh of the marts has begun to follow."""
        return self._at("marts/pending_bars")


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly partitioned) Parquet store with a declared schema.

    A store that has never been written reads as empty.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def ensure_store(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> None:
    """Create an empty partitioned store at ``path`` if none exists."""
    try:
        spark.read.schema(schema).parquet(path)
        return
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    (spark.createDataFrame([], schema).write.mode("append")
     .partitionBy(partition_col).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_col: str,
                       start: dt.date | None = None, end: dt.date | None = None,
                       sort_cols: list[str] | None = None,
                       owned: list[dt.date] | None = None, in_place: bool = False,
                       finish: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Replace the ``partition_col`` partitions ``df`` produces; return the rows written.

    When ``[start, end]`` is given, the caller owns every partition in that
    range: stored partitions in it that ``df`` no longer produces are emptied,
    and partitions outside it are never touched. Many dates are range-partitioned by
    ``(partition_col, *sort_cols)`` over the session's shuffle partitions. For fewer
    dates than that, adaptive execution sizes the files: a small date gets one, and a
    large one is written by several tasks. ``owned`` names owned
    partition values explicitly instead of a range. Rows read from another store with the
    same partitions need no such exchange: with ``in_place`` each task writes what it
    reads. ``finish`` turns the rows, once they lie where they are written, into those to store, so that
    columns derived from others are not shuffled. The written partition values and row count are gathered during the write (no second pass).
    """
    keys = [partition_col] + list(sort_cols or [])
    seen = Observation()
    # Observe after the range exchange: the exchange samples its input in a
    # separate job, which would otherwise be counted too.
    # An explicit partition count keeps the write spread over the session's
    # shuffle parallelism; adaptive execution would otherwise coalesce a small
    # input into one task that writes every date folder in turn.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = len(owned or []) or ((end - start).days + 1 if start and end else parts)
    if in_place:
        spread = df
    else:
        spread = df.repartitionByRange(parts, *keys) if few >= parts else df.hint("rebalance", partition_col)
    if finish:
        df, spread = finish(df), finish(spread)
    out = (spread.sortWithinPartitions(*keys)
           .observe(seen, F.count(F.lit(1)).alias("rows"),
                    F.collect_set(partition_col).alias("values")))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(partition_col).parquet(path))
    metrics = _observed(seen, df, partition_col)
    present = set(metrics["values"] or [])
    spark = df.sparkSession
    stale: set = set()
    if (start is not None and end is not None) or owned:
        lo = min([v for v in (start, *(owned or [])) if v is not None])
        hi = max([v for v in (end, *(owned or [])) if v is not None])
        stored = set(stored_values(spark, path, df.schema, partition_col, lo, hi))
        in_range = {v for v in stored if start is not None and end is not None
                    and start <= v <= end}
        stale = (in_range | (stored & set(owned or []))) - present
    if stale:
        data_schema = T.StructType([f for f in df.schema.fields if f.name != partition_col])
        for value in sorted(stale):
            (spark.createDataFrame([], data_schema).write.mode("overwrite")
             .parquet(f"{path.rstrip('/')}/{partition_col}={value}"))
    return int(metrics["rows"])


def _observed(seen: Observation, df: DataFrame, partition_col: str) -> dict:
    """Metrics gathered during a write. An empty write reports none; count it directly."""
    try:
        return seen.get
    except Exception:
        rows = df.groupBy(partition_col).count().collect()
        return {"rows": sum(r["count"] for r in rows), "values": [r[0] for r in rows]}


def stored_values(spark: SparkSession, path: str, schema: T.StructType, partition_col: str,
                  start: dt.date, end: dt.date) -> list[dt.date]:
    """Partition values in ``[start, end]`` that hold rows.

    Only the partition column is read, so each file is opened for its row count
    alone. An emptied partition keeps a file without rows and is not reported.
    """
    # A store has at most one folder per calendar day, so list it on the driver
    # rather than with a distributed listing job.
    key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "1000000")
    try:
        value = F.col(partition_col)
        rows = (read_store(spark, path, schema).where(value.between(F.lit(start), F.lit(end)))
                .select(partition_col).distinct().collect())
    finally:
        spark.conf.set(key, previous)
    return sorted(r[0] for r in rows)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``version=N`` folders under ``path`` whose write was committed, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version=")
                  and files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")))
