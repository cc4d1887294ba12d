"""The stored marts: written in full once, then kept current by rewriting only what changed.

A bar that arrives late or is corrected reaches further than its own row. It stands in the
frames of the next 20 staged rows of its symbol, and it changes its sector's row of that
day, the five-day trend of the sector's next four rows, and the ranks of that day. A refresh
finds the bars whose staged values differ from those in the rolling mart, follows each as
far as it reaches, and computes and rewrites no other rows.

Both marts are partitioned by month. A month without a changed row is never opened for writing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwork import schemas
from tickwork.functions.columns import month_start
from tickwork.operators import rolling, sectors
from tickwork.session import apply_defaults, stored_once
from tickwork.sources import storage
from tickwork.sources.storage import Warehouse

REACH = 20  # staged rows after a bar whose frames hold it
TOLERANCE = 1e-9

BAR_KEY = ["symbol", "trade_date"]
SECTOR_KEY = ["sector", "trade_date"]
# Staged values that the rolling mart carries along; a changed bar differs in one of them.
CARRIED = schemas.ROLLING_COLUMNS[2:schemas.ROLLING_COLUMNS.index("return_5d_avg")]
SECTOR_DAILY = ["num_stocks", "sector_return", "sector_vol", "sector_dollar_volume", "gainers", "losers",
                "best_stock_return", "worst_stock_return"]


def write_marts(mart: DataFrame, sector_mart: DataFrame, warehouse: Warehouse) -> None:
    """Replace both marts whole.

    Each task writes its rows into the months they belong to. Bringing a month together first would
    shuffle both marts once more, into no more tasks than there are months.
    """
    for rows, path in ((mart, warehouse.rolling_mart), (sector_mart, warehouse.sector_mart)):
        (rows.withColumn("month", month_start("trade_date")).sortWithinPartitions("month", "trade_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd").partitionBy("month").parquet(path))


def _read(like: DataFrame, path: str) -> DataFrame:
    """A stored mart with the columns of ``like``; empty if none was written."""
    schema = T.StructType([*like.schema.fields, T.StructField("month", T.DateType())])
    return storage.read_store(like.sparkSession, path, schema).drop("month")


def read_rolling_mart(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.read.parquet(warehouse.rolling_mart).drop("month")


def read_sector_mart(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.read.parquet(warehouse.sector_mart).drop("month")


def _differs(old: Column, new: Column, kind: T.DataType) -> Column:
    """Whether two values differ; NULLs are equal, and so are floats apart by rounding only."""
    if not isinstance(kind, T.DoubleType):
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= TOLERANCE * F.greatest(F.lit(1.0), F.abs(old), F.abs(new))
    return ~(old.eqNullSafe(new) | F.coalesce(close, F.lit(False)))


def changed_rows(old: DataFrame, new: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """``key`` and ``change`` (insert, delete or update) of the rows that differ in ``columns``."""
    one = old.select(*key, F.struct(*columns).alias("_values")).alias("one")
    two = new.select(*key, F.struct(*columns).alias("_values")).alias("two")
    same_key = reduce(Column.__and__, (F.col(f"one.{name}").eqNullSafe(F.col(f"two.{name}")) for name in key))
    before, after = F.col("one._values"), F.col("two._values")
    differs = reduce(Column.__or__, (_differs(before[name], after[name], new.schema[name].dataType) for name in columns))
    change = F.when(before.isNull(), "insert").when(after.isNull(), "delete").when(differs, "update")
    return one.join(two, same_key, "full").select(
        *(F.coalesce(f"one.{name}", f"two.{name}").alias(name) for name in key), change.alias("change")).where("change is not null")


def _reached(stored: DataFrame, staged: DataFrame, bars: DataFrame) -> DataFrame:
    """Rows of the symbols of ``bars`` that count for a refresh.

    ``reached`` marks those that a changed bar reaches, deleted ones included; the others are
    the staged rows that the frames of a reached row begin with. Distances are counted
    both in the old and in the new rows, as an inserted or deleted bar moves all later ones.
    """
    def rows_of(df: DataFrame, name: str) -> DataFrame:
        return df.select(BAR_KEY).join(bars.select("symbol").distinct(), "symbol", "left_semi").withColumn(name, F.lit(1))

    line = (rows_of(stored, "was").join(rows_of(staged, "now"), BAR_KEY, "full")
            .join(bars.select(*BAR_KEY, F.lit(True).alias("changed")), BAR_KEY, "left"))
    so_far = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(0, Window.unboundedFollowing)
    line = line.select(*BAR_KEY, "changed", "now", *(
        F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(f"n_{name}") for name in ("was", "now")))
    since = [F.col(name) - F.last(F.when(F.col("changed"), F.col(name)), ignorenulls=True).over(so_far) for name in ("n_was", "n_now")]
    line = line.withColumn("reached", F.coalesce(F.least(*since) <= REACH, F.lit(False)))
    ahead = F.first(F.when(F.col("reached"), F.col("n_now")), ignorenulls=True).over(onward) - F.col("n_now")
    return line.withColumn("ahead", ahead).where(F.col("ahead") <= REACH).select(*BAR_KEY, "reached")


def _apply(stored: DataFrame, fresh: DataFrame, changes: DataFrame, key: list[str], path: str) -> None:
    """Rewrite the months of ``changes`` in the mart at ``path``, with changed rows taken from ``fresh``."""
    months = [row[0] for row in changes.select(month_start("trade_date")).distinct().collect()]  # one per month of history
    if not months:
        return
    changes = changes.hint("merge")

    def same_key(df: DataFrame) -> Column:
        return reduce(Column.__and__, (df[name].eqNullSafe(changes[name]) for name in key))

    kept = stored.where(month_start("trade_date").isin(months)).join(changes, same_key(stored), "left_anti")
    rows = kept.unionByName(fresh.join(changes, same_key(fresh), "left_semi")).withColumn("month", month_start("trade_date"))
    storage.replace_partitions(stored_once(rows), path, "month", sort_cols=["trade_date"], owned=months)


def _dates(rows: DataFrame) -> list[dt.date]:
    """The trade dates of ``rows``; bounded by the calendar."""
    return sorted(row[0] for row in rows.select("trade_date").distinct().collect())


def refresh_marts(spark: SparkSession, history: DataFrame, meta: DataFrame, warehouse: Warehouse,
                  dates: list[dt.date] | None = None) -> DataFrame:
    """Bring both stored marts up to date with ``history``; return the mart rows that changed.

    ``meta`` is the sector dimension that the marts were written with. The result has ``mart``,
    ``trade_date``, ``name`` (symbol or sector) and ``change``. Afterwards both marts equal a full
    rebuild, and another refresh finds nothing. The bars to follow are noted before anything is
    replaced, so a refresh that was stopped half-way is completed by the next one. A caller that
    knows the trade ``dates`` on which bars may have changed saves comparing all others.
    """
    apply_defaults(spark)
    staged = rolling.staged_bars(history)
    template = rolling.rolling_metrics(staged)
    stored = _read(template, warehouse.rolling_mart)
    pending = storage.read_store(spark, warehouse.pending_bars, T.StructType([
        template.schema["symbol"], template.schema["trade_date"]]))
    old, new = (df if dates is None else df.where(F.col("trade_date").isin(dates)) for df in (stored, staged))
    bars = stored_once(changed_rows(old, new, BAR_KEY, CARRIED).select(BAR_KEY).union(pending).distinct())
    bars.write.mode("overwrite").parquet(warehouse.pending_bars)

    counted = stored_once(_reached(stored, staged, bars))
    # Sorted keys take so little space in files that Spark would send very many of them to every task.
    counted = counted.hint("merge")
    reached = counted.where("reached").select(BAR_KEY).hint("merge")
    near = F.col("trade_date").isin(_dates(counted))  # keeps all other dates out of the joins
    fresh = stored_once(rolling.rolling_metrics(staged.where(near).join(counted, BAR_KEY, "left_semi")).join(reached, BAR_KEY, "left_semi"))
    rolling_changes = stored_once(changed_rows(stored.where(near).join(reached, BAR_KEY, "left_semi"), fresh, BAR_KEY, schemas.ROLLING_COLUMNS[2:]))

    touched = F.col("trade_date").isin(_dates(bars))
    sector_template = sectors.sector_performance(sectors.sector_enrichment(staged, meta))
    stored_sectors = _read(sector_template, warehouse.sector_mart)
    daily = stored_sectors.select(*SECTOR_KEY, *SECTOR_DAILY).where(~touched).unionByName(
        sectors.sector_daily(sectors.sector_enrichment(staged.where(touched), meta)))
    fresh_sectors = stored_once(sectors.sector_windows(daily))  # one row per day and sector
    sector_changes = changed_rows(stored_sectors, fresh_sectors, SECTOR_KEY, [
        name for name in sector_template.columns if name not in SECTOR_KEY]).checkpoint(eager=True)

    _apply(stored_sectors, fresh_sectors, sector_changes, SECTOR_KEY, warehouse.sector_mart)
    _apply(stored, fresh, rolling_changes, BAR_KEY, warehouse.rolling_mart)
    bars.limit(0).write.mode("overwrite").parquet(warehouse.pending_bars)
    return rolling_changes.select(F.lit("rolling_metrics").alias("mart"), "trade_date", F.col("symbol").alias("name"), "change").unionByName(
        sector_changes.select(F.lit("sector_performance").alias("mart"), "trade_date", F.col("sector").alias("name"), "change"))
