"""Declared-schema readers for the input tables.

A table is either one Parquet file ``<root>/<name>.parquet`` or a folder of
Parquet files (possibly Hive-partitioned) at that path; both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwork import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_bars")


def symbol_meta(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_meta")


def universe_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "universe_lists")


def holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holidays")


def pipeline_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pipeline_runs")
