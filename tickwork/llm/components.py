"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwork.session import checkpoint_root


def _ranked(column: str) -> Column:
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each step merges every node into the neighbour with the smallest hash and keeps
    the edges between merged nodes, so the graph shrinks by a constant factor per
    step whatever its shape. All steps are aggregations and joins: a node with very
    many neighbours is combined before the shuffle. Self-loops and null ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    left = edges.where("a != b").select("a", "b").distinct().checkpoint()
    merged = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked("b")).alias("near")).select(
            "node", F.least("near", _ranked("node"))["id"].alias("parent")).checkpoint()
        ends = left.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b")
        left = ends.where("pa != pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct().checkpoint()
        merged = parents if merged is None else merged.join(
            parents.toDF("parent", "next"), "parent", "left").select(
                "node", F.coalesce("next", "parent").alias("parent")).checkpoint()
    if merged is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = merged.groupBy("parent").agg(F.min("node").alias("component"))
    return merged.join(names, "parent").select("node", "component")
