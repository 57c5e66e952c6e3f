"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.working_tables import WorkingTables


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest node among u and its neighbours v as ``least``."""
    return edges.withColumn("least", F.least("u", F.min("v").over(Window.partitionBy("u"))))


def _finished(edges: DataFrame) -> bool:
    """Whether every node is a root or has a single edge, which leads to a root."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).union(edges.select("v", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")) \
        .filter("up > 1 OR (up = 1 AND n > 1)").count() == 0


def components(edges: DataFrame, tables: WorkingTables, name: str) -> DataFrame:
    """For each node of ``edges`` (a, b), the smallest node that links lead to, as ``root``.

    Alternating stars: every node hands its larger, then its smaller neighbours to the smallest
    node it knows, until all edges lead to a root. This takes a number of steps that grows with
    the logarithm of the graph, whatever its shape. Neighbours are never gathered in one row.
    """
    now = tables.save(f"{name}-0", edges.filter("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    step = 0
    while not _finished(now):
        step += 1
        both = now.union(now.select(F.col("v"), F.col("u")))
        large = _least_neighbour(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        linked = _least_neighbour(large)
        small = linked.select(F.col("v").alias("u"), F.col("least").alias("v")) \
            .union(linked.select("u", F.col("least").alias("v"))).filter("u != v").distinct()
        now = tables.save(f"{name}-{step}", small)
        tables.drop(f"{name}-{step - 1}")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        now.select("v", "v").distinct())
