"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a map-side combined minimum and a join, so a node with very many
links is never gathered in one task, and the number of rounds grows with the
logarithm of a component's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skyloom.llm.storage import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one edge down and none up, or only edges up: stars around smallest nodes."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("down")))
    return not ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("n")).where("down > 0 AND n > 1").count()


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b of any orderable type).

    The root is the smallest node that can be reached.  Loops and repeated or
    reversed links are harmless; null ends are ignored.  No links give no rows.
    """
    edges = scratch.keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(edges):
        edges = scratch.keep(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
