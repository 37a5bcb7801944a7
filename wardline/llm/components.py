"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import write_once


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns a, b: long) with its component's smallest node.

    Each round links neighbours to the smallest node near them, first those
    above a node (large star), then those below it (small star). That halves
    distances, so the number of rounds follows the logarithm of the longest
    path. Only (node, neighbour) rows move; a node with many neighbours is
    reduced to its minimum before the shuffle. Returns node and component.
    Self-links and repeated edges are allowed; null ends are dropped.
    """
    pairs = _downward(edges.select("a", "b")).distinct()
    known = None
    while True:
        pairs = write_once(_small_star(_large_star(pairs)), "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known = state
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _downward(pairs: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    above = both.join(lowest, "a").where("b > a")
    return _downward(above.select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    linked = pairs.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _downward(linked.union(lowest.select("a", F.col("low").alias("b")))).distinct()
