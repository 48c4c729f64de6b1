"""Connected components of a graph of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = both.join(least, "a")
    linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        smaller = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
        linked = smaller.unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every linked node.

    ``links`` has two columns. Every round is written to the checkpoint folder; their
    number grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _star(_star(edges, large=True), large=False).checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
