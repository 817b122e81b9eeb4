"""Connected components of a table of links, found by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """`vertex` and `component` (its least reachable vertex) for every vertex of the links (a, b).

    Each round hangs a vertex's larger neighbours, then its smaller ones, on the least vertex
    around it, until nothing changes.  Links are combined within map tasks first, so a vertex
    with very many links sends one least neighbour per task.  Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)

    def hang(edges: DataFrame) -> DataFrame:
        """Hang each neighbour b of a, and a itself, on the least vertex around a."""
        least = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.union(least.select("a", F.col("low").alias("b"))).where("a != b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = hang(larger.union(least.where("a != low")).distinct()).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
