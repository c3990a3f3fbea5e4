"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node of `edges` (columns `a` and `b`, longs).

    Rounds of two steps link each node's neighbours to the smallest of them, first
    the larger neighbours, then the smaller ones, until the graph is a set of
    stars. The number of rounds grows with the logarithm of the longest path. Each
    round is checkpointed, and only one sum comes back to the driver. Minima are
    combined before the shuffle, and joins can be split, so a node with many
    neighbours doesn't fill one task. Self-loops count as nodes.
    """
    both = lambda e: e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = both(edges).select(F.col("a").alias("node")).distinct()
    stars, before = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        around = both(stars)
        low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = around.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a")
        stars = smaller.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        stars = stars.select("e.*").where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
