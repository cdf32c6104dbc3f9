"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.sources.store import stage_table


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (smallest reachable node) for edges (a, b) of longs.

    Nodes that are the smallest of their component have no row. Alternates two
    steps until nothing changes: each node links its larger neighbours, then
    its smaller ones, to the smallest node it knows. A node's edges are only
    ever reduced to their minimum, so a hub costs no more than its edges. Each
    round is a written table, which keeps plans short and survives lost
    executors.
    """
    current, before = stage_table(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"), None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = stage_table(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "components")
