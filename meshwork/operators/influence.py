"""Influence of the nodes of a directed graph: being known by influential nodes counts for more.

A node keeps a base share of all influence and hands the rest on in equal parts
over its leaving links; what nodes without leaving links hold goes to all nodes
alike. That last part only scales the result, so it is left out of the rounds:
they sum what flows over links from one unit per node, and the sums are scaled
to 1 at the end.

What flows in one round soon resembles what flowed two rounds before, only
smaller by the same factor everywhere. So every few rounds the flows still to
come are taken as a geometric series, and the rounds go on with what that
leaves unexplained, which may be negative. The sums stay exact for any factor.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.sources.store import stage_table

#: Part of a node's influence that its links hand on.
DAMPING = 0.85


def error_bound(newest: float, total: float, damping: float = DAMPING) -> float:
    """Largest relative error of any node's sum.

    ``newest`` is the largest share of a node's sum that the last round added,
    ``total`` all that it added, both without regard to sign. No later round adds a larger share to a node,
    and together they add ``damping`` times less each round. A node's sum is at
    least 1, so after any number of further rounds the rest is known to be small.
    """
    return min(newest * rounds + total * damping**rounds / (1 - damping) for rounds in range(0, 400, 2))


def influence(nodes: DataFrame, links: DataFrame, tolerance: float = 5e-7, rounds_at_once: int = 8) -> DataFrame:
    """``node``, ``influence`` and ``n_in`` for every distinct node of ``nodes``.

    ``links`` has src and dst, both nodes; repeated and self links don't count.
    Stops when no node's influence can be off by more than ``tolerance`` of itself.
    Each round joins and aggregates on the node alone, so its work follows the
    links, which stay where their source is; every few rounds are written as a
    table, which cuts the lineage.
    """
    nodes = nodes.select("node").distinct()
    links = links.filter("src <> dst").select("src", "dst").distinct()
    leaving = links.groupBy("src").agg((DAMPING / F.count("dst")).alias("part"))
    # A node's row to itself, without a part, carries its sum along, so that a round reads the sums only once.
    ways = (
        links.join(leaving, "src").select(F.col("src").alias("node"), "dst", "part")
        .unionByName(nodes.select("node", F.col("node").alias("dst"), F.lit(None).cast("double").alias("part")))
        .repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node").persist(StorageLevel.MEMORY_AND_DISK))
    state = nodes.select("node", F.lit(1.0).alias("newest"), F.lit(1.0).alias("total"))
    while True:
        for left in range(rounds_at_once, 0, -1):
            carried = {"total": "total"} | ({"second": "newest"} if left == 2 else {"second": "second", "last": "newest"} if left == 1 else {})
            passed = state.join(ways, "node").select(
                F.col("dst").alias("node"), F.coalesce(F.col("newest") * F.col("part"), F.lit(0.0)).alias("newest"),
                *[F.when(F.col("part").isNull(), F.col(old)).otherwise(0.0).alias(new) for new, old in carried.items()])
            state = passed.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("newest", *carried)]).withColumn(
                "total", F.col("total") + F.col("newest"))
        state = stage_table(state, "influence")
        size = F.greatest("total", F.lit(1.0))
        alike, square = state.agg(F.sum(F.col("newest") * F.col("second") / size), F.sum(F.col("second") ** 2 / size)).first()
        factor = min(max(alike / square, 0.0), DAMPING**2) if square else 0.0
        rest = (F.col("newest") - factor * F.col("second")) / (1 - factor)
        series = (F.col("second") + F.col("last")) * (factor / (1 - factor))
        state = state.select("node", rest.alias("newest"), (F.col("total") - F.col("newest") + series + rest).alias("total"))
        share, added, everything = state.agg(F.max(F.abs("newest") / size), F.sum(F.abs("newest")), F.sum("total")).first()
        if everything is None or error_bound(share, added) <= tolerance:
            break
    ways.unpersist()
    known_by = links.groupBy(F.col("dst").alias("node")).agg(F.count("src").alias("n_in"))
    return state.join(known_by, "node", "left").select(
        "node", (F.col("total") / F.lit(everything)).alias("influence"), F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"))
