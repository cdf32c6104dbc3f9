"""Directed "knows" graph: incoming edges, triplets, two-hop chains and reachability.

Nodes are people (or any table with an id); an edge counts only when both
ends are nodes. Repeated edges are one edge wherever paths are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.sources.store import shared_dir


def known_edges(edges: DataFrame, node_ids: DataFrame, src: str = "src_user_id", dst: str = "dst_user_id") -> DataFrame:
    """Edges whose two ends are both nodes (``node_ids`` has one column, ``user_id``)."""
    ids = node_ids.select("user_id").distinct()
    return (
        edges.join(ids.withColumnRenamed("user_id", src), src, "left_semi")
        .join(ids.withColumnRenamed("user_id", dst), dst, "left_semi")
    )


def incoming_neighbors(edges: DataFrame, targets: Sequence[int]) -> DataFrame:
    """Distinct (``src_user_id``, ``dst_user_id``) edges into the target ids."""
    return (
        edges.filter(F.col("dst_user_id").isin(list(targets)))
        .select("src_user_id", "dst_user_id")
        .distinct()
    )


def edge_triplets(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Every edge with its ``since`` and both ends' names (``names``: one row per id)."""
    src = names.select(
        F.col("user_id").alias("src_user_id"),
        F.col("first_name").alias("src_first_name"),
        F.col("last_name").alias("src_last_name"),
    )
    dst = names.select(
        F.col("user_id").alias("dst_user_id"),
        F.col("first_name").alias("dst_first_name"),
        F.col("last_name").alias("dst_last_name"),
    )
    return edges.join(src, "src_user_id").join(dst, "dst_user_id").select(
        "src_user_id", "src_first_name", "src_last_name", "since",
        "dst_user_id", "dst_first_name", "dst_last_name",
    )


def directed_two_hop(edges: DataFrame) -> DataFrame:
    """Distinct (``a_id``, ``b_id``, ``c_id``) with edges a->b and b->c that are two different edges.

    The only way one edge is used twice is a self edge followed by itself
    (a = b = c), so that chain is excluded; c may equal a.
    """
    pairs = edges.select("src_user_id", "dst_user_id").distinct()
    first = pairs.select(F.col("src_user_id").alias("a_id"), F.col("dst_user_id").alias("b_id"))
    second = pairs.select(F.col("src_user_id").alias("b_id"), F.col("dst_user_id").alias("c_id"))
    return (
        first.join(second, "b_id")
        .filter(~((F.col("a_id") == F.col("b_id")) & (F.col("b_id") == F.col("c_id"))))
        .select("a_id", "b_id", "c_id")
        .distinct()
    )


def reachable_to(
    edges: DataFrame,
    targets: Sequence[int],
    max_hops: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """(``src_user_id``, ``target_id``, ``hops``): least hops of a directed path to each target.

    A breadth-first search backwards from the targets. Each round joins the
    newest frontier to the reversed edges and keeps only pairs not reached
    before (one anti-join on (source, target) against the union of the
    earlier rounds), so cycles end the search
    instead of growing it. The loop runs until a round adds nothing (or
    ``max_hops`` rounds); each round cuts the plan's lineage with a
    reliable checkpoint in the session's shared checkpoint folder, so a
    lost executor recomputes one round, not the whole search.
    """
    spark = edges.sparkSession
    if checkpoint:
        shared_dir(spark)
    back = edges.select(F.col("dst_user_id").alias("node"), F.col("src_user_id").alias("src_user_id")).distinct()
    back = back.persist()
    target_rows = spark.createDataFrame([(int(t),) for t in targets], "target_id bigint")
    frontier = target_rows.select(F.col("target_id").alias("node"), "target_id")
    rounds: list[DataFrame] = []
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (
            frontier.join(back, "node")
            .select("src_user_id", "target_id")
            .filter(F.col("src_user_id") != F.col("target_id"))
            .distinct()
        )
        if rounds:
            # One anti-join per round against everything reached so far.
            reached = rounds[0].select("src_user_id", "target_id")
            for earlier in rounds[1:]:
                reached = reached.unionByName(earlier.select("src_user_id", "target_id"))
            step = step.join(reached, ["src_user_id", "target_id"], "left_anti")
        step = step.withColumn("hops", F.lit(hops))
        step = step.checkpoint() if checkpoint else step.persist()
        if step.isEmpty():
            break
        rounds.append(step)
        frontier = step.select(F.col("src_user_id").alias("node"), "target_id")
    back.unpersist()
    if not rounds:
        return spark.createDataFrame([], "src_user_id bigint, target_id bigint, hops int")
    reached = rounds[0]
    for step in rounds[1:]:
        reached = reached.unionByName(step)
    return reached.select("src_user_id", "target_id", F.col("hops").cast("int").alias("hops"))
