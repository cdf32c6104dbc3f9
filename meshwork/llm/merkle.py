"""Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it.

Rows of one group (such as a source) become the leaves of a tree in the order of
their key. Every 16 consecutive nodes become their hash until one is left, the
group's subroot; the subroots in the order of their groups become the root in the
same way. A row can then be checked on its own, without any other row.

Leaves are cut into aligned blocks of 16^3, and each block hashes its own lower
levels. The levels above come from a butterfly exchange: in each round, blocks
at the same place in 16 neighbouring subtrees swap the subtrees' hashes, and all
of them hash the parent. Each block so ends with the hashes beside its whole way
up, and nothing has to travel back down. No task ever holds more than a block.

Hashes are SHA-256 as lowercase hex, taken over the hex text of what lies below.
Null groups come first and null keys lead their group. Rows with the same group
and key follow the order of their leaves. An empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position
from meshwork.sources.store import stage_table

FANOUT = 16

_PATH = "array<struct<before:string,after:string>>"


def leaf_hash(*columns: str | Column) -> Column:
    """Hash of a row's values: ``-`` for null, else the byte count, a colon and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """Root that follows from a leaf and the hashes beside its way up."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_hash(proof: str | Column) -> Column:
    """One hash over all hashes of a proof, from the leaves up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def _div(value: Column, by: int) -> Column:
    return F.floor(value / by).cast("long") if by > 1 else value


def _joined(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _step(nodes: Column, place: Column) -> Column:
    """The nodes left and right of the one at ``place``."""
    place = place.cast("int")
    return F.struct(
        F.array_join(F.slice(nodes, F.lit(1), place), "").alias("before"),
        F.array_join(F.slice(nodes, place + 2, F.lit(FANOUT)), "").alias("after"))


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), _div(F.size(nodes) - 1, FANOUT).cast("int"))
    return F.transform(runs, lambda i: _joined(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))))


def _exchange(nodes: DataFrame) -> DataFrame:
    """Root and path of every node; ``nodes`` has tree, place, size (nodes in the tree) and node.

    The last subtree of a tree may hold fewer nodes than its neighbours. Its
    nodes then also speak in the places that it lacks, without hearing back.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    nodes, stride = nodes.withColumn("path", F.array().cast(_PATH)), 1
    while stride < most:
        subtrees = F.ceil(F.col("size") / stride)
        subtree = _div(F.col("place"), stride)
        own = F.col("place") % stride
        held = F.col("size") - subtree * stride
        speaks_for = F.when(
            (held < stride) & (subtree % FANOUT > 0), F.sequence(own, F.lit(stride - 1).cast("long"), held)).otherwise(F.array(own))
        sent = nodes.withColumns({"subtree": subtree, "own": own, "slot": F.explode(speaks_for)})
        heard = sent.groupBy("tree", "size", _div(F.col("subtree"), FANOUT).alias("parent"), "slot").agg(F.sort_array(F.collect_list(
            F.struct("subtree", "node", F.when(F.col("slot") == F.col("own"), F.struct("place", "path")).alias("hearer")))).alias("met"))
        many = subtrees > 1
        nodes = heard.select(
            "tree", "size", F.col("met.node").alias("beside"), F.explode(F.filter("met", lambda m: m.hearer.isNotNull())).alias("me"),
        ).select(
            "tree", "size", "me.hearer.place",
            F.when(many, _joined(F.col("beside"))).otherwise(F.col("me.node")).alias("node"),
            F.when(many, F.concat("me.hearer.path", F.array(_step(F.col("beside"), F.col("me.subtree") % FANOUT))))
            .otherwise(F.col("me.hearer.path")).alias("path"))
        stride *= FANOUT
    return nodes


def build_manifest(leaves: DataFrame, group: str = "source", key: str = "doc_id", block_levels: int = 3) -> DataFrame:
    """``leaves`` with each row's subroot, root and proof; its column ``leaf`` holds the rows' hashes.

    All other columns stay, but for any named subroot, root or proof. A proof
    lists, from the leaf up, the joined hashes before and after the row's own
    node. ``block_levels`` says how many levels one block hashes by itself.
    """
    rows = stage_table(leaves.drop("subroot", "root", "proof").select(F.struct("*").alias("row")), "leaves")
    rows = with_position(rows, [F.col("row")[group], F.col("row")[key], F.col("row")["leaf"]], name="at", start=0)
    rows = rows.withColumn("grp", F.col("row")[group])
    groups = with_position(rows.groupBy("grp").agg(F.min("at").alias("first"), F.count("at").alias("leaves")), ["grp"], name="tree", start=0)
    block = FANOUT**block_levels

    placed = rows.join(groups.withColumnRenamed("grp", "of"), F.col("grp").eqNullSafe(F.col("of"))).withColumn("at", F.col("at") - F.col("first"))
    blocks = placed.groupBy("tree", "leaves", _div(F.col("at"), block).alias("place")).agg(
        F.array_sort(F.collect_list(F.struct("at", "row")), lambda a, b: (a["at"] - b["at"]).cast("int")).alias("rows"))
    blocks = blocks.withColumn("level0", F.transform("rows", lambda r: r["row"]["leaf"]))
    for level in range(block_levels):
        nodes = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("leaves") > FANOUT**level, _parents(nodes)).otherwise(nodes))
    blocks = stage_table(blocks.withColumn("node", F.col(f"level{block_levels}")[0]).drop("level0", f"level{block_levels}"), "blocks")

    upper = stage_table(_exchange(blocks.select("tree", "place", F.ceil(F.col("leaves") / block).alias("size"), "node")), "upper")
    subroots = upper.filter("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), "node")
    top = _exchange(subroots).select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("path").alias("top"))

    # Runs of 16 leaves leave their block with the few hashes they need, so that no row carries a whole level.
    number = F.sequence(F.lit(0), _div(F.size("rows") - 1, FANOUT).cast("int"))
    runs = F.transform(number, lambda run: F.struct(
        run.alias("run"), F.slice("rows", run * FANOUT + 1, F.lit(FANOUT)).alias("rows"),
        *[F.slice(f"level{n}", (_div(run, FANOUT**n) * FANOUT + 1).cast("int"), F.lit(FANOUT)).alias(f"level{n}") for n in range(1, block_levels)]))
    steps = [_step(F.transform("run.rows", lambda r: r["row"]["leaf"]), F.col("i"))]
    steps += [_step(F.col(f"run.level{n}"), _div(F.col("run.run"), FANOUT ** (n - 1)) % FANOUT) for n in range(1, block_levels)]
    lower = F.array_compact(F.array(*[F.when(F.col("leaves") > FANOUT**n, step) for n, step in enumerate(steps)]))
    return (
        blocks.select("tree", "place", "leaves", F.explode(runs).alias("run"))
        .join(upper.select("tree", "place", F.col("node").alias("subroot"), "path"), ["tree", "place"]).join(top, "tree")
        .select("leaves", "run", "subroot", "root", F.concat("path", "top").alias("above"), F.posexplode("run.rows").alias("i", "item"))
        .select("item.row.*", "subroot", "root", F.concat(lower, "above").alias("proof"))
    )
