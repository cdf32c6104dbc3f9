"""Terms that no document mentions together, but that other terms tie to each other.

Two terms that both occur with a third may be related although nobody has
written about them together. The more such linking terms there are, the better
the candidate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position
from meshwork.operators.text import tokenize
from meshwork.sources.store import stage_table

#: Terms that are compared with as many others in one task.
BLOCK = 1024

#: Linking terms looked at together.
_COLUMNS = 4096


def document_terms(lines: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
    """Distinct (``doc_id``, ``term``): lower-cased tokens without trailing punctuation that start with a prefix."""
    term = F.regexp_replace(F.lower("term"), r"[^\p{L}\p{N}]+\z", "")
    starts = F.lit(False)
    for prefix in prefixes:
        starts = starts | F.col("term").startswith(prefix)
    return tokenize(lines).select("doc_id", term.alias("term")).filter(starts).distinct()


def neighbors(terms: DataFrame) -> DataFrame:
    """Distinct (``term``, ``other``) pairs of different terms that share a document, in both directions."""
    pairs = terms.join(terms.select("doc_id", F.col("term").alias("other")), "doc_id").filter("term < other").select("term", "other").distinct()
    return pairs.unionByName(pairs.select(F.col("other").alias("term"), F.col("term").alias("other")))


def count_common(top_k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``top_k`` best partners of each term of one block among those of another, by neighbours in common."""

    def best(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, left = rows["id"].to_numpy(), rows["left"].to_numpy()
        near = rows["near"].combine_chunks()
        size = np.diff(near.offsets.to_numpy())
        link, column = np.unique(near.flatten().to_numpy(), return_inverse=True)
        member = np.repeat(np.arange(len(ids)), size)
        place = np.where(left, np.cumsum(left), np.cumsum(~left)) - 1
        a, b = ids[left], ids[~left]
        common = np.zeros((len(a), len(b)), np.float32)
        order = np.argsort(column, kind="stable")
        column, member = column[order], member[order]
        for begin in range(0, len(link), _COLUMNS):
            part = slice(*np.searchsorted(column, (begin, begin + _COLUMNS)))
            sides = []
            for side, n in ((left, len(a)), (~left, len(b))):
                mine = side[member[part]]
                matrix = np.zeros((n, _COLUMNS), np.float32)
                matrix[place[member[part][mine]], column[part][mine] - begin] = 1
                sides.append(matrix)
            common += sides[0] @ sides[1].T
        # Terms that share a document are no hidden link, nor is a term with itself.
        at = np.full(int(max(ids.max(), link.max(initial=0))) + 1, -1)
        at[b] = np.arange(len(b))
        of = np.repeat(np.arange(len(ids)), size)
        known = at[near.flatten().to_numpy()]
        use = left[of] & (known >= 0)
        common[place[of[use]], known[use]] = 0
        common[at[a] >= 0, at[a][at[a] >= 0]] = 0
        # Numbers follow the order of the terms, so the smaller one wins a tie.
        by_id = np.argsort(b)
        b, common = b[by_id], common[:, by_id]
        score = common.astype(np.int64) * (len(b) + 1) - np.arange(len(b))
        if len(b) > top_k:
            kept = np.argpartition(-score, top_k - 1, axis=1)[:, :top_k]
        else:
            kept = np.broadcast_to(np.arange(len(b)), score.shape)
        n_links = np.take_along_axis(common, kept, axis=1).astype(np.int64)
        i, j = np.nonzero(n_links)
        return pa.table({"a": a[i], "b": b[kept[i, j]], "n_links": n_links[i, j]})

    return best


def hidden_links(terms: DataFrame, from_prefix: str, to_prefix: str, top_k: int = 20, block: int = BLOCK) -> DataFrame:
    """``term``, ``rank``, ``other``, ``n_links``: the best candidates for each term of the first prefix.

    Terms are numbered and cut into blocks. Each pair of blocks is a task of its
    own, which counts the common neighbours of all its pairs as a matrix product
    and hands on only the best. So what is shuffled are lists of neighbours,
    never the ties between two terms, of which there are many times more.
    """
    names = stage_table(with_position(terms.select("term").distinct(), ["term"], name="id", start=0).select(F.col("id").cast("int").alias("id"), "term"), "term_numbers")
    numbered = terms.join(names, "term").select("doc_id", F.col("id").alias("term"))
    lists = neighbors(numbered).groupBy(F.col("term").alias("id")).agg(F.collect_list("other").alias("near"))
    lists = stage_table(lists.join(names, "id"), "term_neighbors")
    sides = []
    for prefix, other_prefix, left in ((from_prefix, to_prefix, True), (to_prefix, from_prefix, False)):
        # The other side's blocks: terms with one prefix have numbers in a row.
        low, high = names.filter(F.col("term").startswith(other_prefix)).agg(F.min("id"), F.max("id")).first()
        mine = F.floor(F.col("id") / block).cast("int")
        others = F.explode(F.sequence(F.lit((low or 0) // block), F.lit((high or 0) // block))).alias("other")
        rows = lists.filter(F.col("term").startswith(prefix)).select("id", "near", F.lit(left).alias("left"), mine.alias("mine"), others)
        sides.append(rows.select("id", "near", "left", F.col("mine" if left else "other").alias("row"), F.col("other" if left else "mine").alias("column")))
    found = sides[0].unionByName(sides[1]).groupBy("row", "column").applyInArrow(count_common(top_k), "a int, b int, n_links long")
    order = Window.partitionBy("a").orderBy(F.col("n_links").desc(), F.col("b"))
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_k)
    return (
        best.join(names.select(F.col("id").alias("a"), "term"), "a")
        .join(names.select(F.col("id").alias("b"), F.col("term").alias("other")), "b")
        .select("term", "rank", "other", "n_links")
    )
