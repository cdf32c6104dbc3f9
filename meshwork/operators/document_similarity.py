"""The documents most similar to each document, by cosine over weighted terms.

A term that a tenth of all documents hold would pair a hundredth of all pairs.
Bounds keep most of these from ever forming, without losing a result:

1. Documents with the same terms and counts are one class and compared once.
2. The classes that weigh a term most are its champions. A class and the champions
   of its terms give a similarity that its last kept partner reaches at least.
3. Going from its most common term to its rarest, a class adds up the most that
   its terms so far can contribute. While this stays below that similarity, partners
   that share only such terms cannot be kept, so these terms pair nothing. The
   others pair only classes that weigh the term nearly as much as the class does:
   the angle between two vectors is no less than the difference of their angles to a term.
4. Classes that a term pairs meet in one task, with all of their terms. It scores
   them exactly and hands on the best of each class, so pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position
from meshwork.sources.store import stage_table

#: Decimals that decide the ranking; closer similarities count as ties.
DECIMALS = 9

#: Terms in at most this many classes share a task with others like them.
_RARE = 100

#: Such terms in one task.
_RARE_TERMS = 64

#: Classes that look for partners, and classes they may find, in one task.
_SEEKING, _FOUND = 4096, 1 << 16


def _classes(counts: DataFrame, keep: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, cls, leads) and, per class, its first ``keep`` documents. Classes are numbered by their first one."""
    terms = counts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("term", "n"))).alias("terms"))
    docs = stage_table(terms.select("doc_id", F.sha2(F.to_json("terms"), 256).alias("same")), "document_terms")
    names = with_position(docs.groupBy("same").agg(F.min("doc_id").alias("name")), ["name"], name="cls", start=0)
    docs = stage_table(docs.join(names, "same").select("doc_id", "cls", (F.col("doc_id") == F.col("name")).alias("leads")), "document_classes")
    ranked = docs.withColumn("place", F.row_number().over(Window.partitionBy("cls").orderBy("doc_id"))).filter(F.col("place") <= keep)
    return docs, ranked.groupBy("cls").agg(F.collect_list("doc_id").alias("firsts"))


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list begins (and the last one ends), and the values of all."""
    column = column.combine_chunks()
    return column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten().to_numpy()


def best_partners(keep: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``keep`` most similar classes of each seeking class among those found by a term."""

    def best(seeking: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by([("term", "ascending"), ("u", "ascending")])
        term, weight, other = (found[c].to_numpy() for c in ("term", "u", "cls"))
        begins, terms = _flat(found["terms"])
        units = _flat(found["units"])[1]
        own_begins, own_terms = _flat(seeking["own_terms"])
        own_units = _flat(seeking["own_units"])[1]
        # Terms of this task, numbered from 0, index one dense vector.
        known, at = np.unique(np.concatenate([terms, own_terms]), return_inverse=True)
        at, own_at = at[: len(terms)], at[len(terms):]
        vector = np.zeros(len(known))
        out = []
        for i, (cls, t, low, high) in enumerate(zip(*(seeking[c].to_numpy() for c in ("cls", "term", "low", "high")))):
            first, last = np.searchsorted(term, [t, t + 1])
            first, last = first + np.searchsorted(weight[first:last], low), first + np.searchsorted(weight[first:last], high, "right")
            if first >= last:
                continue
            mine = slice(own_begins[i], own_begins[i + 1])
            vector[own_at[mine]] = own_units[mine]
            span = slice(begins[first], begins[last])
            scores = np.add.reduceat(vector[at[span]] * units[span], begins[first:last] - begins[first])
            vector[own_at[mine]] = 0
            places = np.flatnonzero(other[first:last] != cls)
            if len(places) > keep:
                rounded = np.round(scores[places], DECIMALS)
                near = rounded >= np.partition(rounded, -keep)[-keep]
                places, rounded = places[near], rounded[near]
                places = places[np.lexsort((other[first:last][places], -rounded))[:keep]]
            out.append((np.full(len(places), cls), other[first:last][places], scores[places]))
        columns = [np.concatenate(c) for c in zip(*out)] or [[], [], []]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["cls", "other", "similarity"])

    return best


def similar_documents(counts: DataFrame, weights: DataFrame, top_k: int = 10, rare: int = _RARE) -> DataFrame:
    """``doc_id``, ``rank``, ``similar_doc_id``, ``similarity`` of the ``top_k`` partners of each document.

    ``counts`` has (doc_id, term, n), ``weights`` (doc_id, term, tfidf), each once
    per document and term. Partners share a term. Ties go to the smaller id.
    """
    docs, firsts = _classes(counts, top_k + 1)
    weighted = weights.join(docs.filter("leads").select("doc_id", "cls"), "doc_id").select("cls", "term", "tfidf")
    # Numbers go from the most common term to the rarest.
    terms = with_position(weighted.groupBy("term").agg(F.count("cls").alias("df")), [F.col("df").desc(), "term"], name="number", start=0)
    entries = weighted.join(terms, "term").groupBy("cls").agg(
        F.array_sort(F.collect_list(F.struct(F.col("number").cast("int").alias("term"), "tfidf"))).alias("entries"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    vectors = stage_table(entries.select(
        "cls", F.col("entries.term").alias("terms"), F.transform("entries.tfidf", lambda w: w / F.col("norm")).alias("units")), "unit_vectors")
    entry = F.explode(F.arrays_zip("terms", "units")).alias("entry")
    unit = vectors.select("cls", entry).select("cls", F.col("entry.terms").alias("term"), F.col("entry.units").alias("u"))

    heaviest = Window.partitionBy("term").orderBy(F.col("u").desc(), "cls")
    champions = unit.withColumn("place", F.row_number().over(heaviest)).filter(F.col("place") <= top_k + 1)
    champions = stage_table(
        champions.join(firsts.select("cls", F.size("firsts").alias("held")), "cls").select("term", F.col("cls").alias("other"), F.col("u").alias("v"), "held"), "champions")
    most = stage_table(unit.groupBy("term").agg(F.count("cls").alias("df"), F.max("u").alias("most")), "term_weights")

    # Shared champions give part of a similarity, so the true one is no less.
    # Dealt by class first, its sums and bounds need no further shuffle.
    dealt = unit.repartition("cls")
    partial = dealt.join(champions, "term").groupBy("cls", "other").agg(F.sum(F.col("u") * F.col("v")).alias("s"), F.first("held").alias("held"))
    best = Window.partitionBy("cls").orderBy(F.col("s").desc(), "other")
    reached = (
        partial.withColumn("documents", F.sum("held").over(best.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(F.col("documents") > top_k).groupBy("cls").agg(F.max("s").alias("reached")))
    slack = 2 * 10.0**-DECIMALS
    before = Window.partitionBy("cls").orderBy("term").rowsBetween(Window.unboundedPreceding, -1)
    at_most = F.least(F.sum(F.col("u") * F.col("most")).over(before), F.sqrt(F.sum(F.col("u") * F.col("u")).over(before)))
    angle = F.acos(F.least("u", F.lit(1.0)))
    spread = F.acos(F.least("target", F.lit(1.0)))
    seeking = (
        dealt.join(most, "term").join(reached, "cls", "left")
        .withColumn("before", F.coalesce(at_most, F.lit(0.0)))
        .withColumn("target", F.greatest(F.coalesce("reached", F.lit(0.0)) - slack, F.lit(0.0)))
        .withColumn("low", F.greatest((F.col("target") - F.col("before")) / F.col("u"), F.cos(F.least(angle + spread, F.lit(1.6)))) - 1e-12)
        .withColumn("high", F.cos(F.greatest(angle - spread, F.lit(0.0))) + 1e-12)
        .filter("low <= most"))
    seeking = stage_table(seeking.select("cls", "term", "df", "low", "high"), "seeking_classes")

    # A common term is cut into blocks of both sides, rare ones are put together.
    wanted = seeking.groupBy("term").agg(F.min("low").alias("least"), F.ceil(F.count("cls") / _SEEKING).cast("int").alias("rows"), F.ceil(F.first("df") / _FOUND).cast("int").alias("columns"))
    cell = F.when(F.col("df") > rare, F.col("term")).otherwise(-1 - F.floor(F.col("term") / _RARE_TERMS)).cast("int").alias("cell")
    row, column = (F.pmod(F.xxhash64("cls"), F.col(n)).cast("int").alias(n[:-1]) for n in ("rows", "columns"))
    rows, columns = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(n[:-1]) for n in ("rows", "columns"))
    asking = seeking.join(wanted, "term").select("cls", "term", "low", "high", cell, row, columns).join(
        vectors.select("cls", F.col("terms").alias("own_terms"), F.col("units").alias("own_units")), "cls")
    holding = vectors.select("*", entry).select("*", F.col("entry.terms").alias("term"), F.col("entry.units").alias("u")).join(
        wanted.join(most, "term"), "term").filter("u >= least").select("cls", "term", "u", "terms", "units", cell, column, rows)
    key = ["cell", "row", "column"]
    scored = asking.groupBy(*key).cogroup(holding.groupBy(*key)).applyInArrow(best_partners(top_k + 1), "cls long, other long, similarity double")
    scored = stage_table(scored, "similar_classes").groupBy("cls", "other").agg(F.max("similarity").alias("similarity"))

    itself = vectors.select("cls", F.col("cls").alias("other"), F.aggregate("units", F.lit(0.0), lambda s, u: s + u * u).alias("similarity"))
    partners = scored.unionByName(itself).join(firsts.withColumnRenamed("cls", "other"), "other").select(
        "cls", F.explode("firsts").alias("similar_doc_id"), "similarity")
    order = [F.round("similarity", DECIMALS).desc(), F.col("similar_doc_id")]
    kept = partners.withColumn("place", F.row_number().over(Window.partitionBy("cls").orderBy(*order))).filter(F.col("place") <= top_k + 1)
    # One of the partners of a class may be the document itself.
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("place"))
    return (
        docs.join(kept, "cls").filter("doc_id <> similar_doc_id").withColumn("rank", rank).filter(F.col("rank") <= top_k)
        .select("doc_id", "rank", "similar_doc_id", "similarity")
    )
