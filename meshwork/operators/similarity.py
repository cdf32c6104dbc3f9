"""Cosine similarity of terms, with documents as the dimensions.

Two ways to get the same ranking:

* From TF-IDF weights (``term_dot_products``, ``term_norms``,
  ``cosine_denominators``): the quantities the similarity is built from,
  reported as they are.
* From raw counts (``term_similarity``, ``similarity_all``): every weight of
  a term is its count times one per-term constant (``idf / corpus_count``,
  or ``1 / corpus_count`` when idf is 0), and cosine ignores a constant
  factor per vector. So the cosine of the weight vectors equals the cosine
  of the count vectors, and the ranking is computed from exact integer
  sums. In "drop" mode a term in every document has no weights and is
  excluded up front.

The numerator is a join of the query side and the candidate side on
``doc_id`` followed by a partial aggregation per (query, candidate); the
norms are one aggregation per term. No side is broadcast unless adaptive
execution measures it small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position
from meshwork.operators.text import DROP, KEEP_TF, term_slice, term_statistics

# Similarities are compared at this many decimals when ranking, so that
# last-bit differences in floating point cannot reorder near-ties.
RANK_DECIMALS = 9


def term_norms(weights: DataFrame) -> DataFrame:
    """``term``, ``norm``: L2 norm of each term's weights over all its documents."""
    return weights.groupBy("term").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))


def term_dot_products(weights: DataFrame, query_term: str, candidate_prefix: str) -> DataFrame:
    """``query_term``, ``term``, ``dot``: sum over shared documents of w(d, q) * w(d, t)."""
    query = weights.filter(F.col("term") == query_term).select("doc_id", F.col("tfidf").alias("_wq"))
    candidates = weights.filter(
        F.col("term").startswith(candidate_prefix) & (F.col("term") != query_term)
    )
    return (
        candidates.join(query, "doc_id")
        .groupBy("term")
        .agg(F.sum(F.col("tfidf") * F.col("_wq")).alias("dot"))
        .select(F.lit(query_term).alias("query_term"), "term", "dot")
    )


def cosine_denominators(weights: DataFrame, query_term: str, candidate_prefix: str) -> DataFrame:
    """``query_term``, ``term``, ``denominator`` = norm(q) * norm(t) for every candidate term.

    The query norm enters as a scalar subquery (norms are one row per
    term), so no product of two tables is formed; when the query term has
    no weights the result is empty.
    """
    norms = term_norms(weights)
    query_norm = norms.filter(F.col("term") == query_term).select("norm").scalar()
    candidates = norms.filter(F.col("term").startswith(candidate_prefix) & (F.col("term") != query_term))
    return (
        candidates.withColumn("_nq", query_norm)
        .filter(F.col("_nq").isNotNull())
        .select(F.lit(query_term).alias("query_term"), "term", (F.col("_nq") * F.col("norm")).alias("denominator"))
    )


def _eligible_counts(counts: DataFrame, ubiquitous: str) -> DataFrame:
    """Count rows of terms that carry weights under ``ubiquitous``."""
    if ubiquitous == KEEP_TF:
        return counts
    if ubiquitous == DROP:
        weighted = term_statistics(counts).filter(F.col("idf") > 0).select("term")
        return counts.join(weighted, "term", "left_semi")
    raise ValueError(f"ubiquitous must be {KEEP_TF!r} or {DROP!r}")


def _cosine(query_rows: DataFrame, candidate_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``query_term``, ``term``, ``similarity`` from count rows of both sides."""
    dots = (
        candidate_rows.select("doc_id", "term", F.col("n").alias("_nc"))
        .join(query_rows.select("doc_id", F.col("term").alias("query_term"), F.col("n").alias("_nq")), "doc_id")
        .filter(F.col("query_term") != F.col("term"))
        .groupBy("query_term", "term")
        .agg(F.sum(F.col("_nq") * F.col("_nc")).alias("_dot"))
    )
    squares = counts.groupBy("term").agg(F.sum(F.col("n") * F.col("n")).alias("_sq"))
    query_squares = squares.select(F.col("term").alias("query_term"), F.col("_sq").alias("_sq_q"))
    return (
        dots.join(query_squares, "query_term")
        .join(squares, "term")
        .select(
            "query_term",
            "term",
            (F.col("_dot") / (F.sqrt(F.col("_sq_q").cast("double")) * F.sqrt(F.col("_sq").cast("double"))))
            .alias("similarity"),
        )
    )


def _rank_order() -> list[Column]:
    return [F.round(F.col("similarity"), RANK_DECIMALS).desc(), F.col("term").asc()]


def term_similarity(
    counts: DataFrame,
    query_term: str,
    candidate_prefix: str,
    ubiquitous: str = KEEP_TF,
    top_k: int | None = None,
) -> DataFrame:
    """Candidate terms ranked by cosine similarity to one query term.

    Returns ``query_term``, ``rank``, ``term``, ``similarity``. Candidates that
    share no document with the query are absent (not 0) and the query term
    never matches itself. ``rank`` orders by similarity rounded to 9
    decimals, descending, then term.
    """
    counts = _eligible_counts(counts, ubiquitous)
    query_rows = term_slice(counts, terms=[query_term])
    candidate_rows = term_slice(counts, prefix=candidate_prefix)
    scored = _cosine(query_rows, candidate_rows, counts)
    ranked = with_position(scored, _rank_order(), name="rank").withColumn("rank", F.col("rank").cast("int"))
    if top_k is not None:
        ranked = ranked.filter(F.col("rank") <= top_k)
    return ranked.select("query_term", "rank", "term", "similarity")


def similarity_all(
    counts: DataFrame,
    query_prefix: str,
    candidate_prefix: str,
    top_k: int,
    ubiquitous: str = KEEP_TF,
) -> DataFrame:
    """Every term with ``query_prefix`` against every term with ``candidate_prefix``.

    Pairs are formed only within a document (a sparse matrix product), summed
    per pair with partial aggregation, and cut to ``top_k`` per query with a
    per-query window that Spark evaluates as a group limit before the final
    shuffle.
    """
    counts = _eligible_counts(counts, ubiquitous)
    query_rows = term_slice(counts, prefix=query_prefix)
    candidate_rows = term_slice(counts, prefix=candidate_prefix)
    scored = _cosine(query_rows, candidate_rows, counts)
    window = Window.partitionBy("query_term").orderBy(*_rank_order())
    return (
        scored.withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= top_k)
        .select("query_term", "rank", "term", "similarity")
    )
