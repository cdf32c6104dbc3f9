"""Corpus term statistics: documents, count matrices, TF, IDF and TF-IDF.

The project defines term frequency per term, not per document:

    tf(d, t)  = n(d, t) / corpus_count(t)        (sums to 1 over t's documents)
    idf(t)    = ln(N / doc_freq(t))               (N = documents with a kept term)
    tfidf     = tf * idf, or the bare tf when idf is 0 ("keep_tf"),
                or no weight at all when idf is 0 ("drop")

Every per-term quantity comes from one aggregation of the count matrix
(``term_statistics``) and reaches the document rows through one equi-join on
``term``. A very common term is one key on the aggregated side only, so the
join stays balanced under adaptive skew handling, and nothing is ever copied
per document the way a posting-list expansion would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.functions.text import ENTITY_PREFIXES, kept_tokens, line_body, line_doc_id, tokens

KEEP_TF = "keep_tf"
DROP = "drop"


def parse_lines(lines: DataFrame) -> DataFrame:
    """``doc_id`` and ``body`` of every corpus line (``line`` column)."""
    return lines.select(line_doc_id(F.col("line")).alias("doc_id"), line_body(F.col("line")).alias("body"))


def corpus_documents(lines: DataFrame) -> DataFrame:
    """One row per document id: lines with that id and tokens over them.

    Lines sharing an id are one document; an empty line is the document ''.
    """
    return (
        parse_lines(lines)
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.size(tokens(F.col("body")))).cast("long").alias("n_tokens"),
        )
    )


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``doc_id``, ``term``."""
    return parse_lines(lines).select("doc_id", F.explode(tokens(F.col("body"))).alias("term"))


def doc_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every token in every document, with no filter."""
    return tokenize(lines).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def entity_terms(lines: DataFrame, prefixes: Sequence[str] = ENTITY_PREFIXES) -> DataFrame:
    """One row per occurrence of a kept (prefixed) token: ``doc_id``, ``term``."""
    return parse_lines(lines).select(
        "doc_id", F.explode(kept_tokens(F.col("body"), prefixes)).alias("term")
    )


def entity_term_counts(lines: DataFrame, prefixes: Sequence[str] = ENTITY_PREFIXES) -> DataFrame:
    """Count matrix of kept terms: one row per (doc_id, term) with ``n`` occurrences."""
    return entity_terms(lines, prefixes).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def term_slice(counts: DataFrame, terms: Sequence[str] | None = None, prefix: str | None = None) -> DataFrame:
    """Rows of a count or weight matrix for chosen terms, or for terms with a prefix."""
    out = counts
    if terms is not None:
        out = out.filter(F.col("term").isin(list(terms)))
    if prefix is not None:
        out = out.filter(F.col("term").startswith(prefix))
    return out


def corpus_term_counts(counts: DataFrame) -> DataFrame:
    """Total occurrences of each term: ``term``, ``corpus_count``."""
    return counts.groupBy("term").agg(F.sum("n").cast("long").alias("corpus_count"))


def document_ids(counts: DataFrame) -> DataFrame:
    """Distinct documents of a count matrix."""
    return counts.select("doc_id").distinct()


def document_count(counts: DataFrame) -> DataFrame:
    """Exactly one row: ``n_docs``, the number of documents in the count matrix."""
    return counts.agg(F.count_distinct("doc_id").cast("long").alias("n_docs"))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Documents per term: ``term``, ``doc_freq``. Count rows are unique per (doc, term)."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def term_statistics(counts: DataFrame) -> DataFrame:
    """All per-term quantities in one pass: corpus count, document frequency and IDF.

    ``N`` enters as a scalar subquery, evaluated once; the idf is unsmoothed,
    so a term found in every document has idf exactly 0.
    """
    n_docs = document_count(counts).scalar()
    return (
        counts.groupBy("term")
        .agg(F.sum("n").cast("long").alias("corpus_count"), F.count(F.lit(1)).alias("doc_freq"))
        .withColumn("n_docs", n_docs)
        .withColumn("idf", F.log(F.col("n_docs").cast("double") / F.col("doc_freq")))
    )


def inverse_document_frequency(counts: DataFrame, positive_only: bool = False) -> DataFrame:
    """``term``, ``idf`` = ln(N / doc_freq); with ``positive_only`` drops idf 0."""
    out = term_statistics(counts).select("term", "idf")
    return out.filter(F.col("idf") > 0) if positive_only else out


def term_frequency(counts: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``term``, ``tf`` = n / corpus_count(term)."""
    stats = term_statistics(counts) if stats is None else stats
    return counts.join(stats.select("term", "corpus_count"), "term").select(
        "doc_id", "term", (F.col("n") / F.col("corpus_count")).alias("tf")
    )


def tfidf_weights(counts: DataFrame, ubiquitous: str = KEEP_TF, stats: DataFrame | None = None) -> DataFrame:
    """Sparse TF-IDF matrix ``doc_id``, ``term``, ``tfidf``; never a zero weight.

    ``keep_tf``: a term found in every document keeps its bare tf.
    ``drop``: such a term has no weights at all.
    """
    if ubiquitous not in (KEEP_TF, DROP):
        raise ValueError(f"ubiquitous must be {KEEP_TF!r} or {DROP!r}")
    stats = term_statistics(counts) if stats is None else stats
    if ubiquitous == DROP:
        stats = stats.filter(F.col("idf") > 0)
    tf = F.col("n") / F.col("corpus_count")
    weight = F.when(F.col("idf") > 0, tf * F.col("idf")).otherwise(tf)
    return counts.join(stats.select("term", "corpus_count", "idf"), "term").select(
        "doc_id", "term", weight.alias("tfidf")
    )


def inverted_index(counts: DataFrame) -> DataFrame:
    """Posting list per term: ``corpus_count`` and sorted distinct ``doc_ids``.

    The posting list of one term is a single row, so its length is bounded
    only by the term's document frequency; jobs that join on documents use
    the count matrix itself and never this nested form.
    """
    return counts.groupBy("term").agg(
        F.sum("n").cast("long").alias("corpus_count"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
    )


def unnest_postings(index: DataFrame, value: str) -> DataFrame:
    """Inverse of ``inverted_index``: one row per posting, carrying the term's value."""
    return index.select(F.explode("doc_ids").alias("doc_id"), "term", F.col(value))


def term_vectors(weights: DataFrame) -> DataFrame:
    """Sparse vector per term: ``vector`` = sorted (doc_id, tfidf) entries."""
    return weights.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("doc_id", "tfidf"))).alias("vector")
    )


def doc_term_matrix(counts: DataFrame, terms: Sequence[str], ubiquitous: str = KEEP_TF) -> DataFrame:
    """Dense, zero-filled weight columns for chosen terms, one row per counted document.

    Weights are computed for the chosen terms only (statistics still come
    from the whole corpus), pivoted into one column per term and joined to
    the distinct documents, so the work beyond listing documents is
    proportional to the chosen terms' postings.
    """
    terms = list(terms)
    stats = term_statistics(counts).filter(F.col("term").isin(terms))
    chosen = tfidf_weights(counts.filter(F.col("term").isin(terms)), ubiquitous, stats=stats)
    wide = chosen.groupBy("doc_id").agg(
        *[F.sum(F.when(F.col("term") == t, F.col("tfidf"))).alias(t) for t in terms]
    )
    return document_ids(counts).join(wide, "doc_id", "left").select(
        "doc_id", *[F.coalesce(F.col(t), F.lit(0.0)).alias(t) for t in terms]
    )
