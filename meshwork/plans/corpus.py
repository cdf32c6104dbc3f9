"""Corpus jobs: documents, term counts, TF-IDF statistics and term similarity.

Kept terms are the tagged tokens (``gene_...``, ``disease_...``); the
similarity job ranks disease terms against a gene term. Jobs read the
corpus lines from the ``abstract_lines`` table of a feed folder, or from
text files (``*_text`` variants), and return DataFrames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position
from meshwork.operators import document_similarity as documents
from meshwork.operators import hidden_links as hidden
from meshwork.operators import similarity as sim
from meshwork.operators import text as tx
from meshwork.sources.corpus import read_corpus_table, read_corpus_text, read_ranking_lines, write_ranking
from meshwork.sources.store import job_dir, stage_table

# The similarity job's query term, candidate prefix and the all-pairs run's sizes.
QUERY_TERM = "gene_tavr9_gene"
QUERY_PREFIX = "gene_"
CANDIDATE_PREFIX = "disease_"
TOP_PER_QUERY = 20
# Terms shown as dense columns by the document-term matrix job.
MATRIX_TERMS = ("gene_tavr9_gene",)


def _counts(spark: SparkSession, root: str) -> DataFrame:
    """The count matrix, for jobs that read it once."""
    return tx.entity_term_counts(read_corpus_table(spark, root))


def _stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """The count matrix written once, for jobs that read it in several branches.

    Statistics are joined back to the rows they come from and reports sort
    (and sample) their input, so without the written table the corpus would
    be scanned and tokenized once per branch.
    """
    return stage_table(_counts(spark, root), "corpus_counts")


def corpus_documents_text(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Documents of a corpus stored as text lines under ``corpus_path``."""
    return tx.corpus_documents(read_corpus_text(spark, corpus_path))


def corpus_documents(spark: SparkSession, root: str) -> DataFrame:
    return tx.corpus_documents(read_corpus_table(spark, root))


def doc_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return tx.doc_word_counts(read_corpus_table(spark, root))


def entity_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root)


def corpus_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return tx.corpus_term_counts(_counts(spark, root))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return tx.inverted_index(_counts(spark, root))


def document_count(spark: SparkSession, root: str) -> DataFrame:
    return tx.document_count(_counts(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tx.document_frequency(_counts(spark, root))


def inverse_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tx.inverse_document_frequency(_stored_counts(spark, root))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tx.term_frequency(_stored_counts(spark, root))


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return tx.tfidf_weights(_stored_counts(spark, root), tx.KEEP_TF)


def tfidf_weights_drop(spark: SparkSession, root: str) -> DataFrame:
    return tx.tfidf_weights(_stored_counts(spark, root), tx.DROP)


def term_vectors(spark: SparkSession, root: str) -> DataFrame:
    return tx.term_vectors(tx.tfidf_weights(_stored_counts(spark, root)))


def term_norms(spark: SparkSession, root: str) -> DataFrame:
    return sim.term_norms(tx.tfidf_weights(_stored_counts(spark, root)))


def term_dot_products(spark: SparkSession, root: str) -> DataFrame:
    return sim.term_dot_products(tx.tfidf_weights(_stored_counts(spark, root)), QUERY_TERM, CANDIDATE_PREFIX)


def cosine_denominators(spark: SparkSession, root: str) -> DataFrame:
    return sim.cosine_denominators(tx.tfidf_weights(_stored_counts(spark, root)), QUERY_TERM, CANDIDATE_PREFIX)


def term_similarity_text(
    spark: SparkSession,
    corpus_path: str,
    out_path: str | None = None,
    query_term: str = QUERY_TERM,
    candidate_prefix: str = CANDIDATE_PREFIX,
    ubiquitous: str = tx.KEEP_TF,
) -> DataFrame:
    """The similarity job: read text lines, rank candidates, save the ranking file.

    Returns the ranking as read from the committed ranking rows.
    """
    out_path = out_path or job_dir(spark, "similarity", query_term)
    counts = stage_table(tx.entity_term_counts(read_corpus_text(spark, corpus_path)), "corpus_counts")
    ranking = sim.term_similarity(counts, query_term, candidate_prefix, ubiquitous)
    ranking.write.mode("overwrite").parquet(f"{out_path}/rows")
    saved = spark.read.parquet(f"{out_path}/rows")
    write_ranking(saved, f"{out_path}/ranking")
    return saved


def term_similarity(spark: SparkSession, root: str) -> DataFrame:
    return sim.term_similarity(_stored_counts(spark, root), QUERY_TERM, CANDIDATE_PREFIX, tx.KEEP_TF)


def similarity_ranking_file(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Save the ranking of ``term_similarity`` as text and return its lines as read back, in order."""
    out_path = out_path or job_dir(spark, "similarity_ranking", uuid.uuid4().hex)
    write_ranking(term_similarity(spark, root), out_path)
    fields = F.split("value", "\t")
    return read_ranking_lines(spark, out_path).select(
        "position", fields[0].alias("term"), fields[1].cast("double").alias("similarity")
    )


def term_similarity_drop_mode(spark: SparkSession, root: str) -> DataFrame:
    return sim.term_similarity(_stored_counts(spark, root), QUERY_TERM, CANDIDATE_PREFIX, tx.DROP)


def gene_disease_similarity_all(spark: SparkSession, root: str) -> DataFrame:
    return sim.similarity_all(_stored_counts(spark, root), QUERY_PREFIX, CANDIDATE_PREFIX, TOP_PER_QUERY)


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents most similar to each document by the genes and diseases they mention."""
    counts = _stored_counts(spark, root)
    return documents.similar_documents(counts, stage_table(tx.tfidf_weights(counts), "corpus_weights"))


def hidden_gene_disease_links(spark: SparkSession, root: str) -> DataFrame:
    """Diseases never mentioned with a gene that most other terms tie to it."""
    terms = hidden.document_terms(read_corpus_table(spark, root), (QUERY_PREFIX, CANDIDATE_PREFIX))
    return hidden.hidden_links(stage_table(terms, "corpus_terms"), QUERY_PREFIX, CANDIDATE_PREFIX, TOP_PER_QUERY).select(
        F.col("term").alias("gene"), "rank", F.col("other").alias("disease"), "n_links")


def corpus_term_statistics(spark: SparkSession, root: str) -> DataFrame:
    """``term``, ``corpus_count``, ``doc_freq`` of every kept term in one pass."""
    return tx.term_statistics(_counts(spark, root)).select("term", "corpus_count", "doc_freq")


def doc_term_matrix(spark: SparkSession, root: str) -> DataFrame:
    return tx.doc_term_matrix(_stored_counts(spark, root), MATRIX_TERMS)


# ---------------------------------------------------------------- reports

def corpus_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Kept terms by corpus count, most frequent first, numbered from 1."""
    counts = tx.corpus_term_counts(_stored_counts(spark, root))
    return with_position(counts, [F.col("corpus_count").desc(), F.col("term").asc()]).select(
        "position", "term", "corpus_count"
    )


def idf_report(spark: SparkSession, root: str) -> DataFrame:
    """Inverse document frequencies numbered in term order."""
    idf = tx.inverse_document_frequency(_stored_counts(spark, root))
    return with_position(idf, [F.col("term").asc()]).select("position", "term", "idf")


def tf_report(spark: SparkSession, root: str) -> DataFrame:
    """Term frequencies numbered by document, then frequency descending, then term."""
    tf = tx.term_frequency(_stored_counts(spark, root))
    return with_position(tf, [F.col("doc_id").asc(), F.col("tf").desc(), F.col("term").asc()]).select(
        "position", "doc_id", "term", "tf"
    )


def tfidf_report(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights (terms in every document dropped) numbered by document, then term."""
    weights = tx.tfidf_weights(_stored_counts(spark, root), tx.DROP)
    return with_position(weights, [F.col("doc_id").asc(), F.col("term").asc()]).select(
        "position", "doc_id", "term", "tfidf"
    )
