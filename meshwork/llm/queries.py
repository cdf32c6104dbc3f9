"""The operators applied to whole tables of a folder, with production parameters.

Each function takes the session and a folder (or URI) that holds the Parquet
tables ``documents``, ``benchmark`` and ``pages``, and returns one row per
document or page. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.llm import (
    decontaminate,
    hosts,
    html_text,
    language_model,
    near_duplicates,
    private_data,
    quality,
    segmentation,
    substrings,
    token_counts,
    token_files,
)
from meshwork.sources.store import job_dir

#: Verdict of each url rule.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _joined_words(text: Column) -> Column:
    return F.array_join(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), ""), " ")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word spans of the benchmark, and a digest of the items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_record_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, out_path: str | None = None) -> DataFrame:
    """Documents written as token record files, as their index reads back."""
    index = token_files.write_token_files(
        _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir),
        out_path or job_dir(spark, "token_files", uuid.uuid4().hex))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def sampled_segmentations(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of each document."""
    return segmentation.sample_segmentations(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the trust its host has."""
    return hosts.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is kept."""
    return quality.judge(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one already holds, and a digest of the rest."""
    kept = substrings.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(_joined_words(F.col("text")), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document and whether they exceed a context of 4,096."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under models trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.similar_documents(_table(spark, folder, "documents"), shingle=3, percent=90)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each page."""
    return html_text.extract_text(_table(spark, folder, "pages")).select("page_id", "url", "text")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of the four plain kinds."""
    spans, plain = F.col("private"), F.filter("private", lambda s: s.kind.isin("email", "ip", "card", "phone") & ~s.spelled)
    listed = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform("plain", lambda s: s.kind)
    counts = [(F.size("plain") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return (
        private_data.find_private_data(_table(spark, folder, "documents").select("doc_id", "text"))
        .select("doc_id", listed(spans).alias("spans"), plain.alias("plain"))
        .select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), "spans")
    )
