"""Text scoring with a byte-level context-tree model trained on the corpus.

The score comes from the context tree of ``context_tree``, which mixes the
estimates after no, one and up to five bytes of context.

Along with the score come the counts of a word model with add-one smoothing.
Neither model is ever gathered, as both grow with the corpus: the words and
contexts of documents with neighbouring ids travel together to what training
knows of them, and back.

A text is scored up to and including its end, so an empty text (or null) has
the probability of ending at once. Words are runs without ASCII white space,
A-Z read as a-z; each text has one end token besides. One row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.context_tree import context_chances, starts, text_scores
from meshwork.llm.hashing import slices, split_words
from meshwork.sources.store import stage_table

#: Text of documents with neighbouring ids that is scored together.
CHUNK_TEXT_BYTES = 24 << 20

_END_TOKEN = np.uint64(0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by its end token, and each text's first."""
    parts, sizes = [], []
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for part in slices(batch):
        words = split_words(part.column("text"), lower=True)
        parts.append(np.insert(words.hashes, words.first[1:], _END_TOKEN))
        sizes.append(np.diff(words.first) + 1)
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each chunk with their number in training texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        chunk, held_out = batch.column("chunk").to_numpy(), batch.column("held_out").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.concatenate(([True], chunk[1:] != chunk[:-1], [True])))
        for a, b in zip(edges[:-1], edges[1:]):
            words, first = tokens(batch.column("text")[a:b])
            trained = words[np.repeat(~held_out[a:b], np.diff(first))]
            trained.sort()
            words.sort()
            found = words[starts(words)]
            begins = starts(trained)
            n = np.zeros(len(found), np.int64)
            n[np.searchsorted(found, trained[begins])] = np.diff(begins, append=len(trained))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), chunk[a])), pa.array(n)], ["word", "chunk", "n"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's words with their totals; one row of each trained word is its first."""
    parts = [[c.to_numpy() for c in batch.columns] for batch in batches]
    if not parts:
        return
    word, chunk, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word)
    word, chunk, n = word[order], chunk[order], n[order]
    new = np.concatenate(([True], word[1:] != word[:-1])) if len(word) else np.zeros(0, bool)
    total = np.add.reduceat(n, np.flatnonzero(new))[np.cumsum(new) - 1] if len(word) else n
    for a in range(0, len(word), 1 << 18):
        part = slice(a, a + (1 << 18))
        yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (word, chunk, total, new & (total > 0))], ["word", "chunk", "n", "first"])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all ``docs`` by models trained on those that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under the word model) and
    score (log10 probability under the context tree).
    """
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    together = max(1, rows * CHUNK_TEXT_BYTES // max(size or 0, 1))
    by_text = -1 - F.pmod(F.xxhash64("text"), F.lit((size or 0) // CHUNK_TEXT_BYTES + 1))
    parted = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.floor(F.abs("doc_id") / together), by_text).cast("long").alias("chunk"))
    partitions = (size or 0) // CHUNK_TEXT_BYTES + 1

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        text = texts["text"].combine_chunks()
        words, contexts = (answers.filter(keep).combine_chunks() for keep in (answers["codes"].is_null(), answers["codes"].is_valid()))
        known = words["word"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        counts = words["n"].to_numpy()[order]
        log_counts = np.log10(counts + 1.0)
        own, first = tokens(text)
        at = np.searchsorted(known[order], own)
        new_words = np.zeros(len(text), np.int64)
        new_words[0] = np.count_nonzero(words["first"].to_numpy())
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((counts[at] > 0).astype(np.int64), first[:-1]),
            "log_counts": np.add.reduceat(log_counts[at], first[:-1]), "new_words": new_words,
            "score": text_scores(text, contexts["last_two"].to_numpy(), contexts["codes"].combine_chunks(), contexts["chances"].combine_chunks()),
        })

    totals = (
        parted.select("text", "held_out", "chunk").mapInArrow(_word_counts, "word long, chunk long, n long")
        .repartition(partitions, "word").mapInArrow(_totals, "word long, chunk long, n long, first boolean"))
    answers = totals.unionByName(context_chances(parted, partitions), allowMissingColumns=True)
    scored = stage_table(
        parted.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
            score, "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, new_words long, score double"), "scores")
    trained, vocabulary = scored.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("new_words")).first()
    trained, vocabulary = trained or 0, vocabulary or 0
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(trained + vocabulary + 1)))).alias("base_score"), "score")
