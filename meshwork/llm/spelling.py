"""Rare spellings grouped under the frequent word that they are one edit away from.

Two words are near if one inserted, deleted or replaced code point turns one into
the other. That is so exactly when their common prefix and their common suffix
together reach the longer length minus one.

1. Half of the longer word must therefore lie in the prefix or in the suffix. So
   each word is filed under its leading and its trailing half, once as the longer
   word of a pair and once as the shorter one. Near words meet in a file.
2. Files of more than ``BLOCK`` words are cut into blocks, and every pair of
   blocks becomes a task's tile of its own, so a common word part is shared out.
3. A tile holds its words as two matrices of code points, one padded at the end
   and one at the front. The matrices are laid against themselves, shifted by one
   row, two rows and so on, until every word has met every other. A tile reports
   one row per word: how many near words it met and the most frequent of them.

Words are runs of Latin letters of at least 7 code points that occur at least
twice; A-Z count as a-z. Null and empty texts have none.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.sources.store import stage_table

BLOCK = 1024

_LETTERS = "A-Za-zÀ-ÿ"

#: Words counted, and matrix cells compared, at once.
_HELD_WORDS = 1 << 17
_CELLS = 1 << 22


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts."""
    run = re.compile(f"[{_LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if text := text.as_py():
                    held.update(run.findall(text.encode().lower().decode()))  # bytes lower A-Z only
                if len(held) > _HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, filled up with zeros at the end and at the front."""
    length = np.array([len(w) for w in words])
    width = int(length.max()) + 1
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(words)), length)
    column = np.arange(len(points)) - np.repeat(np.cumsum(length) - length, length)
    ahead, behind = np.zeros((2, len(words), width), np.uint32)
    ahead[row, column] = points
    behind[row, length[row] - 1 - column] = points
    return ahead, behind


def near_words(words: list[str], tile: np.ndarray, longer: np.ndarray, suffix: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one tile whose words are near; a tile's rows stand together.

    ``longer`` is the length a pair's longer word must have. Pairs that share
    their leading half count there only, not in the tile of their trailing half.
    In a tile of two blocks (-1 stands for a tile of one), only pairs across them count.
    """
    ahead, behind = _matrices(words)
    length = np.array([len(w) for w in words])
    found: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
    a = np.arange(len(words))
    for shift in range(1, len(words)):
        a = a[a + shift < len(words)]
        a = a[tile[a] == tile[a + shift]]  # a row that left its tile never comes back
        if not len(a):
            break
        i = a[(np.maximum(length[a], length[a + shift]) == longer[a]) & ((block[a] < 0) | (block[a] != block[a + shift]))]
        # Words of a tile differ, so a column where they do always exists.
        prefix = (ahead[i] != ahead[i + shift]).argmax(axis=1)
        rest = (behind[i] != behind[i + shift]).argmax(axis=1)
        near = (prefix + rest >= longer[i] - 1) & (~suffix[i] | (prefix < longer[i] // 2))
        found.append(np.stack((i[near], i[near] + shift)))
    return tuple(np.concatenate(found, axis=1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word within its tiles; rows come sorted by tile."""
    held: list[tuple] = []

    def report() -> pa.RecordBatch:
        longer, suffix, part, low, high, word, n, block = zip(*held)
        keys = list(zip(longer, suffix, part, low, high))
        tile = np.cumsum([0, *(x != y for x, y in zip(keys, keys[1:]))])
        block = np.where(np.array(low) == np.array(high), -1, np.array(block))
        a, b = near_words(list(word), tile, np.array(longer), np.array(suffix), block)
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        # The most frequent near word, and the first in code-point order among equals, ranks lowest.
        order = sorted(range(len(word)), key=lambda i: (-n[i], word[i]))
        rank = np.empty(len(word), np.int64)
        rank[order] = np.arange(len(word))
        best = np.full(len(word), len(word))
        np.minimum.at(best, a, rank[b])
        seen = np.flatnonzero(best < len(word))
        forms = [order[r] for r in best[seen]]
        return pa.RecordBatch.from_pydict({
            "word": [word[i] for i in seen], "n_near": np.bincount(a, minlength=len(word))[seen],
            "form": [word[i] for i in forms], "form_n": [n[i] for i in forms]})

    last, begin, width = None, 0, 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:5] != last:
                # Small tiles are compared together.
                if len(held) * width > _CELLS or len(held) > 4 * BLOCK:
                    yield report()
                    held.clear()
                last, begin = row[:5], len(held)
            width = max(width if held else 0, len(row[5]))
            held.append(row)
    if held:
        yield report()


def near_word_counts(counts: DataFrame) -> DataFrame:
    """``word``, its number of near words, and the most frequent of these with its count."""
    length = F.length("word")
    filed = counts.withColumn("longer", F.explode(F.array(length, length + 1))).withColumn(
        "suffix", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("longer") / 2).cast("int")
    filed = stage_table(filed.withColumn("part", F.when(F.col("suffix"), F.right("word", half)).otherwise(F.left("word", half))), "word_parts")
    key = ["longer", "suffix", "part"]
    sizes = filed.groupBy(*key).agg(F.count("n").alias("members"), F.max(F.length("word") == F.col("longer")).alias("any_longer"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    tiles = (
        filed.join(sizes.filter("members > 1 AND any_longer"), key)
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "word", "n", "block")
    )
    order = [*key, "low", "high"]
    met = tiles.repartition(*order).sortWithinPartitions(*order).mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``n``, ``form``, ``root``, ``n_near`` and ``form_n`` for each word of ``counts``.

    A word's form is its most frequent near word (the first in code-point order
    among equals) if that occurs at least ``ratio`` times as often, else null.
    Its root is what following forms from word to word ends at. Words whose
    count is null or not positive have no place in ``counts``.
    """
    counts = stage_table(counts.select("word", "n"), "word_counts")
    frequent = F.col("form_n") >= ratio * F.col("n")
    words = stage_table(counts.join(near_word_counts(counts), "word", "left").select(
        "word", "n", F.when(frequent, F.col("form")).alias("form"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n")), "spelling_forms")
    # Counts grow by the ratio with each step, which bounds the steps; each round doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) if most > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")
    return words.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
