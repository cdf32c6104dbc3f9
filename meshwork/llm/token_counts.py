"""Token counts of whole texts under a byte-pair vocabulary, without making ids.

A text's symbols start as its characters. The adjacent pair that forms the
best-ranked piece merges first, the leftmost of equals, until no pair forms a
piece. A heap holds the candidate pairs and two arrays link each symbol to its
neighbours, so a merge costs a few heap steps. The count is the number of
initial symbols minus the number of merges; a character outside the vocabulary
counts as its UTF-8 bytes.

Pieces never span some pairs of neighbouring characters (a letter and a space,
for one). Texts are cut there, which changes no merge, and the counts of the
short parts are remembered, since words recur.

Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"

#: Remembered parts in one Python worker; beyond it the memory starts anew.
REMEMBERED = 1_500_000


class Counts(dict):
    """Token count of each space-led part of a text, filled in as parts appear."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        own = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        pieces = {sp.id_to_piece(i): -sp.get_score(i) for i in own}
        self.rank = pieces
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.parts: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        """Count of a word with the space before it."""
        n = self[word] = self.count(_SPACE + word)
        return n

    def text(self, text: str) -> int:
        if not text:
            return 0
        if len(self) + len(self.parts) > REMEMBERED:
            self.clear()
            self.parts.clear()
        words = text.split(" ")
        if "" in words or _SPACE in text:  # runs of spaces can merge with each other
            return self.count(_SPACE + text.replace(" ", _SPACE))
        return sum(map(self.__getitem__, words))

    def count(self, symbols: str) -> int:
        total = begin = 0
        joined, parts = self.joined, self.parts
        for end in range(1, len(symbols) + 1):
            if end == len(symbols) or symbols[end - 1 : end + 1] not in joined:
                part = symbols[begin:end]
                n = parts.get(part)
                if n is None:
                    n = parts[part] = merged_count(part, self.rank)
                total += n
                begin = end
        return total


def merged_count(text: str, rank: dict[str, float]) -> int:
    """Symbols left in ``text`` after all merges, best rank and then leftmost first."""
    n = len(text)
    if n == 1:
        return 1 if text in rank else len(text.encode())
    get = rank.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := get(text[i : i + 2])) is not None]
    heapify(heap)
    end = list(range(1, n + 1))  # where the symbol that starts here ends; 0 once merged away
    before = list(range(-1, n))  # start of the symbol before the one that starts here
    merges = 0
    while heap:
        _, left, stop = heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[left], end[middle] = stop, 0
        merges += 1
        if stop < n:
            before[stop] = left
            if (r := get(text[left : end[stop]])) is not None:
                heappush(heap, (r, left, end[stop]))
        if left and (r := get(text[before[left] : stop])) is not None:
            heappush(heap, (r, before[left], stop))
    lone = sum(len(text[i].encode()) - 1 for i in range(n) if end[i] == i + 1 and text[i] not in rank) if merges < n - 1 else 0
    return n + lone - merges


_loaded: dict[bytes, Counts] = {}


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of ``text`` (long) under the SentencePiece BPE model at ``model_path``.

    The driver reads the model; executors need no copy of the file.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if model not in _loaded:
            _loaded[model] = Counts(model)
        counts = _loaded[model]
        for texts in batches:
            yield pd.Series([counts.text(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``docs`` ids with n_bytes, n_tokens and whether the text is over ``limit`` tokens.

    One row per input row, repeated and null ids included.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
