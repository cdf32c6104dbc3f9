"""Vectorized hashes of words and word n-grams over Arrow batches of texts.

A polynomial hash of any span is a difference of two prefix sums, so one pass
over the bytes gives the hash of every word, and one pass over the words the
hash of every n-gram. Hashes are equal on all workers and in all runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

#: Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def _power_table(step: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(int(step))
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
        table[0] = 1
        _powers[int(step)] = np.multiply.accumulate(table)
    return _powers[int(step)][:n]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values`` that ``hashes_from`` takes, for hashing many sets of spans."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_STEP, len(values)), out=sums[1:])
    return sums


def hashes_from(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _power_table(_STEP_INVERSE, len(sums))[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``."""
    return hashes_from(running_sums(values), starts, ends)


class Words(NamedTuple):
    """Words of several texts: their byte spans in ``data``, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, side="right") - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's offset in them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Runs of bytes other than ASCII white space; ``lower`` hashes A-Z as a-z."""
    data, offsets = text_buffers(texts)
    inside = ~_WHITE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A word also begins and ends where its text does.
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    stops[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes((_LOWER_VALUES if lower else _BYTE_VALUES)[data], starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words inside one text, and the run's first word."""
    at = np.arange(max(0, len(words.hashes) - n + 1))
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    at = at[at + n <= text_end[: len(at)]]
    return span_hashes(words.hashes, at, at + n), at


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in row ranges of about ``SLICE_BYTES`` of text each."""
    if not batch.num_rows:
        return
    sizes = text_buffers(batch.column(column))[1]
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(sizes, sizes[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end
