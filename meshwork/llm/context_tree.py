"""A context-tree model of bytes, trained on a whole corpus and kept as a Spark table.

Each byte is coded as eight binary choices. For every choice there is a tree
of contexts: no context, the byte before, and so on up to the ``DEPTH`` bytes
before. Each node estimates its choice by the Krichevsky-Trofimov rule, and
context-tree weighting mixes the estimates of all depths on a text's path by
how well each coded the training texts. A context that never occurred in
training says nothing, so there the longest one that did has the last word.

The tree grows with the corpus and is never gathered. Its rows are subtrees,
one for each pair of last bytes. Chunks of text send the distinct contexts
they hold to these rows and get a probability for each. Only the two topmost
levels, at most 2^16 nodes, reach the driver and every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.llm.hashing import slices, text_buffers
from meshwork.sources.store import stage_table

#: Bytes of context. The last two name a subtree; the others and the coded byte fill 32 bits.
DEPTH = 5

#: Chunks whose contexts one copy of a subtree answers.
CHUNKS_PER_COPY = 1000

#: Tasks among which even a small corpus has its subtrees dealt, as there are thousands of them.
LEAST_TASKS = 16

#: Contexts of one chunk that wait to be merged with the ones before.
MERGED_AT_ONCE = 1 << 19

_END = 255  # never occurs in UTF-8
_LOW = np.int64(0xFFFFFFFF)
_LEVELS = range(8)


def coded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte and the end of every text, each below the bytes before it, the nearest on top; each text's first."""
    data, offsets = text_buffers(texts)
    n = len(texts)
    line = np.full(len(data) + DEPTH * (n + 1), _END, np.uint8)
    ends = (offsets + DEPTH * np.arange(n + 1))[:, None] + np.arange(DEPTH)
    used = np.ones(len(line), bool)
    used[ends] = False
    line[used] = data
    codes = np.zeros(len(line) - DEPTH, np.int64)
    for start in (*range(DEPTH - 1, -1, -1), DEPTH):
        codes <<= 8
        codes |= line[start : start + len(codes)]
    used[ends[1:, 0]] = True  # of the ends between two texts only the first is coded
    return codes[used[DEPTH:]], offsets[:-1] + np.arange(n)


_TABLED = np.arange(1, 1 << 12)
_LOG_GAMMA = {  # of n + 0.5 and n + 1 for small n
    0.5: np.log(np.pi) / 2 + np.concatenate(([0], np.cumsum(np.log(_TABLED - 0.5)))),
    1.0: np.concatenate(([0], np.cumsum(np.log(_TABLED)))),
}


def log_gamma(n: np.ndarray, more: float) -> np.ndarray:
    """Natural logarithm of the gamma function of counts plus 0.5 or 1: from a table, then by Stirling's series."""
    out = _LOG_GAMMA[more][np.minimum(n, len(_TABLED)).astype(np.int64)]
    large = n > len(_TABLED)
    if large.any():
        x = n[large] + more
        out[large] = (x - 0.5) * np.log(x) - x + np.log(2 * np.pi) / 2 + 1 / (12 * x)
    return out


def log_coded(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Log probability that a node's estimates gave to its own choices."""
    return log_gamma(zero, 0.5) + log_gamma(one, 0.5) - log_gamma(zero + one, 1.0) - np.log(np.pi)


def stop_weight(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Weight of a node's own estimate against those of its longer contexts."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700)))


class Nodes(NamedTuple):
    """The nodes of one depth and one binary choice; a key is a context with the choices made so far below it."""

    keys: np.ndarray
    one: np.ndarray
    stop: np.ndarray
    weighted: np.ndarray


def _parents(keys: np.ndarray, level: int) -> np.ndarray:
    """Keys with the farthest byte of the context left out."""
    return keys >> (8 + level) << level | keys & ((1 << level) - 1)


def subtree(codes: np.ndarray, n: np.ndarray) -> list[list[Nodes]]:
    """Nodes with two to ``DEPTH`` bytes of context, by depth, then choice; ``codes`` are distinct and ascend."""
    depths: list[list[Nodes]] = []
    for depth in range(DEPTH, 1, -1):
        if depths:
            codes, at = np.unique(_parents(codes, 8), return_inverse=True)
            n = np.bincount(at, n)
        nodes = []
        for level in _LEVELS:
            keys = codes >> (8 - level)
            begins = starts(keys)
            one = np.add.reduceat(n * (codes >> (7 - level) & 1), begins).astype(float)
            total = np.add.reduceat(n, begins).astype(float)
            keys, own, stop = keys[begins], log_coded(total - one, one), np.ones(len(begins))
            weighted = own
            if depths:
                longer = depths[-1][level]
                below = np.bincount(np.searchsorted(keys, _parents(longer.keys, level)), longer.weighted, len(keys))
                stop, weighted = stop_weight(own, below), np.logaddexp(own, below) - np.log(2)
            nodes.append(Nodes(keys, (one + 0.5) / (total + 1), stop, weighted))
        depths.append(nodes)
    return depths[::-1]


class Top(NamedTuple):
    """What the two topmost levels say of each choice (node) after each last byte.

    ``final`` is the probability of a one where no longer context is known,
    ``so_far`` the part of it that stands beside longer ones, and ``rest``
    the weight left to those.
    """

    final: np.ndarray
    so_far: np.ndarray
    rest: np.ndarray


def top_levels(n: np.ndarray, below: np.ndarray) -> Top:
    """Mixes from the count of each byte after each last byte, and the weighted log probabilities of its subtrees.

    Node 1 is the first choice, and node i leads to nodes 2i and 2i + 1.
    """
    tree = np.concatenate((np.zeros((256, 256)), n), axis=1)
    for level in (128, 64, 32, 16, 8, 4, 2, 1):
        tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level : 2] + tree[:, 2 * level + 1 : 4 * level : 2]
    zero, one = tree[:, 0::2], tree[:, 1::2]
    seen, own = zero + one > 0, log_coded(zero, one)
    weighted = np.where(seen, np.logaddexp(own, below) - np.log(2), 0).sum(0)
    root = (one.sum(0) + 0.5) / (zero.sum(0) + one.sum(0) + 1)
    stop_root = stop_weight(log_coded(zero.sum(0), one.sum(0)), weighted)
    here, stop = (one + 0.5) / (zero + one + 1), stop_weight(own, below)
    final = np.where(seen, stop_root * root + (1 - stop_root) * here, root)
    return Top(final, stop_root * root + (1 - stop_root) * stop * here, (1 - stop_root) * (1 - stop))


def log10_chances(wanted: np.ndarray, tree: list[list[Nodes]] | None, top: Top) -> np.ndarray:
    """Log10 probability of each code in ``wanted``, all with the same two last bytes, whose subtree is ``tree``."""
    out = np.zeros(len(wanted))
    last = wanted >> 8 * DEPTH
    for level in _LEVELS:
        prefix = (wanted & 255) >> (8 - level)
        chance = top.final[last, 1 << level | prefix]
        so_far, rest = 0.0, 1.0
        for depth, nodes in enumerate(tree or [], 2):
            keys, one, stop, _ = nodes[level]
            if depth == 2:
                node = 1 << level | keys & ((1 << level) - 1)
                so_far, rest = top.so_far[last[0], node], top.rest[last[0], node]
            else:
                up = np.searchsorted(above, _parents(keys, level))
                so_far, rest = so_far[up], rest[up]
            final = so_far + rest * one
            so_far, rest, above = so_far + rest * stop * one, rest * (1 - stop), keys
            key = wanted >> 8 * (DEPTH - depth + 1) << level | prefix
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            chance = np.where(keys[at] == key, final[at], chance)
        out += np.log10(np.where(wanted >> (7 - level) & 1, chance, 1 - chance))
    return out


def _lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Runs of ``values`` as binary values."""
    offsets = np.append(begins, len(values)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _unlist(lists: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of binary ``lists`` in one array, and how many each list has."""
    size = np.dtype(kind).itemsize
    offsets = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1]
    data = np.frombuffer(lists.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(kind) if data.size else np.zeros(0, kind), np.diff(offsets) // size


def _add(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order with the sums of their counts."""
    found, at = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _chunk_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct codes of each chunk, by their two last bytes, with their number in training texts."""
    for whole in batches:
        if not whole.num_rows:
            continue
        chunks = whole.column("chunk").to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], chunks[1:] != chunks[:-1], [True])))
        for a, b in zip(edges[:-1], edges[1:]):
            codes, counts = [], []
            for batch in slices(whole.slice(a, b - a)):
                own, first = coded(batch.column("text"))
                trains = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(np.append(first, len(own))))
                own <<= 1
                own |= trains
                own.sort()  # plain sorts are many times faster than those that keep positions
                begins = starts(own >> 1)
                codes.append(own[begins] >> 1)
                counts.append(np.add.reduceat(own & 1, begins))
                if sum(map(len, codes)) > 2 * len(codes[0]) + MERGED_AT_ONCE:
                    codes, counts = map(list, zip(_add(codes, counts)))
            found, n = _add(codes, counts)
            begins = starts(found >> 32)
            yield pa.RecordBatch.from_arrays([
                pa.array((found[begins] >> 32).astype(np.int32)), pa.array(np.full(len(begins), chunks[a])),
                _lists((found & _LOW).astype("<u4"), begins), _lists(n.astype("<u4"), begins),
            ], ["last_two", "chunk", "codes", "counts"])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trained codes of each pair of last bytes, with byte counts and weights for the levels above.

    Equal pairs come one after another, so one subtree's distinct codes are held at a time.
    """
    def row(group: int, codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        below = np.zeros(256)
        for level, nodes in enumerate(subtree(codes, n)[0]):
            below[1 << level | nodes.keys & ((1 << level) - 1)] = nodes.weighted
        return pa.RecordBatch.from_pydict({
            "last_two": pa.array([group], pa.int32()), "codes": _lists((codes & _LOW).astype("<u4"), np.zeros(1, int)),
            "counts": _lists(n.astype("<i8"), np.zeros(1, int)), "bytes": [np.bincount(codes & 255, n, 256)], "below": [below]})

    held: tuple[int, np.ndarray, np.ndarray] | None = None
    for batch in batches:
        for group, rows in _runs(batch):
            codes = _unlist(rows.column("codes"), "<u4")[0]
            counts = _unlist(rows.column("counts"), "<u4")[0]
            used = counts > 0
            codes, counts = [codes[used].astype(np.int64) | group << 32], [counts[used]]
            if held and held[0] == group:
                codes.append(held[1])
                counts.append(held[2])
            elif held and len(held[1]):
                yield row(*held)
            held = group, *_add(codes, counts)
    if held and len(held[1]):
        yield row(*held)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Neighbouring rows with the same two last bytes."""
    group = batch.column("last_two").to_numpy()
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))) if len(group) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(group[a]), batch.slice(a, b - a)


def context_chances(texts: DataFrame, partitions: int) -> DataFrame:
    """Log10 probabilities of all codes of each chunk, trained on the texts that are not held out.

    ``texts`` has text, held_out and chunk. Returns chunk, last_two, codes
    (the low halves, 4 bytes each) and chances (4-byte floats).
    """
    spark = texts.sparkSession
    partitions = max(partitions, LEAST_TASKS)
    # Read twice rather than written: contexts take about half as much room as the texts.
    asked = texts.select("text", "held_out", "chunk").mapInArrow(_chunk_contexts, "last_two int, chunk long, codes binary, counts binary")
    tree = stage_table(asked.repartition(partitions, "last_two").sortWithinPartitions("last_two").mapInArrow(
        _subtrees, "last_two int, codes binary, counts binary, bytes array<double>, below array<double>"), "context_tree")
    sums = (
        tree.select(F.shiftright("last_two", 8).alias("last"), F.posexplode(F.arrays_zip("bytes", "below")).alias("i", "x"))
        .groupBy("last", "i").agg(F.sum("x.bytes").alias("n"), F.sum("x.below").alias("below")).toArrow())
    n, below = np.zeros((2, 256, 256))
    at = sums["last"].to_numpy(), sums["i"].to_numpy()
    n[at], below[at] = sums["n"].to_numpy(), sums["below"].to_numpy()
    top = spark.sparkContext.broadcast(top_levels(n, below))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes = -1, None
        for batch in batches:
            for group, rows in _runs(batch):
                if group != current:
                    current, nodes = group, None
                trained = rows.filter(rows.column("chunk").is_null())  # comes before the chunks that ask for it
                if trained.num_rows and nodes is None:
                    codes = _unlist(trained.column("codes").slice(0, 1), "<u4")[0].astype(np.int64) | group << 32
                    nodes = subtree(codes, _unlist(trained.column("counts").slice(0, 1), "<i8")[0])
                rows = rows.filter(rows.column("chunk").is_valid())
                if not rows.num_rows:
                    continue
                wanted, size = _unlist(rows.column("codes"), "<u4")
                found, at = np.unique(wanted, return_inverse=True)
                chances = log10_chances(found.astype(np.int64) | group << 32, nodes, top.value)[at].astype("<f4")
                yield pa.RecordBatch.from_arrays(
                    [rows.column("chunk"), rows.column("last_two"), rows.column("codes"), _lists(chances, np.cumsum(size) - size)],
                    ["chunk", "last_two", "codes", "chances"])

    # Frequent bytes are asked for by every chunk, so their subtrees are copied as the chunks grow in number.
    copies = partitions // CHUNKS_PER_COPY + 1
    copied = tree.select("last_two", F.lit(None).cast("long").alias("chunk"), "codes", "counts", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    asking = asked.select("last_two", "chunk", "codes", F.lit(None).cast("binary").alias("counts"), F.pmod("chunk", F.lit(copies)).cast("int").alias("copy"))
    return (
        copied.unionByName(asking).repartition(partitions, "last_two", "copy").sortWithinPartitions("last_two", "copy", "chunk")
        .mapInArrow(answer, "chunk long, last_two int, codes binary, chances binary"))


def text_scores(texts: pa.Array, last_two: np.ndarray, codes: pa.Array, chances: pa.Array) -> np.ndarray:
    """Log10 probability of each text, given the answers to its chunk."""
    low, size = _unlist(codes, "<u4")
    known = low.astype(np.int64) | np.repeat(last_two.astype(np.int64), size) << 32
    order = np.argsort(known)
    known, chance = known[order], _unlist(chances, "<f4")[0][order]
    scores = [np.zeros(0)]
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
        for row in range(0, len(part), 1 << 16):
            own, first = coded(part.column(0)[row : row + (1 << 16)])
            own = own.view(np.uint64)
            own <<= np.uint64(16)
            own |= np.repeat(np.arange(len(first), dtype=np.uint16), np.diff(np.append(first, len(own))))
            own.sort()
            found = (own >> np.uint64(16)).astype(np.int64)
            begins = starts(found)
            each = np.repeat(chance[np.searchsorted(known, found[begins])], np.diff(np.append(begins, len(own))))
            scores.append(np.bincount((own & np.uint64(0xFFFF)).astype(np.int64), each, len(first)))
    return np.concatenate(scores)
