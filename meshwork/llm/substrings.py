"""Removal of long passages that an earlier document already holds.

Every run of 13 words is an edge of a De Bruijn graph: it links its first
twelve words to its last twelve. Edges that several documents share are found
in three steps, none of which holds one text's copies together:

1. Documents become short paths: neighbouring edges that have the same
   smallest five-word gram (their minimizer) travel as one row, so the shuffle
   moves one row for about five words. Copies that meet within a few megabytes
   of text are settled on the spot; only the earliest one travels on.
2. Equal edges have equal minimizers and so meet in one partition, where they
   are matched on 48 bits of their hashes and 16 of their minimizers. Different
   passages around one common phrase so stay apart up to some ten million of them. Each edge's smallest doc_id is its source.
   Later copies become spans, which are runs of edges with their coordinates in
   the document.
3. A join brings the spans of a document to its text. Spans that touch or
   overlap compact into whole passages, and each is checked against the words
   at its coordinates before they are cut.

An edge is removed where a smaller doc_id has the same 13 words anywhere,
judged on the texts as given. Words are runs without ASCII white space,
compared as they are. Null texts have no words. A null doc_id comes after all
others, and rows that share a doc_id do not remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.llm.hashing import Words, ngram_hashes, slices, span_hashes, split_words

EDGE = 13
_GRAM = 5
_HASH_BYTES = 6
_SENT = np.uint64((1 << 8 * _HASH_BYTES) - 1)
_LAST = (1 << 63) - 1

#: Text whose edges meet in one partition.
PARTITION_TEXT_BYTES = 16 << 20

_PATHS = "minimizer int, doc long, at int, n int, check long, edges binary"
_SPANS = "doc long, at int, n int, check long"


def minimizers(words: Words, at: np.ndarray) -> np.ndarray:
    """Smallest hash of a five-word gram inside each edge."""
    starts = np.arange(max(0, len(words.hashes) - _GRAM + 1))
    low, width = span_hashes(words.hashes, starts, starts + _GRAM), EDGE - _GRAM + 1
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    return low[at]


def later_copies(edges: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an equal edge occurs with a smaller document."""
    order = np.argsort(edges)
    new = np.ones(len(edges), bool)
    new[1:] = edges[order[1:]] != edges[order[:-1]]
    later = np.zeros(len(edges), bool)
    if len(edges) and not new.all():
        source = np.minimum.reduceat(docs[order], np.flatnonzero(new))
        later[order] = docs[order] > source[np.cumsum(new) - 1]
    return later


def _runs(changes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of runs, given whether each element but the first differs from the one before."""
    begins = np.flatnonzero(np.concatenate(([True], changes))) if n else np.zeros(0, np.int64)
    return begins, np.diff(np.append(begins, n))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges of documents as rows of neighbours that share a minimizer (step 1)."""
    for whole in batches:
        for batch in slices(whole):
            words = split_words(batch.column("text"))
            edges, at = ngram_hashes(words, EDGE)
            if not len(edges):
                continue
            text = words.text_of(at)
            doc = batch.column("doc").to_numpy()[text]
            place = (at - words.first[text]).astype(np.int32)
            seen, key = later_copies(edges, doc), minimizers(words, at)
            key[seen] = 0  # settled here: these only travel as spans
            begins, n = _runs((text[1:] != text[:-1]) | (key[1:] != key[:-1]) | (seen[1:] != seen[:-1]), len(edges))
            settled = seen[begins]
            packed = edges[~seen].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()
            offsets = np.concatenate(([0], np.cumsum(np.where(settled, 0, n)))).astype(np.int32) * _HASH_BYTES
            yield pa.RecordBatch.from_arrays([
                # Settled spans are spread by document. The key only brings equal edges together, so half of it will do.
                pa.array(np.where(settled, doc[begins].astype(np.uint64), key[begins]).astype(np.uint32).view(np.int32)),
                # The length of its edges already says how many an unsettled row has.
                pa.array(doc[begins]), pa.array(place[begins]), pa.array(np.where(settled, n, 0).astype(np.int32)),
                pa.array(np.where(settled, np.add.reduceat(edges & _SENT, begins), 0).view(np.int64)),
                pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]),
            ], ["minimizer", "doc", "at", "n", "check", "edges"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of edges whose source is another document (step 2)."""
    parts = []
    names = ["doc", "at", "n", "check"]
    for batch in batches:
        packed = batch.column("edges")
        offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1]
        settled = np.diff(offsets) == 0
        yield batch.select(names).filter(pa.array(settled))
        data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].reshape(-1, _HASH_BYTES)
        edges = np.zeros((len(data), 8), np.uint8)
        edges[:, :_HASH_BYTES] = data
        # The minimizer stands in for the bytes that did not travel, so only edges around one phrase can be mistaken.
        n = np.diff(offsets)[~settled] // _HASH_BYTES
        key = np.repeat(batch.column("minimizer").to_numpy()[~settled], n)
        edges[:, _HASH_BYTES:] = key.astype("<i4").view(np.uint8).reshape(-1, 4)[:, : 8 - _HASH_BYTES]
        parts.append([edges.view("<u8").ravel(), *(batch.column(c).to_numpy()[~settled] for c in ("doc", "at")), n])
    if not parts:
        return
    edges, doc, at, n = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    if not len(edges):
        return
    row = np.repeat(np.arange(len(n)), n)
    first = np.cumsum(n) - n
    later = later_copies(edges, doc[row])
    begins, length = _runs((row[1:] != row[:-1]) | (later[1:] != later[:-1]), len(row))
    check, keep = np.add.reduceat(edges & _SENT, begins), later[begins]
    begins, length, check = begins[keep], length[keep], check[keep]
    place = at[row[begins]] + (begins - first[row[begins]])
    yield pa.RecordBatch.from_arrays([
        pa.array(doc[row[begins]]), pa.array(place.astype(np.int32)), pa.array(length.astype(np.int32)), pa.array(check.view(np.int64)),
    ], names)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans (step 3)."""
    for whole in batches:
        for batch in slices(whole):
            words = split_words(batch.column("text"))
            n_words = np.diff(words.first)
            covered = np.zeros(len(words.hashes) + 1, np.int64)
            spans = batch.column("spans")
            if spans.null_count < len(spans):
                edges, at = ngram_hashes(words, EDGE)
                sums = np.zeros(len(words.hashes) + 1, np.uint64)
                sums[at + 1] = edges & _SENT
                sums = np.cumsum(sums)
                text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
                place, n, check = (x.to_numpy() for x in spans.flatten().flatten())
                begin = words.first[text] + place
                fits = begin + n + EDGE - 1 <= words.first[text + 1]
                begin, n, check = begin[fits], n[fits], check[fits]
                same = sums[begin + n] - sums[begin] == check.view(np.uint64)
                np.add.at(covered, begin[same], 1)
                np.add.at(covered, begin[same] + n[same] + EDGE - 1, -1)
            gone = np.cumsum(covered)[:-1] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
            texts = batch.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                a, b = words.first[i], words.first[i + 1]
                begins, length = _runs(gone[a + 1 : b] != gone[a : b - 1], b - a)
                stop = np.append(words.starts[a + begins[1:]], words.ends[b - 1])
                texts[i] = b"".join(
                    words.data[words.starts[a + s] : e].tobytes() for s, e in zip(begins, stop) if not gone[a + s]).decode()
            columns = {f.name: batch.column(f.name) for f in batch.schema if f.name not in ("spans", "doc")}
            columns |= {"text": pa.array(texts, pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_pydict(columns)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from text, and n_words before and n_removed of them.

    Kept words keep the white space between them. One row per input row; all
    other columns stay, but for any named n_words, n_removed, doc or spans.
    """
    docs = docs.drop("n_words", "n_removed", "doc", "spans").withColumn("doc", F.coalesce("doc_id", F.lit(_LAST)))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = (
        docs.select("doc", "text").mapInArrow(_paths, _PATHS)
        .repartition(size // PARTITION_TEXT_BYTES + 1, "minimizer")
        .mapInArrow(_spans, _SPANS)
        .groupBy("doc").agg(F.collect_list(F.struct("at", "n", "check")).alias("spans"))
    )
    out = T.StructType([f for f in docs.schema if f.name != "doc"]).add("n_words", "long").add("n_removed", "long")
    return docs.join(spans, "doc", "left").mapInArrow(_cut, out)
