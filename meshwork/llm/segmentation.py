"""Sampled subword segmentations of whole texts, without replacement, and decoding.

A text has many segmentations into the pieces of a SentencePiece vocabulary.
For training with subword regularisation, this operator draws several distinct
ones per text, each with its probability and its chance of being drawn.

The lattice of a text holds every piece that matches somewhere. Its Gumbel
top-k search works like A-star over the tree of token sequences: the best
perturbed sequence of the whole tree is drawn first; what is left splits into
one subtree for each token at which another sequence may branch off. Each
subtree gets the perturbed score of its best sequence as an exact bound, and
the next segmentation comes from the subtree with the highest bound. The
sequences found this way are a sample without replacement.

Pieces of these vocabularies never run on into the next word, so words are
segmented independently: the lattice of a distinct word is built once for a
megabyte of text. Piece probabilities follow Zipf's law in the vocabulary's
merge order, as the vocabulary stores ranks only. Characters outside the
vocabulary become byte pieces.

Draws depend on the row key, text and seed alone, so a repeated task gives the
same result. Null and empty texts have one segmentation, the empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.llm.hashing import hashes_from, mix, running_sums, span_hashes, text_buffers

#: Text whose distinct words share their lattices.
LATTICE_TEXT_BYTES = 1 << 20

_SPACE = 0x2581  # the sign that stands for a space in pieces
_STEP = np.uint64(0x9E3779B97F4A7C15)


def steps_of(n: int) -> np.uint64:
    """``n`` times the step between keys, modulo 2^64."""
    return np.uint64(n * int(_STEP) & (1 << 64) - 1)


def uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) fixed by their 64-bit keys."""
    return ((mix(keys) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


class Pieces:
    """The vocabulary: piece ids by hash, log probabilities, and bytes for decoding."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        texts = [sp.id_to_piece(i) for i in range(n)]
        self.byte_id = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        own = np.array([i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))])
        rank = np.minimum(-np.array([sp.get_score(int(i)) for i in own]), n) + 1
        points = np.frombuffer("".join(texts[i] for i in own).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(texts[i]) for i in own])
        self.longest = int(max(np.diff(ends, prepend=0)))
        keys = span_hashes(mix(points.astype(np.uint64) + np.uint64(1)), ends - np.diff(ends, prepend=0), ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], own[order].astype(np.int32)
        total = np.log((1 / rank).sum())
        self.log_p = np.full(n, -np.inf, np.float32)
        self.log_p[own] = -np.log(rank) - total
        self.log_unknown = np.float32(-np.log(10 * n) - total)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(keys >> np.uint64(42)).astype(np.int64)] = True
        self.surface = [b"" if sp.is_control(i) else bytes([int(t[3:5], 16)]) if sp.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Id of the piece with each hash, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        hit = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, hashes[hit]), len(self.keys) - 1)
        same = self.keys[at] == hashes[hit]
        out[hit[same]] = self.ids[at[same]]
        return out

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join([self.surface[i] for i in ids]).decode(errors="replace")
        return text[1:]  # the space put before every text


class Lattice:
    """Segmentations of many words: from each character on, which pieces may follow and how likely.

    Characters are states, numbered by how many are left of their word, so that
    one pass from the words' ends sums up all ways to finish them. The pieces of
    a state lie together, longest first.
    """

    def __init__(self, pieces: Pieces, points: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """``points`` are code points; the spans are distinct words."""
        length = ends - starts
        begin = np.cumsum(length) - length
        self.end = size = int(length.sum())
        points = points[np.repeat(starts - begin, length) + np.arange(size)]
        left = np.repeat(begin + length, length) - np.arange(size)  # characters to the word's end
        sums = running_sums(mix(points.astype(np.uint64) + np.uint64(1)))
        found, count, at = [], np.ones(size, np.int32), np.arange(size)
        for n in range(1, pieces.longest + 1):
            at = at[left[at] >= n]
            ids = pieces.find(hashes_from(sums, at, at + n))
            if n == 1:  # every character can stand alone, if need be as bytes
                found.append((at, ids))
                continue
            hit = np.flatnonzero(ids >= 0)
            found.append((at[hit], ids[hit]))
            count[at[hit]] += 1

        order = np.argsort(left.astype(np.min_scalar_type(int(left.max(initial=0)))), kind="stable")
        state = np.full(size + 1, size, np.int32)
        state[order] = np.arange(size)
        self.start, self.points = state[begin], points[order]
        self.first = np.concatenate(([0], np.cumsum(count[order])))  # each state's first piece
        free = self.first[state[:-1]]
        self.id, self.next = np.empty(self.first[-1], np.int32), np.empty(self.first[-1], np.int32)
        for n, (at, ids) in reversed(list(enumerate(found, 1))):
            place = free[at]
            free[at] += 1
            self.id[place] = ids
            self.next[place] = np.where(left[at] == n, size, state[at + n])

        #: Log chance of each piece, given its state.
        self.log_chance = np.where(self.id < 0, pieces.log_unknown, pieces.log_p[self.id])
        after = np.zeros(size + 1)  # log mass of all ways to finish the word from here
        bounds = np.concatenate(([0], np.cumsum(np.bincount(left)[1:])))
        for a, b in zip(bounds[:-1], bounds[1:]):
            here = slice(self.first[a], self.first[b])
            firsts, counts = self.first[a:b] - self.first[a], np.diff(self.first[a : b + 1])
            mass = self.log_chance[here] + after[self.next[here]]
            top = np.maximum.reduceat(mass, firsts)
            after[a:b] = top + np.log(np.add.reduceat(np.exp(mass - np.repeat(top, counts)), firsts))
            self.log_chance[here] = mass - np.repeat(after[a:b], counts)
        #: Chance of each piece or one before it in its state.
        total = np.concatenate(([0], np.cumsum(np.exp(self.log_chance), dtype=np.float64)))
        self.upto = (total[1:] - np.repeat(total[self.first[:-1]], np.diff(self.first))).astype(np.float32)
        self.upto[self.first[1:] - 1] = 1

    def draw(self, words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random segmentation of each word into pieces of the lattice, and each word's first."""
        state, active, steps = self.start[words], np.arange(len(words)), []
        count = np.zeros(len(words), np.int64)
        while len(active):
            u = uniform(keys[active] + steps_of(len(steps) + 1))
            piece = self.first[state]
            later = np.flatnonzero(self.upto[piece] < u)
            while len(later):
                piece[later] += 1
                later = later[self.upto[piece[later]] < u[later]]
            steps.append((active, piece))
            count[active] += 1
            state = self.next[piece]
            unfinished = state < self.end
            active, state = active[unfinished], state[unfinished]
        first = np.concatenate(([0], np.cumsum(count)))
        path = np.empty(first[-1], np.int32)
        for i, (which, piece) in enumerate(steps):
            path[first[which] + i] = piece
        return path, first

    def draw_other(self, piece: int, ruled_out: tuple[int, ...], key: np.ndarray) -> list[int]:
        """A random way to finish a word from the state of ``piece``, not going on with a piece ruled out."""
        state, path = int(np.searchsorted(self.first, piece, side="right")) - 1, []
        while state < self.end:
            first = self.first[state]
            chance = np.exp(self.log_chance[first : self.first[state + 1]].astype(np.float64))
            if not path:
                chance[np.array(ruled_out) - first] = 0
            total = np.cumsum(chance)
            u = uniform(key + steps_of(len(path) + 1))[0]
            path.append(int(first + np.searchsorted(total, u * total[-1], side="right")))
            state = int(self.next[path[-1]])
        return path


def bounded_gumbel(location: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Gumbel numbers with the given locations, given that none exceeds ``bound``."""
    with np.errstate(over="ignore"):
        return location - np.log(np.exp(location - bound) - np.log(u))


class Drawn:
    """One drawn segmentation, with a bound for each subtree that branches off it."""

    def __init__(self, lattice: Lattice, path: np.ndarray, score: float, key: np.uint64, branch: int = 0, ruled_out: tuple[int, ...] = (), parent: Drawn | None = None):
        self.path, self.score, self.branch = path, score, branch
        self.ruled_out = (*ruled_out, int(path[branch]))
        log_chance = lattice.log_chance[path[branch:]].astype(np.float64)
        #: Log probability of the pieces before each place; up to the branch they are the parent's.
        self.before = np.concatenate((parent.before[: branch + 1] if parent else [0.0], log_chance))
        np.cumsum(self.before[branch:], out=self.before[branch:])
        self.log_p = self.before[-1]
        rest = -np.expm1(log_chance)
        if ruled_out:
            rest[0] = 1 - np.exp(lattice.log_chance[list(self.ruled_out)].astype(np.float64)).sum()
        rest[rest < 1e-6] = 0  # no other piece fits here
        with np.errstate(divide="ignore"):
            location = self.before[branch:-1] + np.log(rest)
        #: Best perturbed score of what branches off at each place from ``branch`` on.
        self.bounds = bounded_gumbel(location, score, uniform(key + np.arange(branch, len(path), dtype=np.uint64) * _STEP))
        self.bounds[rest == 0] = -np.inf

    def best(self) -> float:
        return float(self.bounds.max(initial=-np.inf))

    def best_branch(self) -> int:
        return self.branch + int(self.bounds.argmax())


def sample_texts(pieces: Pieces, texts: pa.Array, seeds: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """(text, rank, token ids, log probability, log chance of inclusion) of each text's samples."""
    data, offsets = text_buffers(texts)
    strings = data.tobytes().decode()
    points = np.frombuffer(strings.encode("utf-32-le"), np.uint32)
    # Character offsets of the texts, and a space before each that is not empty.
    is_start = (data & 0xC0) != 0x80
    chars = np.concatenate(([0], np.cumsum(is_start)))[offsets]
    filled = np.flatnonzero(np.diff(chars))
    points = np.insert(np.where(points == 32, _SPACE, points), chars[filled], _SPACE)
    first = chars + np.searchsorted(filled, np.arange(len(chars)))
    for empty in np.flatnonzero(np.diff(chars) == 0):
        yield int(empty), 1, np.zeros(0, np.int32), 0.0, 0.0
    if not len(points):
        return
    word = points == _SPACE
    word[1:] &= points[:-1] != _SPACE
    word[first[:-1][filled]] = True
    starts = np.flatnonzero(word)
    ends = np.append(starts[1:], len(points))
    _, example, distinct = np.unique(span_hashes(mix(points.astype(np.uint64)), starts, ends), return_index=True, return_inverse=True)
    lattice = Lattice(pieces, points, starts[example], ends[example])
    words_of = np.searchsorted(starts, first)
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(words_of))
    order = np.arange(len(starts), dtype=np.uint64) - words_of[text_of].astype(np.uint64)

    found: dict[int, list[Drawn]] = {int(i): [] for i in filled}
    for rank in range(k):
        fresh = words_of[:-1].copy()  # each text's first word to draw
        sources: dict[int, Drawn] = {}
        if rank:
            fresh = words_of[1:].copy()
            for i, paths in found.items():
                source = max(paths, key=Drawn.best)
                if source.best() > -np.inf:  # else no other segmentation is left
                    sources[i] = source
                    fresh[i] = words_of[i] + source_word(lattice, source, source.best_branch()) + 1
        drawn = np.cumsum(np.concatenate(([0], words_of[1:] - fresh)))
        words = np.repeat(fresh - drawn[:-1], np.diff(drawn)) + np.arange(drawn[-1])
        path, begin = lattice.draw(distinct[words], mix(seeds[text_of[words]] + steps_of(rank + 1)) + (order[words] << np.uint64(24)))
        keys = mix(seeds + np.uint64(1000 + rank))
        for i, paths in found.items():
            rest, key = path[begin[drawn[i]] : begin[drawn[i + 1]]], keys[i]
            if not rank:
                score = float(-np.log(-np.log(uniform(keys[i : i + 1])))[0])
                paths.append(Drawn(lattice, rest, score, key))
                continue
            source = sources.get(i)
            if source is None:
                continue
            score, at = source.best(), source.best_branch()
            source.bounds[at - source.branch] = -np.inf
            ruled_out = source.ruled_out if at == source.branch else (int(source.path[at]),)
            word = np.array(lattice.draw_other(int(source.path[at]), ruled_out, keys[i : i + 1]), np.int32)
            paths.append(Drawn(lattice, np.concatenate((source.path[:at], word, rest)), score, key, at, ruled_out, source))
    for i, paths in found.items():
        limit = max(p.best() for p in paths)
        for rank, path in enumerate(paths, 1):
            # Chance that a sequence's own perturbed score passes the first one left out.
            gap = path.log_p - limit
            inclusion = gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 700.0)))))
            yield i, rank, token_ids(pieces, lattice, path.path), path.log_p, inclusion


def source_word(lattice: Lattice, drawn: Drawn, at: int) -> int:
    """Number of the word, within its text, that holds piece ``at``."""
    return int(np.count_nonzero(lattice.next[drawn.path[:at]] == lattice.end))


def token_ids(pieces: Pieces, lattice: Lattice, path: np.ndarray) -> np.ndarray:
    ids = lattice.id[path]
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        points = lattice.points[np.searchsorted(lattice.first, path[unknown], side="right") - 1]
        spelled = np.frombuffer(points.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
        size = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        width = np.ones(len(ids), np.int64)
        width[unknown] = size
        ids = np.repeat(ids, width)
        ids[ids < 0] = pieces.byte_id[spelled]
    return ids


_loaded: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    return _loaded.get(model) or _loaded.setdefault(model, Pieces(model))


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, drawn without replacement.

    Returns doc_id, sample (1 to k in the order drawn), ids, log_prob and
    log_inclusion, the log probability of being among the drawn. Weighting a
    sample by exp(log_prob - log_inclusion) makes sums over the samples
    unbiased. Rows that repeat a doc_id and text draw the same samples.
    """
    model = Path(model_path).read_bytes()

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for whole in batches:
            sizes = text_buffers(whole.column("text"))[1]
            begin = 0
            while begin < whole.num_rows:
                end = max(int(np.searchsorted(sizes, sizes[begin] + LATTICE_TEXT_BYTES, side="right")) - 1, begin + 1)
                batch = whole.slice(begin, end - begin)
                begin = end
                rows = list(sample_texts(pieces, batch.column("text"), batch.column("key").to_numpy().view(np.uint64), k))
                for a in range(0, len(rows), 2000):
                    text, rank, ids, log_p, inclusion = zip(*rows[a : a + 2000])
                    first = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(text)), pa.array(rank, pa.int32()),
                        pa.ListArray.from_arrays(first, pa.array(np.concatenate(ids).astype(np.int32))),
                        pa.array(log_p, pa.float64()), pa.array(inclusion, pa.float64()),
                    ], ["doc_id", "sample", "ids", "log_prob", "log_inclusion"])

    keyed = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    out = T.StructType([keyed.schema["doc_id"]]).add("sample", T.IntegerType()).add("ids", T.ArrayType(T.IntegerType())).add("log_prob", T.DoubleType()).add("log_inclusion", T.DoubleType())
    return keyed.mapInArrow(draw, out)


def decode(ids: Column, model_path: str) -> Column:
    """The text that token ``ids`` spell."""
    model = Path(model_path).read_bytes()

    @F.pandas_udf("string")
    def spell(rows: pd.Series) -> pd.Series:
        pieces = _pieces(model)
        return pd.Series([None if ids is None else pieces.decode(ids) for ids in rows], dtype=object)

    return spell(ids)
