"""Operators on documents against plain Python versions of what they compute."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meshwork.llm import context_tree, decontaminate, language_model, near_duplicates, quality, substrings, token_counts, token_files

LAST = (1 << 63) - 1


def spaced(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_contamination(spark, odd_texts, odd_documents):
    items = [(1, odd_texts[12][1][40:160]), (2, "One, two"), (2, "one"), (3, None), (4, ""), (5, odd_texts[15][1])]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    words = lambda t: word.findall((t or "").translate(lower))
    spans: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for s in range(len(w) - n + 1 if w else 0):
            spans.setdefault(tuple(w[s : s + n]), set()).add(str(item))
    want = Counter()
    for doc, text in {(d, t or "") for d, t in odd_texts}:
        w, hit, found = words(text), set(), set()
        for n in {len(s) for s in spans}:
            for s in range(len(w) - n + 1):
                if ids := spans.get(tuple(w[s : s + n])):
                    hit |= set(range(s, s + n))
                    found |= ids
        want[doc, len(w), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(odd_documents, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == want
    clean = decontaminate.drop_contaminated(odd_documents, benchmark)
    assert clean.columns == odd_documents.columns
    hit_ids = {(k[0], k[1]) for k in want if k[2]}
    assert all((r.doc_id, len(words(r.text))) not in hit_ids for r in clean.collect())
    assert decontaminate.contamination(odd_documents, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_repeated_passages(odd_texts, odd_documents):
    order = lambda d: LAST if d is None else d
    source: dict[tuple[bytes, ...], int] = {}
    for doc, text in odd_texts:
        w = spaced(text)
        for s in range(len(w) - 12):
            edge = tuple(w[s : s + 13])
            source[edge] = min(source.get(edge, LAST), order(doc))
    want = Counter()
    for doc, text in odd_texts:
        w, gone = spaced(text), set()
        for s in range(len(w) - 12):
            if source[tuple(w[s : s + 13])] < order(doc):
                gone |= set(range(s, s + 13))
        want[doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = substrings.remove_repeats(odd_documents).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, b" ".join(spaced(r.text))) for r in got) == want
    assert substrings.remove_repeats(odd_documents.limit(0)).count() == 0


def test_passages_around_one_phrase_stay_apart(spark):
    """Made-up passages that begin alike and whose hashes agree in their lower 40 bits."""
    texts = [
        "nph ees hnk edi frd fic bcl ucc brh nmh ugl pcf cus",
        "nph ees hnk edi frd eoh nsh mcg fuh cii cak bes idn",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in substrings.remove_repeats(docs).collect()] == [0, 0]


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(spark, monkeypatch, odd_texts, odd_documents, shingle, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    sets: dict[int, frozenset] = {}
    distinct = {d: t for d, t in odd_texts if d is not None}  # one text per id
    for doc, text in distinct.items():
        w = (text or "").encode().lower().split()
        sets[doc] = frozenset(tuple(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1) if w else 0))
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    docs = spark.createDataFrame(list(distinct.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs, shingle, percent).collect()}
    assert got == {d: (len(sets[d]), root[d]) for d in sets}
    assert near_duplicates.keep_one_of_each(docs, shingle, percent).count() == len(set(root.values()))
    assert near_duplicates.similar_documents(odd_documents).count() >= len(odd_texts)
    assert near_duplicates.similar_documents(docs.limit(0)).count() == 0


def test_copies_of_a_text_share_its_links(spark):
    words = [f"w{i}" for i in range(40)]
    near, alone = " ".join([*words, "more"]), " ".join(f"v{i}" for i in range(30))
    texts = [" ".join(words), near, near, alone, alone, "", "", " \n", " \n", None, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.n_links) for r in near_duplicates.similar_documents(docs, 3, 90).collect()}
    assert got == {0: (0, 1), 1: (0, 1), 2: (0, 1), 3: (3, 0), 4: (3, 0)} | {d: (d, 0) for d in range(5, 11)}
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs, 3, 90).collect()) == [0, 3, 5, 6, 7, 8, 9, 10]


def test_equal_sets_count_as_one_link(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(w) for w in (words, [*words, "more"])]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[1].upper(), texts[1].title()])), "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.component_id, r.n_links) for r in near_duplicates.similar_documents(docs, 3, 90).collect()} == {(d, 0, 1) for d in range(4)}


def test_rows_that_share_an_id_are_one_document(spark):
    long, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(30))
    rows = [(1, long), (2, long), (2, long), (2, other), (3, other), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs, 3, 90).collect())
    assert got == {(1, 38, 1): 1, (2, 38, 1): 3, (3, 28, 3): 1, (None, 28, None): 2}


def test_quality(odd_texts, odd_documents):
    want = Counter()
    for doc, text in odd_texts:
        w = spaced(text)
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        want[doc, len(w), sum(len(x.decode()) for x in w), len(lines) - len(set(lines)), len(repeated), failed] += 1
    got = quality.judge(odd_documents).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)
    assert quality.keep_good(odd_documents).columns == odd_documents.columns
    assert quality.judge(odd_documents.limit(0)).count() == 0


def test_quality_of_prose_does_not_depend_on_its_length(spark):
    """Made-up prose with word frequencies as in English, and one sentence's words over and over."""
    draw = np.random.default_rng(5)
    share = 1 / (np.arange(30_000) + 2.7)
    prose = [f"w{i}" for i in draw.choice(30_000, 300_000, p=share / share.sum())]
    dull = [f"w{i}" for i in draw.integers(0, 40, 3_000)]
    docs = spark.createDataFrame([(n, " ".join(prose[:n])) for n in (500, 5_000, 300_000)] + [(1, " ".join(dull))], "doc_id long, text string")
    got = {r.doc_id: r.vote_variety for r in quality.votes(quality.measures(docs)).collect()}
    assert got == {500: 1, 5_000: 1, 300_000: 1, 1: -1}


def test_quality_estimates_separate_junk():
    """Rules that agree reject even rare junk; one bad vote against good ones costs nothing."""
    def votes(**bad: int) -> tuple[int, ...]:
        return tuple(bad.get(rule, 1) for rule in quality.NAMES)

    good = [votes(), votes(lines=0), votes(marks=-1), votes(variety=-1), votes(capital_pairs=0, symbols=-1)]
    junk = [votes(symbols=-1, marks=-1, rare_marks=-1), votes(echoes=-1, doublings=-1), votes(capital_pairs=-1, capitals=-1)]
    for size in (1, 1000):
        counts = [9000, 300, 30, 30, 10, 400, 9, 30]
        estimates = quality.fit([(p, n * size) for p, n in zip(good + junk, counts)])
        assert [estimates.p_good(p) >= 0.5 for p in good + junk] == [True] * 5 + [False] * 3


def test_quality_verdicts(spark):
    """Made-up prose with one oddity is kept; junk that several rules see is not."""
    draw = np.random.default_rng(6)
    words = ["".join(chr(97 + c) for c in draw.integers(0, 26, 6)) for _ in range(3_000)]
    prose = [list(draw.choice(words, 120)) for _ in range(300)]
    odd = {
        1: " ".join(prose[0]) + "".join(f" {n}%" for n in range(40)),
        2: " ".join(w + "***" for w in prose[1]),
        3: " ".join(f"{w} {w}" for w in prose[2]),
        4: " ".join(prose[3]).upper(),
        5: "",
    }
    rows = [*odd.items(), *((10 + i, " ".join(p)) for i, p in enumerate(prose)), *((1000 + i, odd[2]) for i in range(20))]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(1, 6)] == [True, False, False, False, False]
    assert all(got[10 + i] for i in range(300))


def test_token_counts_match_the_library(odd_texts, odd_documents, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    got = token_counts.token_counts(odd_documents, model).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == Counter(
        (d, len((t or "").encode()), len(library.encode(t or ""))) for d, t in odd_texts)
    counts = token_counts.Counts(open(model, "rb").read())
    for text in ["  a  b ", "▁ a", "a\n\nb", "<s> </s><unk>", "\x00́é", "12,345.6"]:
        assert counts.text(text) == len(library.encode(text))


def test_token_files_forget_words_before_they_fill_a_worker(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json") as file:
        words = token_files.WordIds(file.read())
    ids = words.text("two words")
    # Made-up words; so many take about 200 MB.
    words.update((b"%d" % i, b"") for i in range(700_000))
    assert words.text("two words") == ids and len(words) == 2


@pytest.mark.parametrize("width", [2, 4])
def test_token_ids_are_packed_in_the_width_of_the_vocabulary(tokenizer_dir, width):
    with open(f"{tokenizer_dir}/word_bpe_49k.json") as file:
        words = token_files.WordIds(file.read())
    words.width = width
    want = words.tokenizer.encode("some words, écrits", add_special_tokens=False).ids
    assert np.frombuffer(words.text("some words, écrits"), f"<u{width}").tolist() == want and words.pack([]) == b""


def test_token_files_round_trip(monkeypatch, odd_texts, odd_documents, tokenizer_dir, scratch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "FILE_TEXT_BYTES", 1 << 14)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    extra = [(500, "it's <|endoftext|> don't,,, É1é İ_"), (501, "<|ENDOFTEXT|>á σΣ")]
    docs = odd_documents.select("doc_id", "text").union(odd_documents.sparkSession.createDataFrame(extra, "doc_id long, text string"))
    index = token_files.write_token_files(docs, path, f"{scratch}/out").collect()
    want = Counter()
    for doc, text in [*odd_texts, *extra]:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in index) == want
    index.sort(key=lambda r: r.start)
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1]]
    known = [r.doc_id for r in index if r.doc_id is not None]
    assert known == sorted(known) and len({r.file for r in index}) > 1
    row = index[len(index) // 2]
    data = open(row.file.removeprefix("file:"), "rb").read()
    doc, ids, end = token_files.record_at(data, row.offset)
    assert (doc, len(ids), end - row.offset) == (row.doc_id, row.n_tokens, row.length)
    damaged = bytearray(data)
    damaged[row.offset + 20] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.record_at(bytes(damaged), row.offset)


def test_language_model(monkeypatch, spark, odd_texts, odd_documents):
    monkeypatch.setattr(language_model, "CHUNK_TEXT_BYTES", 1 << 14)
    held = lambda d: d is not None and d % 7 == 2
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    count = Counter(w for d, t in odd_texts if not held(d) for w in tokens(t))
    total = sum(count.values())
    want = sorted((d or -1, len(tokens(t)), sum(count[w] > 0 for w in tokens(t)),
                   round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens(t)), 3)) for d, t in odd_texts)
    got = language_model.score_texts(odd_documents, F.col("doc_id") % 7 == 2).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known) for r in got) == [x[:3] for x in want]
    assert sum(r.base_score for r in got) == pytest.approx(sum(x[3] for x in want), abs=0.5)
    assert {r.train_tokens for r in got} == {total}
    bits = -sum(r.score for r in got if r.held_out) * math.log2(10)
    size = sum(len((t or "").encode()) + 1 for d, t in odd_texts if held(d))
    assert bits / size < 4  # held-out texts of a six-letter alphabet
    assert language_model.score_texts(odd_documents.limit(0), F.lit(False)).count() == 0


def plain_tree_scores(trained: list[bytes], texts: list[bytes], depth: int) -> list[float]:
    """Context-tree weighting node by node; a node is the choices made so far and the bytes before, nearest first."""
    def choices(text: bytes):
        line = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(line)):
            bits = f"{line[i]:08b}"
            for k in range(8):
                yield bits[:k], line[i - depth : i][::-1], int(bits[k])

    count: dict[tuple[str, bytes], list[int]] = {}
    for text in trained:
        for made, before, bit in choices(text):
            for d in range(depth + 1):
                count.setdefault((made, before[:d]), [0, 0])[bit] += 1
    longer: dict[tuple[str, bytes], list[tuple[str, bytes]]] = {}
    for made, context in count:
        if context:
            longer.setdefault((made, context[:-1]), []).append((made, context))

    def own(node) -> float:
        a, b = count[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def weighted(node) -> float:
        if len(node[1]) == depth:
            return own(node)
        return math.log((math.exp(own(node)) + math.exp(sum(map(weighted, longer[node])))) / 2)

    def chance(made: str, before: bytes, d: int = 0) -> float:
        node = made, before[:d]
        a, b = count.get(node, (0, 0))
        here = (b + 0.5) / (a + b + 1)
        if d == depth or (made, before[: d + 1]) not in count:
            return here
        stop = math.exp(own(node) - weighted(node)) / 2
        return stop * here + (1 - stop) * chance(made, before, d + 1)

    return [sum(math.log10(p if bit else 1 - p) for made, before, bit in choices(t) for p in [chance(made, before)]) for t in texts]


@pytest.mark.parametrize("chunk_bytes, chunks_per_copy", [(1 << 24, 1000), (8, 2)])
def test_scores_equal_plain_context_tree_weighting(monkeypatch, spark, chunk_bytes, chunks_per_copy):
    monkeypatch.setattr(language_model, "CHUNK_TEXT_BYTES", chunk_bytes)
    monkeypatch.setattr(context_tree, "CHUNKS_PER_COPY", chunks_per_copy)
    texts = ["abracadabra", "abra", "", None, "cadabra é", "漢字 abra", "barb", "zebra abracadabra", "b", "abracadabra"]
    rows = [(i, t, i % 3 == 2) for i, t in enumerate(texts)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()
    plain = [(t or "").encode() for t in texts]
    want = plain_tree_scores([t for t, row in zip(plain, rows) if not row[2]], plain, context_tree.DEPTH)
    assert [r.score for r in sorted(got)] == pytest.approx(want, abs=1e-4)


@pytest.mark.parametrize("count", [context_tree._chunk_contexts, language_model._word_counts])
def test_counting_a_chunk_takes_little_memory(count):
    draw = np.random.default_rng(1)
    texts = [" ".join(map(str, draw.integers(0, 20_000, 1000) ** 2)) for _ in range(2500)]  # made-up words
    batch = pa.RecordBatch.from_pydict({"text": texts, "held_out": pa.array([False] * 2500), "chunk": pa.array([0] * 2500)})
    found = sum(rows.num_rows for rows in count(iter([batch])))  # also fills the tables that a worker keeps
    tracemalloc.start()
    again = sum(rows.num_rows for rows in count(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == again > 0 and peak < 105e6


def test_log_gamma_of_counts():
    n = np.array([0, 1, 7, 4094, 4095, 4096, 5000, 10**6, 10**12])
    for more in (0.5, 1.0):
        assert context_tree.log_gamma(n, more) == pytest.approx([math.lgamma(x + more) for x in n], rel=1e-12, abs=1e-9)


def test_context_tree_gives_probabilities():
    codes = context_tree.coded(pa.array(["abracadabra", "", None, "abra"]))[0]
    group = codes >> 32
    codes, n = np.unique(codes[group == group[3]], return_counts=True)
    top = context_tree.top_levels(np.full((256, 256), 2.0), np.zeros((256, 256)))
    for context in (int(codes[0]) >> 8, int(codes[0]) >> 32 << 24 | 0x123456):
        every = np.arange(256) | context << 8
        for tree in (None, context_tree.subtree(codes, n)):
            assert (10 ** context_tree.log10_chances(every, tree, top)).sum() == pytest.approx(1)


def test_unrelated_sets_share_no_part():
    """Random sets of many sizes at both thresholds; a set and its near copy always share one."""
    r = np.random.default_rng(3)
    for percent in (80, 90):
        for size in (100, 500, 1000, 3000):
            sets = [np.sort(r.integers(0, 2**63, size, np.int64).view(np.uint64)) for _ in range(300)]
            near = [np.sort(np.concatenate((s[: size - size * (100 - percent) // (100 + percent)], r.integers(0, 2**63, size * (100 - percent) // (100 + percent), np.int64).view(np.uint64)))) for s in sets]
            keys, owner = near_duplicates.part_keys(np.concatenate(sets + near), np.cumsum([0] + [size] * 600), percent)
            of: dict[int, set[int]] = {}
            for k, o in zip(keys.tolist(), owner.tolist()):
                of.setdefault(k, set()).add(o)
            shared = {tuple(sorted(x)) for x in of.values() if len(x) > 1}
            assert {(i, i + 300) for i in range(300)} <= shared
            assert sum(b - a != 300 or len(x) > 2 for x in shared for a, b in [x[:2]]) <= 3


def test_private_data_query(spark, scratch):
    """Made-up addresses; the query counts the plain kinds and lists all spans."""
    from hashlib import sha256

    from meshwork.llm import queries

    text = "é a@b.c 1.2.3.4, x (at) y.org +1 555 123 4567"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in queries.private_data_spans(spark, scratch).collect()}
    plain = "email:2:7,ip:8:15,phone:30:45"
    assert tuple(got[1]) == (1, 1, 1, 0, 1, sha256(plain.encode()).hexdigest(), "email:2:7,email:17:29,ip:8:15,phone:30:45")
    assert tuple(got[2]) == (2, 0, 0, 0, 0, sha256(b"").hexdigest(), "")
