"""Manifests, spelling variants and personal data against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from meshwork.llm import merkle, private_data, spelling


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], proofs: list[list[str]]) -> str:
    """Root over ``nodes``; appends the siblings of each to ``proofs``."""
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        groups = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for group in groups:
            for i in group:
                for leaf in below[i]:
                    proofs[leaf] += [nodes[j] for j in group if j != i]
        nodes = [sha("".join(nodes[i] for i in group)) for group in groups]
        below = [sum((below[i] for i in group), []) for group in groups]
    return nodes[0]


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources = sorted({s for s, _, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, out, of = [], [], []
    for number, source in enumerate(sources):
        leaves = sorted((d is not None, d or 0, leaf) for s, d, leaf in rows if s == source)
        proofs = [[] for _ in leaves]
        subroots.append(climb([leaf for *_, leaf in leaves], proofs))
        out += [(source, d if known else None, leaf, subroots[-1], p) for (known, d, leaf), p in zip(leaves, proofs)]
        of += [number] * len(leaves)
    tops = [[] for _ in sources]
    root = climb(subroots, tops)
    return [(*row[:4], root, sha("".join(row[4] + tops[s]))) for row, s in zip(out, of)]


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest(spark, block_levels):
    """Trees of one leaf, one run, and several thousand leaves whose last subtrees are short."""
    sizes = {None: 3, "": 1, "b": 17, "a": 16 * 16 * 16 + 16 * 3 + 5, "é": 16 * 17, **{f"s{i}": 1 for i in range(20)}}
    rows = [(s, i, sha(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    rows += [("b", None, sha("x")), ("b", 3, rows[7][2]), ("b", 3, sha("other"))]
    docs = spark.createDataFrame([(*r, "kept", sha("tampered") if r[1] == 5 else r[2]) for r in rows], "source string, doc_id long, leaf string, root string, found string")
    made = merkle.build_manifest(docs, block_levels=block_levels)
    assert sorted(made.columns) == sorted(["source", "doc_id", "leaf", "found", "subroot", "root", "proof"])
    got = made.select(
        "source", "doc_id", "leaf", "subroot", "root", merkle.proof_hash("proof").alias("p"),
        merkle.folded_root("leaf", "proof").alias("same"), merkle.folded_root("found", "proof").alias("found")).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(plain_manifest(rows))
    assert all(r.same == r.root and (r.found == r.root) == (r.doc_id != 5) for r in got)


def test_manifest_of_odd_tables(spark, odd_documents):
    leaves = odd_documents.select("*", merkle.leaf_hash("doc_id", "text", "spans").alias("leaf"))
    got = merkle.build_manifest(leaves, group="key").collect()
    assert len(got) == odd_documents.count() and len({r.root for r in got}) == 1
    values = spark.createDataFrame([(None, "a", "é", 10)], "a string, b string, c string, d int")
    assert values.select(merkle.leaf_hash("a", "b", "c", "d")).first()[0] == sha("-1:a2:é2:10")
    assert merkle.build_manifest(leaves.limit(0), group="key").collect() == []


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [3, 1024])
def test_spelling_variants(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    r = random.Random(5)
    words = {"".join(r.choice("ab") for _ in range(r.randint(7, 9))) for _ in range(150)} | {"aaaaaaa" * 3, "aaaaaaa" * 3 + "é", "zzzzzzzé", "zzzzzzze"}
    counts = {w: r.choice([2, 3, 20, 25, 300, 300, 4000]) for w in words}
    want = {}
    for w, n in counts.items():
        near = sorted((v for v in words if one_edit(v, w)), key=lambda v: (-counts[v], v))
        form = near[0] if near and counts[near[0]] >= 10 * n else None
        want[w] = (form, len(near), counts[form] if form else None)
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {x.word: (x.form, x.n_near, x.form_n) for x in got} == want and len(got) == len(words)
    for x in got:
        root = x.word
        while want[root][0]:
            root = want[root][0]
        assert x.root == root
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_word_counts(spark):
    docs = spark.createDataFrame([("Éternité ABCDEFGH abcdefgh short",), (None,), ("",), ("abcdefgh-éternité Éternité" + "x" * 100000,), ("x" * 7,)], "text string")
    assert {(r.word, r.n) for r in spelling.word_counts(docs).collect()} == {("abcdefgh", 3)}


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(0, *m.span()) for m in EMAIL.finditer(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and private_data.passes_luhn(digits(m))]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def test_private_data_equals_patterns():
    """Made-up texts of the characters that matter, and a valid test card number."""
    r, finder = random.Random(1), private_data.Finder()
    pieces = ["@", "@", ".", ".", "-", " ", "+", "(", "a", "é", "b.c", "1", "25", "256", "300", "1.2.3.4", "4111 1111 1111 1111", "000", "0001", "x@y.z", " at ", "://", "\n", "_"]
    seen = Counter()
    for _ in range(30000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(0, 25)))
        got = [s for s in finder.spans(text) if s[0] < 4 and (s[0] or "@" in text[s[1] : s[2]])]
        assert got == plain_spans(text), text
        seen.update(k for k, *_ in got)
    assert min(seen[k] for k in range(4)) > 100
    assert finder.spans("9" * 300000 + "@" * 300000) == []


def test_private_data_added_and_redacted(spark):
    """Made-up people; the bank account is the usual published example."""
    texts = {
        "Mail jane.doe (at) example (dot) org today": "Mail <email> today",
        "mail jane at example dot org today": "mail <email> today",
        "look at example.org, not at all": "look at example.org, not at all",
        "IBAN: DE89 3704 0044 0532 0130 00 PLEASE": "IBAN: <iban> PLEASE",
        "IBAN DE88 3704 0044 0532 0130 00": "IBAN DE88 3704 0044 0532 0130 00",
        "Account no. 12345678, accounting 99999999": "Account no. <account>, accounting 99999999",
        "ftp://jane:secret@example.org/x and é 1.2.3.4": "ftp://<login>/x and é <ip>",
        "+1 (555) 123-4567 jane@example.org": "<phone> <email>",
        "": "",
    }
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None]], "text string, private string")
    got = private_data.find_private_data(docs).select("text", private_data.redacted("text", "private").alias("clean")).collect()
    assert {r.text: r.clean for r in got} == texts | {None: None}
