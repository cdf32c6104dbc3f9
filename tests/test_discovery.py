"""Influence, hidden links, document similarity and team candidates on small made-up inputs."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from meshwork.operators import document_similarity, graph, hidden_links, influence
from meshwork.operators.text import tfidf_weights
from meshwork.plans import network
from meshwork.sources.feeds import CSV_FILES, read_feed_csv, write_feed_csv


@pytest.mark.parametrize("links", [
    [],
    [(1, 2), (1, 2), (2, 2), (3, 2)],
    [(i, i % 40 + 1) for i in range(1, 41)] + [(7, 1)],
    [(a, b) for a, b in zip(random.Random(1).choices(range(1, 41), k=200), random.Random(2).choices(range(1, 31), k=200))],
])
def test_influence_solves_the_system(spark, links):
    n = 40
    real = {(a, b) for a, b in links if a != b}
    leaving = defaultdict(int)
    for a, _ in real:
        leaving[a] += 1
    share = np.zeros((n, n))
    for a, b in real:
        share[b - 1, a - 1] = 1 / leaving[a]
    for a in range(1, n + 1):
        if a not in leaving:
            share[:, a - 1] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)] * 2, "node long")
    got = {r.node: r for r in influence.influence(nodes, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert len(got) == n and math.isclose(sum(r.influence for r in got.values()), 1, rel_tol=1e-9)
    for node, r in got.items():
        assert math.isclose(r.influence, want[node - 1], rel_tol=1e-6)
        assert r.n_in == sum(b == node for _, b in real)


def test_influence_needs_few_rounds(spark, monkeypatch):
    written = []
    stage_table = influence.stage_table
    monkeypatch.setattr(influence, "stage_table", lambda df, *name: written.append(name) or stage_table(df, *name))
    # Everyone knows three others; two more know only each other, so that their influence dies away slowest.
    links = [(i, (i * k + k) % 101) for i in range(101) for k in (2, 3, 5)] + [(200, 201), (201, 200)]
    nodes = spark.createDataFrame([(i,) for i in [*range(101), 200, 201]], "node long")
    got = {r.node: r.influence for r in influence.influence(nodes, spark.createDataFrame(links, "src long, dst long")).collect()}
    assert math.isclose(sum(got.values()), 1, rel_tol=1e-9) and math.isclose(got[200], 1 / 103, rel_tol=1e-6)
    assert len(written) <= 7


def test_influence_of_nobody(spark):
    assert influence.influence(spark.createDataFrame([], "node long"), spark.createDataFrame([], "src long, dst long")).collect() == []


def _documents(seed: int, n: int) -> dict[str, dict[str, int]]:
    r = random.Random(seed)
    names = [f"gene_{i}" for i in range(12)] + [f"disease_{i}" for i in range(12)]
    return {f"d{i}": {names[min(23, int(r.expovariate(0.25)))]: r.choice([1, 1, 1, 2]) for _ in range(r.choice([1, 1, 2, 3, 4]))} for i in range(n)}


@pytest.mark.parametrize("rare", [0, 100])
def test_document_similarity(spark, rare):
    """Many documents hold the same single common term, so ties and copies are frequent."""
    docs = _documents(3, 150) | {f"copy{i}": {"gene_0": 1} for i in range(30)} | {"alone": {"gene_only": 3}}
    counts = spark.createDataFrame([(d, t, n) for d, terms in docs.items() for t, n in terms.items()], "doc_id string, term string, n long").persist()
    weights = tfidf_weights(counts)
    vectors = defaultdict(dict)
    for r in weights.collect():
        vectors[r.doc_id][r.term] = r.tfidf
    norm = {d: math.sqrt(sum(w * w for w in v.values())) for d, v in vectors.items()}
    want = {}
    for a in docs:
        near = [(sum(w * vectors[b][t] for t, w in vectors[a].items() if t in vectors[b]) / norm[a] / norm[b], b) for b in docs if b != a and vectors[a].keys() & vectors[b].keys()]
        want |= {(a, i): x for i, x in enumerate(sorted(near, key=lambda x: (-round(x[0], 9), x[1]))[:10], 1)}
    got = {(r.doc_id, r.rank): (r.similarity, r.similar_doc_id) for r in document_similarity.similar_documents(counts, weights, rare=rare).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert all(math.isclose(v[0], want[k][0], rel_tol=1e-9) for k, v in got.items())


@pytest.mark.parametrize("block", [2, 1000])
def test_hidden_links(spark, block):
    docs = {d: set(t) for d, t in _documents(5, 25).items()}
    near = {(a, b) for t in docs.values() for a, b in itertools.permutations(t, 2)}
    terms = {t for d in docs.values() for t in d}
    want = set()
    for g in (t for t in terms if t.startswith("gene_")):
        tied = [(-n, t) for t in terms if t.startswith("disease_") and (g, t) not in near and (n := sum((g, x) in near and (x, t) in near for x in terms))]
        want |= {(g, i, t, -n) for i, (n, t) in enumerate(sorted(tied)[:3], 1)}
    table = spark.createDataFrame([(d, t) for d, ts in docs.items() for t in ts], "doc_id string, term string")
    assert {tuple(r) for r in hidden_links.hidden_links(table, "gene_", "disease_", 3, block).collect()} == want


def test_document_terms(spark):
    lines = spark.createDataFrame([("1 Gene_x_gene, gene_x_gene (gene_y) disease_é).",), ("1 gene_x_gene...",), ("2",)], "line string")
    got = hidden_links.document_terms(lines, ("gene_", "disease_")).collect()
    assert sorted(map(tuple, got)) == [("1", "disease_é"), ("1", "gene_x_gene")]


def test_large_project_is_paired_in_blocks(spark):
    on = spark.createDataFrame([(u, "all") for u in range(300)] + [(1, "b"), (2, "b")], "user_id long, project string")
    at = spark.createDataFrame([(u, "o", 1) for u in range(0, 300, 2)], "user_id long, organization string, seq long")
    pairs = graph.colleague_edges(on, at, block=7).collect()
    assert {tuple(p) for p in pairs} == {(a, b) for a in range(300) for b in range(a + 1, 300) if a % 2 == 0 or b % 2 == 0} and len(pairs) == len(set(pairs))


def test_csv_text_with_line_breaks(spark, scratch):
    """Text with separators survives, also over several files; the graph loads from files alone."""
    odd = ["a\nb", "a\r\nb", "\r", "\n", 'say "x", y', " padded ", "plain"]
    orgs = spark.createDataFrame([(i, t, None, i) for i, t in enumerate(odd)] + [(1, None, "t", 50)], "user_id long, organization string, organization_type string, seq long")
    write_feed_csv(orgs, "employment", f"{scratch}/{CSV_FILES['employment'][0]}", lines_per_file=3)
    back = read_feed_csv(spark, f"{scratch}/{CSV_FILES['employment'][0]}", "employment", lenient=True, multi_line=True).orderBy("seq").collect()
    assert [r.organization for r in back] == [*odd, ""]
    tables = {
        "members": spark.createDataFrame([(i, "x\ny", None, i) for i in range(8)], "user_id long, first_name string, last_name string, seq long"),
        "user_projects": spark.createDataFrame([(0, "P\n1", 1), (1, "p\n1", 2), (7, "", 3), (6, "", 4)], "user_id long, project string, seq long"),
        "user_interests": spark.createDataFrame([(0, "Chess", None, 1), (0, "", 3, 2)], "user_id long, interest string, level int, seq long"),
        "org_distance": spark.createDataFrame([("a\nb", "plain", "n/a", 1), ("PLAIN", "A\nB", " 9.5 ", 2)], "org1 string, org2 string, miles string, seq long"),
    }
    for name, table in tables.items():
        write_feed_csv(table, name, f"{scratch}/{CSV_FILES[name][0]}")
    got = {r.user_id: r for r in network.load_csv_graph(spark, scratch, f"{scratch}/graph").collect()}
    assert len(got) == 8
    assert tuple(got[0]) == (0, ["A\nB"], ["PLAIN"], ["p\n1"], {"chess": None}, 1)
    assert tuple(got[7]) == (7, [], [], [], {}, 0)
    assert got[1].organizations == ["A\r\nB"]


def test_only_the_best_partners_leave_a_task():
    """Five classes hold one term; each hands on its two most similar ones, not all pairs. Ties go to the smaller number."""
    weights = [0.6, 0.8, 0.8, 1.0, 0.8]
    other = [math.sqrt(1 - w * w) for w in weights]
    vectors = {"cls": list(range(5)), "term": [7] * 5}
    lists = [[[7, 100 + i] for i in range(5)], [[w, o] for w, o in zip(weights, other)]]
    seeking = pa.table(vectors | {"low": [0.0] * 5, "high": [1.0] * 5, "own_terms": pa.array(lists[0], pa.list_(pa.int32())), "own_units": lists[1]})
    found = pa.table(vectors | {"u": weights, "terms": pa.array(lists[0], pa.list_(pa.int32())), "units": lists[1]})
    got = document_similarity.best_partners(2)(seeking, found).to_pylist()
    assert {(r["cls"], r["other"]) for r in got} == {(0, 3), (0, 1), (1, 3), (1, 2), (2, 3), (2, 1), (3, 1), (3, 2), (4, 3), (4, 1)} and len(got) == 10
    assert all(math.isclose(r["similarity"], weights[r["cls"]] * weights[r["other"]]) for r in got)
