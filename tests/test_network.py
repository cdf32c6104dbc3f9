"""Graph, recommendation and profile jobs on the hand-made network."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from meshwork.operators import graph, merges
from meshwork.plans import network, recommend
from network_fixture import write_network


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_network(spark, str(tmp_path_factory.mktemp("network")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_distance_edges_last_wins_and_unknown_dropped(spark, root):
    got = rows(network.close_organization_edges(spark, root), "org_a", "org_b", "miles", "closeby")
    assert got == [
        ("ACME", "BOLT", 10.0, True), ("ACME", "CORE", 4.0, True),
        ("ACME", "DUNE", 10.5, False), ("BOLT", "DUNE", 1.0, True),
    ]


def test_colleague_edges_need_a_shared_project_and_an_employer(spark, root):
    got = rows(network.colleague_edges(spark, root), "user_a", "user_b")
    assert got == [(1, 2), (1, 3), (2, 3), (2, 4), (2, 7), (3, 6), (4, 5), (4, 7)]


def test_collaborator_evidence_for_seed_1(spark, root):
    got = rows(recommend.collaborator_evidence(spark, root),
               "user_id", "candidate_id", "organization", "interest", "level", "other_level")
    assert got == [
        (1, 2, "ACME", "tv", 8, 2), (1, 2, "ACME", "wine", 5, 9),
        (1, 3, "BOLT", "wine", 5, 4), (1, 3, "CORE", "wine", 5, 4),
        (1, 4, "CORE", "tv", 8, 2), (1, 4, "CORE", "wine", 5, 7),
    ]


def test_ranking_counts_two_employers_twice_and_breaks_ties_by_id(spark, root):
    ranked = recommend.recommend_collaborators(spark, root).orderBy("rank").collect()
    assert [(r["rank"], r["candidate_id"], r["score"]) for r in ranked] == [(1, 3, 8), (2, 4, 7), (3, 2, 7)]


def test_recommendation_details(spark, root):
    got = {r["candidate_id"]: r for r in recommend.recommendation_details(spark, root).collect()}
    assert got[3]["organization"] == "BOLT" and got[3]["common_interests"] == "wine (4)"
    assert got[4]["common_interests"] == "tv (2), wine (7)"
    assert (got[2]["first_name"], got[2]["last_name"]) == ("BOB", "RAY")


def test_indirect_colleagues_of_seed_1(spark, root):
    got = rows(recommend.indirect_colleagues(spark, root), "user_id", "candidate_id")
    assert got == [(1, 4), (1, 6), (1, 7)]


def test_trusted_colleagues_by_id_and_by_name(spark, root):
    assert rows(recommend.trusted_colleagues_by_id(spark, root), "user_id", "interest", "candidate_id") == [
        (1, "wine", 4), (1, "wine", 6)
    ]
    by_name = rows(recommend.trusted_colleagues(spark, root),
                   "user_id", "first_name", "candidate_first_name", "candidate_last_name", "interest")
    assert by_name == [(1, "ANN", "DI", "ORR", "wine")]


def test_first_name_wins_and_conflicts_are_reported(spark, root):
    members = spark.read.parquet(f"{root}/members.parquet")
    later = spark.createDataFrame([(1, "Zed", "Lee", 100)], members.schema)
    merged = merges.insert_if_absent(later, "user_id", "seq", ["first_name", "last_name"],
                                     base=merges.insert_if_absent(members, "user_id", "seq",
                                                                  ["first_name", "last_name"]))
    assert rows(merged.filter("user_id = 1"), "first_name") == [("Ann",)]
    conflicts = rows(graph.person_key_conflicts(members.unionByName(later)), "user_id", "n")
    assert conflicts == [(1, 2)]


def test_graph_build_reports_sizes(spark, root, scratch):
    sizes = dict(rows(network.build_collaboration_graph(spark, root, scratch), "element", "n"))
    assert sizes == {
        "person": 8, "organization": 4, "project": 5, "interest": 2, "distance": 4,
        "work_at": 7, "working_on": 12, "interested_in": 9, "colleague": 8,
    }
    assert rows(spark.read.parquet(f"{scratch}/colleague"), "user_a", "user_b")[0] == (1, 2)


def test_acquaintance_paths(spark, root):
    chains = rows(network.directed_two_hop_chains(spark, root), "a_id", "b_id", "c_id")
    assert (1, 2, 3) in chains and (5, 5, 5) not in chains and (3, 4, 2) in chains
    reach = rows(network.reachable_acquaintances(spark, root), "src_user_id", "target_id", "hops")
    assert reach == [(1, 2, 1), (1, 3, 2), (2, 3, 1), (3, 2, 2), (4, 2, 1), (4, 3, 2)]


def _brute_colleague_sets(working_on, employed):
    """Colleague pairs, two-hop paths and indirect colleagues, by enumeration."""
    people = {u for u, _ in working_on}
    by_person = {u: {p for v, p in working_on if v == u} for u in people}
    adj = {u: set() for u in people}
    for a in people:
        for b in people:
            if a != b and by_person[a] & by_person[b] and (a in employed or b in employed):
                adj[a].add(b)
    indirect = {}
    for s in people:
        ends = {c for v in adj[s] for c in adj[v] if c != s}
        indirect[s] = ends - adj[s]
    return adj, indirect


def test_interest_edges_are_grouped_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINES_PER_TASK", 100)
    lines = spark.range(1000).selectExpr("id % 300 AS user_id", "concat('I', id % 7) AS interest", "int(id % 10) AS level", "id AS seq")
    edges = graph.interested_in_edges(lines, spark.range(300).toDF("user_id"))
    want = {(i % 300, f"i{i % 7}"): i % 10 for i in range(1000)}
    assert {(r.user_id, r.interest): r.level for r in edges.collect()} == want
    sizes = [r["count"] for r in edges.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 5 and max(sizes) < 200


def test_partnerships_deal_out_pairs_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 1)
    working_on = spark.createDataFrame([(1, "p"), (2, "p"), (3, "p"), (1, "q"), (2, "q")], "user_id long, project string")
    # 1 and 2 both work at A and at B, so they meet there twice but are one pair.
    work_at = spark.createDataFrame(
        [(1, "A", 1), (1, "B", 2), (2, "A", 3), (2, "B", 4), (3, "B", 5)], "user_id long, organization string, seq long")
    distance = spark.createDataFrame([("A", "B", 3.0, True)], "org_a string, org_b string, miles double, closeby boolean")
    found = graph.organization_partnerships(working_on, work_at, distance)
    assert [tuple(r) for r in found.collect()] == [("A", "B", 2, 3, 3.0, True)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_a#\d+L, 5\)", plan) and re.search(r"hashpartitioning\(org_a#\d+, org_b#\d+, 5\)", plan)
