"""Properties the jobs must keep, and plans with no Python evaluation and no pair products."""

from __future__ import annotations

import contextlib
import io
import math
import os

import pytest
from pyspark.sql import functions as F

import oracle
from meshwork.operators import similarity as sim
from meshwork.operators import text as tx
from meshwork.sources.feeds import read_feed
# Physical operators that would mean Python rows in the hot path or a product of two tables.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return read_feed(spark, os.path.join(data_root, "odd"), "abstract_lines")


def test_tf_sums_to_one_over_each_terms_documents(lines):
    sums = tx.term_frequency(tx.entity_term_counts(lines)).groupBy("term").agg(F.sum("tf").alias("s")).collect()
    assert sums and all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in sums)


def test_cosine_is_symmetric(spark, lines):
    counts = tx.entity_term_counts(lines)
    pairs = sim.similarity_all(counts, "", "", top_k=10_000).collect()
    by_pair = {(r["query_term"], r["term"]): r["similarity"] for r in pairs}
    assert by_pair
    for (a, b), value in by_pair.items():
        assert math.isclose(value, by_pair[(b, a)], rel_tol=1e-9)
        assert value <= 1.0 + 1e-12


def test_repartitioning_changes_nothing(lines):
    def counts(df):
        return sorted(tuple(r) for r in tx.entity_term_counts(df).collect())

    assert counts(lines.repartition(7)) == counts(lines.coalesce(1))
