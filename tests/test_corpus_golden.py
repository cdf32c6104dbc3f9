"""The worked TF-IDF example, stage by stage, and the similarity rankings built on it."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from meshwork.operators import similarity as sim
from meshwork.operators import text as tx

SMALL = ["doc1 t1 t2 t3 t2 t1 t2", "doc2 t2 t1 t4 t4", "doc3 t1 t3 t5 t6 t7"]
EXTENDED = SMALL + ["doc4 t2 t5 t6 t1 t1", "doc5 t4 t5 t6 t7 t7 t7 t4", "doc6 t2 t3 t4 t3 t1 t1"]
ALL = ("",)  # the toy corpus keeps every token


def counts_of(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return tx.entity_term_counts(df, ALL)


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r[value_col] for r in df.collect()}


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def test_counts_and_postings(spark):
    counts = counts_of(spark, SMALL)
    n = as_dict(counts, ["doc_id", "term"], "n")
    assert n[("doc1", "t2")] == 3 and n[("doc2", "t4")] == 2 and n[("doc2", "t1")] == 1
    index = {r["term"]: (r["corpus_count"], list(r["doc_ids"])) for r in tx.inverted_index(counts).collect()}
    assert index["t1"] == (4, ["doc1", "doc2", "doc3"])
    assert index["t2"] == (4, ["doc1", "doc2"])
    assert index["t3"] == (2, ["doc1", "doc3"])
    postings = as_dict(tx.unnest_postings(tx.inverted_index(counts), "corpus_count"), ["doc_id", "term"], "corpus_count")
    assert postings.keys() == n.keys() and postings[("doc3", "t1")] == 4


def test_tf_idf_stages(spark):
    counts = counts_of(spark, SMALL)
    tf = as_dict(tx.term_frequency(counts), ["doc_id", "term"], "tf")
    assert tf[("doc1", "t2")] == 0.75 and tf[("doc2", "t2")] == 0.25
    assert tf[("doc1", "t3")] == 0.5 and tf[("doc3", "t5")] == 1.0
    assert tx.document_count(counts).collect()[0]["n_docs"] == 3
    df = as_dict(tx.document_frequency(counts), ["term"], "doc_freq")
    assert (df["t1"], df["t3"], df["t5"], df["t7"]) == (3, 2, 1, 1)
    idf = as_dict(tx.inverse_document_frequency(counts), ["term"], "idf")
    assert close(idf["t2"], 0.4054651081081644) and close(idf["t3"], 0.4054651081081644)
    assert close(idf["t5"], 1.0986122886681098) and close(idf["t7"], 1.0986122886681098)
    assert idf["t1"] == 0.0


def test_weights_drop_mode(spark):
    weights = as_dict(tx.tfidf_weights(counts_of(spark, SMALL), tx.DROP), ["doc_id", "term"], "tfidf")
    expected = {
        ("doc1", "t2"): 0.3040988310811233, ("doc2", "t2"): 0.1013662770270411,
        ("doc1", "t3"): 0.2027325540540822, ("doc3", "t3"): 0.2027325540540822,
        ("doc2", "t4"): 1.0986122886681098, ("doc3", "t5"): 1.0986122886681098,
        ("doc3", "t6"): 1.0986122886681098, ("doc3", "t7"): 1.0986122886681098,
    }
    assert weights.keys() == expected.keys()
    assert all(close(weights[k], v) for k, v in expected.items())


def test_weights_keep_tf_mode_keeps_bare_tf(spark):
    weights = as_dict(tx.tfidf_weights(counts_of(spark, SMALL), tx.KEEP_TF), ["doc_id", "term"], "tfidf")
    assert weights[("doc1", "t1")] == 0.5 and weights[("doc2", "t1")] == 0.25
    assert len(weights) == 11


def test_cosine_parts_drop_mode(spark):
    weights = tx.tfidf_weights(counts_of(spark, SMALL), tx.DROP)
    dots = as_dict(sim.term_dot_products(weights, "t2", "t"), ["term"], "dot")
    assert dots.keys() == {"t3", "t4"}
    assert close(dots["t3"], 0.06165073270993704) and close(dots["t4"], 0.11136223759844326)
    norms = as_dict(sim.term_norms(weights), ["term"], "norm")
    assert close(norms["t2"], 0.32054831333705125) and close(norms["t3"], 0.2867071274778196)
    assert all(close(norms[t], 1.0986122886681098) for t in ("t4", "t5", "t6", "t7"))
    denominators = as_dict(sim.cosine_denominators(weights, "t2", "t"), ["term"], "denominator")
    assert close(denominators["t3"], 0.09190348613472601)
    assert all(close(denominators[t], 0.35215831614392024) for t in ("t4", "t5", "t6", "t7"))


def ranking(spark, lines, mode):
    rows = sim.term_similarity(counts_of(spark, lines), "t2", "t", mode).orderBy("rank").collect()
    return [(r["rank"], r["term"], r["similarity"]) for r in rows]


def test_similarity_drop_mode_small(spark):
    got = ranking(spark, SMALL, tx.DROP)
    assert [(r, t) for r, t, _ in got] == [(1, "t3"), (2, "t4")]
    assert math.isclose(got[0][2], 0.670820393249937, rel_tol=1e-12)
    assert math.isclose(got[1][2], 0.31622776601683794, rel_tol=1e-12)


def test_similarity_keep_tf_small_puts_ubiquitous_term_first(spark):
    got = ranking(spark, SMALL, tx.KEEP_TF)
    assert [t for _, t, _ in got] == ["t1", "t3", "t4"]
    assert math.isclose(got[0][2], 0.903696114115064, rel_tol=1e-12)


@pytest.mark.parametrize("mode", [tx.KEEP_TF, tx.DROP])
def test_similarity_extended(spark, mode):
    got = {t: s for _, t, s in ranking(spark, EXTENDED, mode)}
    expected = {"t1": 0.848668424791505, "t3": 0.589255650988790, "t4": 0.288675134594813,
                "t5": 0.166666666666667, "t6": 0.166666666666667}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[t], v, rel_tol=1e-12) for t, v in expected.items())


def test_similarity_equals_cosine_of_weights(spark):
    """The count-based ranking equals cosine computed from the TF-IDF weights themselves."""
    counts = counts_of(spark, EXTENDED)
    weights = tx.tfidf_weights(counts, tx.KEEP_TF)
    dots = as_dict(sim.term_dot_products(weights, "t2", "t"), ["term"], "dot")
    denominators = as_dict(sim.cosine_denominators(weights, "t2", "t"), ["term"], "denominator")
    by_counts = {t: s for _, t, s in ranking(spark, EXTENDED, tx.KEEP_TF)}
    for term, dot in dots.items():
        assert math.isclose(by_counts[term], dot / denominators[term], rel_tol=1e-12)


def test_documents_and_tokens(spark):
    # Made-up lines: odd spacing, an empty line, a line with no body and a repeated id.
    lines = ["d1 a b\tc", "d1 a  a", "", " lead x", "lonely", "d2 x y　z"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    docs = {r["doc_id"]: (r["n_lines"], r["n_tokens"]) for r in tx.corpus_documents(df).collect()}
    assert docs == {"d1": (2, 5), "": (2, 2), "lonely": (1, 0), "d2": (1, 3)}
    words = as_dict(tx.doc_word_counts(df), ["doc_id", "term"], "n")
    assert words[("d1", "a")] == 3 and words[("", "lead")] == 1


def test_kept_terms_are_case_sensitive_prefixes(spark):
    df = spark.createDataFrame(
        [("d gene_x_gene, Gene_y_gene disease_z_disease gene_x_gene genex",)], "line string"
    )
    terms = as_dict(tx.entity_term_counts(df), ["term"], "n")
    assert terms == {"gene_x_gene,": 1, "disease_z_disease": 1, "gene_x_gene": 1}


def test_doc_term_matrix_zero_fills(spark):
    counts = counts_of(spark, SMALL)
    matrix = as_dict(tx.doc_term_matrix(counts, ["t5"]), ["doc_id"], "t5")
    assert matrix["doc1"] == 0.0 and matrix["doc2"] == 0.0
    assert close(matrix["doc3"], 1.0986122886681098)


def test_similarity_all_ranks_within_each_query(spark):
    counts = counts_of(spark, EXTENDED)
    top = sim.similarity_all(counts, "t2", "t", top_k=2)
    rows = top.filter(F.col("query_term") == "t2").orderBy("rank").collect()
    assert [(r["rank"], r["term"]) for r in rows] == [(1, "t1"), (2, "t3")]


def test_tokens_split_at_every_kind_of_white_space(spark):
    # Made-up text: one token between each pair of white-space characters, plus
    # leading and trailing white space and a no-break space inside a tag.
    spaces = "\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
    body = " " + "".join(f"w{i}{c}" for i, c in enumerate(spaces)) + "gene_a\xa0gene_b disease_c "
    df = spark.createDataFrame([("d" + " " + body,)], "line string")
    words = tx.doc_word_counts(df).collect()
    assert sorted(r["term"] for r in words) == sorted(body.split())
    kept = sorted(r["term"] for r in tx.entity_term_counts(df).collect())
    assert kept == ["disease_c", "gene_a", "gene_b"]
    assert tx.corpus_documents(df).first()["n_tokens"] == len(body.split())


def test_ranking_file_lines_follow_rank_order(spark, tmp_path):
    from meshwork.sources.corpus import read_ranking_lines, write_ranking

    # Made-up ranking spread over several partitions.
    ranking = spark.createDataFrame(
        [(r, f"disease_{r:04d}_disease", 1.0 / r) for r in range(1, 401)], "rank int, term string, similarity double"
    ).repartition(7)
    path = str(tmp_path / "ranking")
    # Keep the sort's partitions apart so the ranking is written as several files.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_ranking(ranking, path)
    finally:
        spark.conf.set(key, before)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    lines = [r["value"] for r in read_ranking_lines(spark, path).orderBy("position").collect()]
    assert lines == [f"disease_{r:04d}_disease\t{1.0 / r!r}" for r in range(1, 401)]


def test_similarity_job_reads_text_and_writes_its_ranking(spark, tmp_path):
    from meshwork.plans import corpus
    from meshwork.sources.corpus import read_ranking_lines

    # Made-up abstracts in two text files, one document continued in the second file.
    first = ["a1 gene_q_gene disease_x_disease disease_x_disease", "a2 gene_q_gene disease_y_disease"]
    second = ["a3 disease_x_disease disease_z_disease", "a1 disease_y_disease"]
    src = tmp_path / "abstracts"
    src.mkdir()
    (src / "one.txt").write_text("\n".join(first) + "\n")
    (src / "two.txt").write_text("\n".join(second) + "\n")
    out = str(tmp_path / "out")
    rows = corpus.term_similarity_text(spark, str(src), out_path=out, query_term="gene_q_gene").orderBy("rank").collect()
    lines = spark.createDataFrame([(x,) for x in first + second], "line string")
    expected = sim.term_similarity(tx.entity_term_counts(lines), "gene_q_gene", "disease_").orderBy("rank").collect()
    assert [(r["rank"], r["term"]) for r in rows] == [(r["rank"], r["term"]) for r in expected]
    assert [r["term"] for r in rows] == ["disease_y_disease", "disease_x_disease"]
    written = [r["value"] for r in read_ranking_lines(spark, f"{out}/ranking").orderBy("position").collect()]
    assert [w.split("\t")[0] for w in written] == [r["term"] for r in rows]
    assert all(close(float(w.split("\t")[1]), r["similarity"]) for w, r in zip(written, rows))


def test_cosine_denominators_are_empty_for_an_unknown_query_term(spark):
    weights = tx.tfidf_weights(counts_of(spark, SMALL))
    assert sim.cosine_denominators(weights, "t_absent", "t").count() == 0
    assert sim.cosine_denominators(weights, "t1", "t").count() == 6
