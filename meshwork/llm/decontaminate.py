"""Benchmark decontamination by winnowed fingerprints.

Of every ten consecutive words, the smallest hash among their six five-word
grams is the fingerprint. Equal ten-word spans have equal fingerprints, so no
shared span of ten words or more goes unseen, while neighbouring spans mostly
share one fingerprint and little has to be joined. Fingerprints of documents
meet those of the benchmark; each hit is then extended to the ten-word spans
it stands for, and these are compared word by word.

A benchmark item of fewer than ten words is one span of its own length. Such
items have no winnowed fingerprint, so documents are also fingerprinted with
the plain grams of each such length (at most nine), if there are any.

Words are runs of digits, Latin letters A-Z in either case, and all characters
outside ASCII. Null and empty texts have no words and match nothing. Rows that
agree in doc_id and text count as one document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.arrays import bind, window_hashes

SPAN = 10
_GRAM = 5
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; only A-Z change case."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(lower, _NOT_WORD), "")


def fingerprints(words: Column, span: int) -> Column:
    """Fingerprint of the ``span`` words that start at each word, in order."""
    if span < SPAN:
        return window_hashes(words, span)
    width = SPAN - _GRAM + 1
    return bind(window_hashes(words, _GRAM), lambda grams: F.when(F.size(grams) < width, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(grams) - width), lambda i: F.least(*[F.get(grams, i + k) for k in range(width)]))))


def spans(words: Column, span: int, wanted: Column | None = None) -> Column:
    """Structs (at, span, fingerprint, text) of the ``span``-word spans, those with a ``wanted`` fingerprint if given."""
    prints = F.transform(fingerprints(words, span), lambda f, i: F.struct(i.alias("at"), f.alias("fingerprint")))
    if wanted is not None:
        prints = F.filter(prints, lambda x: F.array_contains(wanted, x.fingerprint))
    return F.transform(prints, lambda x: F.struct(
        x["at"].alias("at"), F.lit(span).alias("span"), x.fingerprint.alias("fingerprint"),
        F.concat_ws(" ", *[F.get(words, x["at"] + k) for k in range(span)]).alias("text")))


def _covered(found: Column) -> Column:
    """Words inside any of the (at, span) structs."""
    return F.aggregate(
        F.sort_array(found),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a.n + F.greatest(F.lit(0), x["at"] + x.span - F.greatest(a.end, x["at"]))).alias("n"),
            F.greatest(a.end, x["at"] + x.span).alias("end")),
        lambda a: a.n,
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document its n_words, n_hit (words inside a benchmark span) and item_ids.

    item_ids lists, as sorted strings, the items with a span in the document.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    # At most ten different numbers, whatever the size of the benchmark.
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(SPAN)).alias("n")).distinct().collect()] or [SPAN]
    item_spans = items.select("item_id", F.explode(F.coalesce(*[
        F.when(F.least(F.size("words"), F.lit(SPAN)) == n, spans(F.col("words"), n)) for n in lengths])).alias("x")).select(
        "item_id", "x.span", "x.fingerprint", "x.text")

    keyed = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    prints = keyed.select("key", words_of(F.col("text")).alias("words")).select(
        "key", F.explode(F.concat(*[F.array_distinct(fingerprints(F.col("words"), n)) for n in lengths])).alias("fingerprint"))
    hits = prints.join(item_spans.select("fingerprint").distinct(), "fingerprint").groupBy("key").agg(
        F.collect_set("fingerprint").alias("hits"))

    near = keyed.join(hits, "key", "left").select("doc_id", "key", "hits", words_of(F.col("text")).alias("words")).select(
        "doc_id", "key", F.size("words").alias("n_words"),
        F.explode_outer(F.when(F.col("hits").isNotNull(), F.concat(*[spans(F.col("words"), n, F.col("hits")) for n in lengths]))).alias("x"))
    found = near.join(
        item_spans.select(F.col("text").alias("item_text"), "item_id", F.col("span").alias("item_span")).distinct(),
        (F.col("x.text") == F.col("item_text")) & (F.col("x.span") == F.col("item_span")), "left")
    matched = F.col("item_text").isNotNull()
    return found.groupBy("doc_id", "key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(matched, F.struct("x.at", "x.span"))).alias("found"),
        F.sort_array(F.collect_set(F.when(matched, F.col("item_id").cast("string")))).alias("item_ids"),
    ).select("doc_id", "key", "n_words", _covered(F.col("found")).cast("long").alias("n_hit"), "item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark span; all columns stay."""
    bad = contamination(docs, benchmark).filter("n_hit > 0").select("key")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.coalesce(F.col("text"), F.lit(""))).alias("key"))
    return rows.join(bad, "key", "left_anti").select("row.*")
