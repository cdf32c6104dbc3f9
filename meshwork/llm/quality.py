"""Quality filtering by weak supervision over heuristic rules.

Each rule looks at one measure of a document and votes good, bad or abstains.
No rule is trusted as such: expectation-maximisation over the votes of the
whole corpus estimates how often each rule votes bad on good documents and on
each kind of junk, and a document is kept when its posterior probability of
being good is at least one half. Several rules watch for each kind of junk, so
their agreement tells junk from a rule that errs: one odd measure costs a
document little when the other rules speak for it.

Only the distinct vote patterns (at most 3 to the power of the number of
rules) and their counts reach the driver, whatever the size of the corpus.
Measures and verdicts are built-in column expressions.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.arrays import bind, window_hashes
from meshwork.sources.store import stage_table

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5

#: Words among which repetition is judged. The share of distinct words falls
#: with the length of any text, so long texts are judged by windows of this size.
VARIETY_WORDS = 1000

#: Words among which a word is expected not to return.
ECHO_WORDS = 10

#: By kind of junk, the rules that watch for it: the value of the measure up to
#: which a rule votes good, and from which it votes bad. Between, it abstains.
RULES: dict[str, dict[str, tuple[float, float]]] = {
    "clutter": {"symbols": (0.05, 0.25), "marks": (0.1, 0.2), "rare_marks": (0.25, 0.4)},
    "repetition": {"variety": (0.5, 0.75), "echoes": (0.2, 0.35), "doublings": (0.05, 0.25), "lines": (0.15, 0.35)},
    "shouting": {"capital_pairs": (0.1, 0.35), "capitals": (0.15, 0.4)},
}
NAMES = [rule for rules in RULES.values() for rule in rules]


def repeat_words(words: Column, window: int = _WINDOW) -> Column:
    """Words inside windows of ``window`` words whose sequence occurs twice or more in ``words``."""
    def covered(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(by_hash, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, j: (x.h == F.get(s, j - 1).h) | (x.h == F.get(s, j + 1).h)), lambda x: x.i)))
        total = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda a, i: F.struct((a.n + F.least(F.lit(window), i - a.last)).alias("n"), i.alias("last")),
            lambda a: a.n,
        )
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(F.coalesce(total, F.lit(0)))

    return bind(window_hashes(words, window), covered).cast("long")


def window_distinct(words: Column, window: int = VARIETY_WORDS) -> Column:
    """Distinct words of each stretch of ``window`` words, summed over the stretches that make up ``words``."""
    starts = F.sequence(F.lit(0), F.size(words), F.lit(window))
    return F.aggregate(starts, F.lit(0), lambda n, i: n + F.size(F.array_distinct(F.slice(words, i + 1, window)))).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, one row per input row.

    Null texts count as empty. Words are runs without ASCII white space. A
    column ``document`` is passed on.
    """
    carried = [c for c in docs.columns if c == "document"]
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*carried, "doc_id", text.alias("text"), F.array_remove(F.split(text, _SPACE), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return split.select(
        *carried,
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2}")).cast("long").alias("n_capital_pairs"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(r"[!-/:-@\[-`{-~]")).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit(r"[#$%&*+/<=>@\\^_`{|}~]++")).cast("long").alias("n_rare_marks"),
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))).cast("long").alias("n_doublings"),
        window_distinct(F.col("words")).alias("n_distinct"),
        window_distinct(F.col("words"), ECHO_WORDS).alias("n_distinct_nearby"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"),
        repeat_words(F.col("words")).alias("n_repeat_words"),
    ).select("*", F.col("lines.n").cast("long").alias("n_lines"), F.col("lines.dup").cast("long").alias("n_dup_lines")).drop("lines")


def votes(measured: DataFrame) -> DataFrame:
    """Adds one column per rule: 1 good, -1 bad, 0 abstains. Texts without words abstain."""
    measure = {
        "symbols": F.col("n_symbols") / F.col("n_words"),
        "marks": F.col("n_marks") / F.col("word_chars"),
        "rare_marks": F.col("n_rare_marks") / F.col("n_words"),
        "variety": 1 - F.col("n_distinct") / F.col("n_words"),
        "echoes": 1 - F.col("n_distinct_nearby") / F.col("n_words"),
        "doublings": 2 * F.col("n_doublings") / F.col("n_words"),
        "lines": F.col("n_dup_lines") / F.col("n_lines"),
        "capital_pairs": 2 * F.col("n_capital_pairs") / F.col("word_chars"),
        "capitals": F.col("n_capitals") / F.col("word_chars"),
    }
    return measured.withColumns({
        f"vote_{rule}": F.when(F.col("n_words") == 0, 0).when(measure[rule] <= good, 1).when(measure[rule] >= bad, -1).otherwise(0)
        for rules in RULES.values() for rule, (good, bad) in rules.items()
    })


class Estimates(NamedTuple):
    """For good documents, then each kind of junk: its share, and how often each rule votes bad on it."""

    share: list[float]
    bad: list[list[float]]

    def odds(self) -> list[tuple[float, list[dict[int, float]]]]:
        """For each kind of junk against good: log odds before any vote, and what each rule's vote adds."""
        good = self.bad[0]
        return [
            (log(share / self.share[0]), [{-1: log(b / g), 0: 0.0, 1: log((1 - b) / (1 - g))} for b, g in zip(bad, good)])
            for share, bad in zip(self.share[1:], self.bad[1:])]

    def p_good(self, pattern: tuple[int, ...]) -> float:
        return self._classes(pattern, self.odds())[0]

    @staticmethod
    def _classes(pattern: tuple[int, ...], odds: list[tuple[float, list[dict[int, float]]]]) -> list[float]:
        chance = [1.0] + [exp(base + sum(add[r][v] for r, v in enumerate(pattern))) for base, add in odds]
        return [c / sum(chance) for c in chance]


def fit(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100, smooth: float = 20.0) -> Estimates:
    """Shares of good documents and of each kind of junk, and every rule's errors, from the votes alone.

    ``patterns`` holds each distinct pattern of votes with its count. The
    estimates start from what the rules are made for: a rule seldom votes bad
    on good documents and mostly does on the junk it watches for. As many
    made-up documents of each class as ``smooth`` says vote that way, which
    decides a tiny corpus and is outweighed in a large one. An abstention says
    nothing.
    """
    expected = Estimates(
        [0.9] + [0.1 / len(RULES)] * len(RULES),
        [[0.02] * len(NAMES)] + [[0.7 if rule in rules else 0.05 for rule in NAMES] for rules in RULES.values()])
    now, total = expected, sum(n for _, n in patterns)
    for _ in range(rounds):
        odds = now.odds()
        size = [0.0] * len(now.share)
        bad, cast = ([[0.0] * len(NAMES) for _ in size] for _ in range(2))
        for pattern, n in patterns:
            for c, p in enumerate(Estimates._classes(pattern, odds)):
                size[c] += n * p
                for r, vote in enumerate(pattern):
                    cast[c][r] += n * p * (vote != 0)
                    bad[c][r] += n * p * (vote == -1)
        now = Estimates(
            [(s + smooth * e) / (total + smooth) for s, e in zip(size, expected.share)],
            [[(b + smooth * e) / (v + smooth) for b, v, e in zip(*rows)] for rows in zip(bad, cast, expected.bad)])
    return now


def verdicts(voted: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``p_good``, ``base_failed`` and ``kept`` to votes, given the number of documents of each vote pattern."""
    votes_of = [f"vote_{rule}" for rule in NAMES]
    patterns = [(tuple(row[v] for v in votes_of), row["count"]) for row in counts.collect()]
    junk = F.lit(0.0)
    for base, add in fit(patterns).odds():
        odds = F.lit(base)
        for vote, adds in zip(votes_of, add):
            odds += F.when(F.col(vote) == 1, adds[1]).when(F.col(vote) == -1, adds[-1]).otherwise(0.0)
        junk += F.exp(odds)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return voted.withColumns({"p_good": 1 / (1 + junk), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def pattern_counts(voted: DataFrame) -> DataFrame:
    return voted.groupBy(*[f"vote_{rule}" for rule in NAMES]).count()


def judge(docs: DataFrame) -> DataFrame:
    """Measures of every document with ``p_good``, ``base_failed`` and ``kept``.

    A document fails the base rule, and is not kept whatever the votes say,
    with fewer than 10 words or with more than 20 % of its words in repeated
    five-word windows. One row per input row.
    """
    voted = stage_table(votes(measures(docs.select("doc_id", "text"))), "quality_votes")
    return verdicts(voted, pattern_counts(voted))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    Only votes are written, not the texts. Rejected documents are then known by
    doc_id and a hash of the text, on which alone the verdict depends.
    """
    text_hash = F.xxhash64(docs["text"])
    voted = stage_table(votes(measures(docs.select("doc_id", "text", text_hash.alias("document")))), "quality_votes")
    rejected = verdicts(voted, pattern_counts(voted)).filter(~F.col("kept")).select("doc_id", "document").distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (text_hash == rejected["document"]), "left_anti")
