"""URL filtering by rules, and by trust that spreads over links between hosts.

A url takes the verdict of the longest rule that fits it. Hosts that no rule
speaks for are judged by their neighbourhood: personalised PageRank carries
trust from hosts with allowed pages along links, and carries distrust from
hosts with blocked pages against the links, since linking to bad hosts is
itself suspect. A host with more distrust than trust is blocked.

Edges are the distinct (host, linked host) pairs with their number of links,
plus one from each host to its parent domain, as ``m.example.org`` answers for
``example.org``. Their number follows the number of hosts, not of pages.

Null urls and urls without ``://`` have an empty host and path, fit no rule
and are allowed.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.sources.store import stage_table

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?(//[^"'\s>]+)"""


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(_rest(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, else null.

    A rule holds for its host and all subdomains where the path starts with the
    rule's. The rules become one expression, so keep them to some hundreds.
    """
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    by_length = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in by_length], F.lit(None).cast("string"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst, n) between the hosts of ``pages`` (host, html) and to parent domains."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("link")).groupBy(
        F.col("host").alias("src"), host_of(F.concat(F.lit("http:"), "link")).alias("dst")).agg(F.count("link").alias("n"))
    labels = F.split("host", r"\.")
    domain = lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    parents = pages.select("host").distinct().filter(F.size(labels) > 2).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels) - 2),
        lambda k: F.struct(domain(k).alias("src"), domain(k + 1).alias("dst")))).alias("x")
    ).select("x.src", "x.dst", F.lit(1).cast("long").alias("n")).distinct()
    return links.unionByName(parents).filter("src <> dst AND src <> '' AND dst <> ''").groupBy("src", "dst").agg(F.sum("n").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, follow: float = 0.7, settled: float = 1e-6) -> DataFrame:
    """Trust and distrust of every host reached from ``seeds`` (host, trusted, distrusted).

    Both are personalised PageRanks that follow an edge with probability
    ``follow`` and else return to a seed. Mass at hosts without edges ends
    there. Every third round is written, which keeps the plan short. Scores
    only grow from round to round; the spread ends once three rounds add less
    than ``settled`` to their sum, which is at most one for each kind.
    """
    both = stage_table(
        edges.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "n").unionByName(
            edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "n")), "host_edges")
    out = both.groupBy("kind", "host").agg(F.sum("n").alias("out"))
    shares = stage_table(both.join(out, ["kind", "host"]).select("kind", "host", "to", (F.lit(follow) * F.col("n") / F.col("out")).alias("share")), "host_shares")
    long = seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trusted"), F.lit("distrust"), F.col("distrusted"))).alias("kind", "w")).filter("w > 0")
    start = stage_table(long.join(long.groupBy("kind").agg(F.sum("w").alias("all")), "kind").select(
        "kind", "host", ((1 - follow) * F.col("w") / F.col("all")).alias("score")), "host_seeds")
    scores, mass, added = start, 0.0, 1.0
    while added >= settled:
        for _ in range(3):
            moved = scores.join(shares, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share")).alias("score"))
            scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stage_table(scores, "host_scores")
        reached = scores.agg(F.sum("score")).first()[0] or 0.0
        mass, added = reached, reached - mass
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(total("trust"), total("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], tolerance: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    Where no rule fits, a host is blocked if its distrust exceeds ``tolerance``
    times its trust.
    """
    parsed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda c, rule: c.when(F.col("rule") == rule, F.lit(rules[rule])), rules, F.when(F.lit(False), F.lit("")))
    parsed = parsed.withColumn("ruled", ruled)
    seeds = parsed.filter("host <> ''").groupBy("host").agg(
        F.count(F.when(F.col("ruled") == "allow", 1)).alias("trusted"), F.count(F.when(F.col("ruled") == "block", 1)).alias("distrusted"))
    scores = spread(host_edges(parsed), seeds)
    judged = parsed.drop("html").join(scores, "host", "left")
    blocked = F.coalesce(F.col("distrust"), F.lit(0.0)) > tolerance * F.coalesce(F.col("trust"), F.lit(0.0))
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
