"""Query 1 and Query 2 jobs, their parts, and the lookup entry point.

Seeds come from the lookup request log (valid ids of the matching kind) or,
for the nightly precompute, from every employed member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.parse import KIND_COLLABORATORS, KIND_PROFILE, KIND_TRUSTED, REQUEST_KINDS
from meshwork.operators import graph
from meshwork.operators import profiles as prof
from meshwork.operators import recommend as rec
from meshwork.plans.network import first_stated_names
from meshwork.plans.requests import parsed_requests, seeds_of_kind, trusted_requests
from meshwork.sources.feeds import PROFILE_FEEDS, read_feed, read_feeds
from meshwork.sources.store import job_dir, overwrite_table, stage_table

# Candidates kept per member by the nightly precompute.
TOP_COLLABORATORS = 10


class Network:
    """Graph tables of a feed folder: derived from the feeds, or read from a built graph.

    With ``graph_dir`` (the output folder of ``build_collaboration_graph``)
    the edge tables are read as stored instead of being derived again, which
    is what long-running jobs such as the request stream do.
    """

    def __init__(self, spark: SparkSession, root: str, graph_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.graph_dir = graph_dir
        self.members = read_feed(spark, root, "members")
        self.employment = read_feed(spark, root, "employment")
        self.projects = read_feed(spark, root, "user_projects")
        self.interests = read_feed(spark, root, "user_interests")
        self.distance_feed = read_feed(spark, root, "org_distance")
        self.lookups = read_feed(spark, root, "lookups")

    def _stored(self, element: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.graph_dir}/{element}")

    @property
    def work_at(self) -> DataFrame:
        if self.graph_dir:
            return self._stored("work_at")
        return graph.work_at_edges(self.employment, self.members)

    @property
    def distance(self) -> DataFrame:
        if self.graph_dir:
            return self._stored("distance")
        return graph.distance_edges(self.distance_feed, graph.organization_nodes(self.employment))

    @property
    def interested_in(self) -> DataFrame:
        if self.graph_dir:
            return self._stored("interested_in")
        return graph.interested_in_edges(self.interests, self.members)

    @property
    def working_on(self) -> DataFrame:
        if self.graph_dir:
            return self._stored("working_on")
        return graph.working_on_edges(self.projects, self.members)

    @property
    def persons(self) -> DataFrame:
        if self.graph_dir:
            return self._stored("person")
        return graph.person_nodes(self.members)

    @property
    def names(self) -> DataFrame:
        return first_stated_names(self.members)

    def seeds(self, kind: str) -> DataFrame:
        return seeds_of_kind(self.lookups, kind)


# ---------------------------------------------------------------- Query 1

def nearby_people(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.nearby_people(net.seeds(KIND_COLLABORATORS), net.work_at, net.distance)


def same_org_people(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.same_org_people(net.seeds(KIND_COLLABORATORS), net.work_at)


def collaborator_evidence(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.match_evidence(net.seeds(KIND_COLLABORATORS), net.work_at, net.distance, net.interested_in)


def recommend_collaborators(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.recommend_collaborators(net.seeds(KIND_COLLABORATORS), net.work_at, net.distance, net.interested_in)


def requester_interests(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.user_interests(net.seeds(KIND_COLLABORATORS), net.persons, net.interested_in)


def recommendation_details(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    evidence = stage_table(
        rec.match_evidence(net.seeds(KIND_COLLABORATORS), net.work_at, net.distance, net.interested_in), "evidence"
    )
    ranked = rec.rank_candidates(rec.affinity_scores(evidence))
    return rec.recommendation_details(ranked, evidence, net.names)


def top_collaborators_all_users(spark: SparkSession, root: str, top_k: int = TOP_COLLABORATORS) -> DataFrame:
    """Query 1 precomputed for every employed member, best ``top_k`` candidates each."""
    net = Network(spark, root)
    return rec.recommend_collaborators(None, net.work_at, net.distance, net.interested_in, top_k=top_k)


# ---------------------------------------------------------------- Query 2

def two_hop_colleague_paths(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.two_hop_colleagues(net.seeds(KIND_TRUSTED), net.working_on, net.work_at)


def indirect_colleagues(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.indirect_colleagues(net.seeds(KIND_TRUSTED), net.working_on, net.work_at)


def _trusted_candidates(net: Network) -> DataFrame:
    return rec.trusted_candidates(trusted_requests(net.lookups), net.working_on, net.work_at, net.interested_in)


def trusted_colleagues(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return rec.trusted_colleagues(_trusted_candidates(net), net.names)


def trusted_colleagues_by_id(spark: SparkSession, root: str) -> DataFrame:
    net = Network(spark, root)
    return _trusted_candidates(net).select("user_id", "interest", "candidate_id")


# ---------------------------------------------------------------- entry point

def request_statuses(requests: DataFrame, profile_keys: DataFrame) -> DataFrame:
    """Requests with ``found`` and ``status``: invalid_id, unknown_kind, no_such_user or ok."""
    checked = prof.user_exists(profile_keys, requests)
    status = (
        F.when(F.col("user_id").isNull(), F.lit("invalid_id"))
        .when(~F.col("kind").isin(list(REQUEST_KINDS)), F.lit("unknown_kind"))
        .when(~F.col("found"), F.lit("no_such_user"))
        .otherwise(F.lit("ok"))
    )
    return checked.withColumn("status", status)


def answer_requests(net: Network, statuses: DataFrame, profiles: DataFrame) -> dict[str, DataFrame]:
    """Answer rows of the ok requests, per kind, each keyed by ``request_id``.

    ``profiles`` holds the profile columns of at least every user a profile
    request names.
    """
    ok = statuses.filter(F.col("status") == "ok")
    collab = ok.filter(F.col("kind") == KIND_COLLABORATORS).select("request_id", "user_id")
    trusted = ok.filter((F.col("kind") == KIND_TRUSTED) & F.col("interest").isNotNull()).select(
        "request_id", "user_id", F.lower("interest").alias("interest")
    )
    profile = ok.filter(F.col("kind") == KIND_PROFILE).select("request_id", "user_id")

    work_at, distance, interested_in = net.work_at, net.distance, net.interested_in
    ranked = rec.recommend_collaborators(collab.select("user_id"), work_at, distance, interested_in)
    candidates = rec.trusted_candidates(trusted.select("user_id", "interest"), net.working_on, work_at, interested_in)
    by_name = rec.trusted_colleagues(candidates, net.names)
    return {
        KIND_COLLABORATORS: collab.join(ranked, "user_id"),
        KIND_TRUSTED: trusted.join(by_name, ["user_id", "interest"]),
        KIND_PROFILE: profile.join(prof.user_profile(profiles, profile), "user_id"),
    }


def outcomes_from_answers(statuses: DataFrame, answers: dict[str, DataFrame]) -> DataFrame:
    counts = None
    for kind, rows in answers.items():
        one = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
        counts = one if counts is None else counts.unionByName(one)
    return statuses.join(counts, "request_id", "left").select(
        "request_id",
        "kind",
        "user_id",
        "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("n_results"),
    )


def run_requests(
    net: Network, requests: DataFrame, out_dir: str, profiles: DataFrame | None = None
) -> DataFrame:
    """Validate and answer a set of parsed requests; write answers and rejects under ``out_dir``.

    Answers of each kind go to ``<out_dir>/<kind>``, requests that are not
    ok to ``<out_dir>/rejects``. The outcome rows are counted from the
    written answers, so no answer is computed twice. ``profiles`` (profile
    columns) defaults to profiles built from the feeds for the requested
    users only.
    """
    if profiles is None:
        feeds = [read_feeds(net.spark, net.root)[n] for n in PROFILE_FEEDS]
        keys = prof.profile_ids(*feeds)
        wanted = requests.filter(F.col("kind") == KIND_PROFILE).select("user_id")
        profiles = prof.profile_view(prof.build_profiles_for(wanted, *feeds))
    else:
        keys = profiles.select("user_id")
    statuses = overwrite_table(request_statuses(requests, keys), f"{out_dir}/statuses")
    overwrite_table(
        statuses.filter(F.col("status") != "ok").select("request_id", "kind", "user_id", "interest", "status"),
        f"{out_dir}/rejects",
    )
    written = {
        kind: overwrite_table(rows, f"{out_dir}/{kind}")
        for kind, rows in answer_requests(net, statuses, profiles).items()
    }
    return outcomes_from_answers(statuses, written)


def lookup_request_outcomes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Entry point: validate each lookup request, answer it, and report how it ended."""
    out_dir = out_dir or job_dir(spark, "requests")
    net = Network(spark, root)
    return run_requests(net, parsed_requests(net.lookups), out_dir)
