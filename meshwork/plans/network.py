"""Jobs over the people-network feeds: graph tables, keyed merges, checks and exports.

Each job takes a Spark session and ``root``, a folder holding the feed
tables (``members.parquet``, ``employment.parquet``, ...), and returns a
DataFrame. Jobs that also store tables take an output folder; when none is
given they write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.parse import is_decimal
from meshwork.operators import buckets, graph, influence, merges, paths, teams
from meshwork.operators.surroundings import member_surroundings
from meshwork.sources.feeds import CSV_FILES, feed_csv_lines, read_feed, read_feed_csv, write_feed_csv
from meshwork.sources.store import job_dir, overwrite_table, stage_table

# Well-known members that acquaintance queries look at.
WELL_KNOWN_MEMBERS = (1, 2, 3)
# Interest levels outside this closed range are flagged by the feed check.
LEVEL_RANGE = (1, 10)


# The feeds that the graph is built from.
GRAPH_FEEDS = ("members", "employment", "user_projects", "user_interests", "org_distance")


def _new_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for each run, so that no run replaces what another still reads."""
    return job_dir(spark, name, uuid.uuid4().hex)


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_feed(spark, root, name)


# ---------------------------------------------------------------- graph elements

def person_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.person_nodes(_feed(spark, root, "members"))


def organization_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.organization_nodes(_feed(spark, root, "employment"))


def project_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.project_nodes(_feed(spark, root, "user_projects"))


def interest_nodes(spark: SparkSession, root: str) -> DataFrame:
    return graph.interest_nodes(_feed(spark, root, "user_interests"))


def person_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return graph.person_key_conflicts(_feed(spark, root, "members"))


def close_organization_edges(spark: SparkSession, root: str) -> DataFrame:
    orgs = graph.organization_nodes(_feed(spark, root, "employment"))
    return graph.distance_edges(_feed(spark, root, "org_distance"), orgs)


def work_at_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.work_at_edges(_feed(spark, root, "employment"), _feed(spark, root, "members"))


def working_on_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.working_on_edges(_feed(spark, root, "user_projects"), _feed(spark, root, "members"))


def interested_in_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.interested_in_edges(_feed(spark, root, "user_interests"), _feed(spark, root, "members"))


def colleague_edges(spark: SparkSession, root: str) -> DataFrame:
    members = _feed(spark, root, "members")
    return graph.colleague_edges(
        graph.working_on_edges(_feed(spark, root, "user_projects"), members),
        graph.work_at_edges(_feed(spark, root, "employment"), members),
    )


def organization_partnerships(spark: SparkSession, root: str) -> DataFrame:
    """Which organizations already work together through shared projects, how much, and how far apart."""
    working_on = stage_table(working_on_edges(spark, root), "working_on")
    return graph.organization_partnerships(working_on, work_at_edges(spark, root), close_organization_edges(spark, root))


def team_skill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For every project, the ten colleagues of its team who would bring the most skills that it lacks."""
    return teams.team_skill_candidates(working_on_edges(spark, root), work_at_edges(spark, root), _feed(spark, root, "user_skills"))


def store_graph(feeds: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write one table per node label and edge type, and the person key conflict report.

    Each table is a full refresh, so a rerun after a stop writes the same
    tables again. Edge tables are derived from the node and edge tables
    already written, so the feeds are scanned once per element.
    """
    elements = graph.graph_elements(*(feeds[n] for n in GRAPH_FEEDS))
    written: dict[str, DataFrame] = {}
    for name in ("person", "organization", "project", "interest", "work_at", "working_on", "interested_in"):
        written[name] = overwrite_table(elements[name], f"{out_dir}/{name}")
    distance = graph.distance_edges(feeds["org_distance"], written["organization"])
    written["distance"] = overwrite_table(distance, f"{out_dir}/distance")
    colleagues = graph.colleague_edges(written["working_on"], written["work_at"])
    written["colleague"] = overwrite_table(colleagues, f"{out_dir}/colleague")
    overwrite_table(graph.unique_violations(written["person"], "user_id"), f"{out_dir}/person_key_conflicts")
    return written


def build_collaboration_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine graph tables and the person key conflict report; return their sizes."""
    written = store_graph({n: _feed(spark, root, n) for n in GRAPH_FEEDS}, out_dir or _new_dir(spark, "graph"))
    sizes = None
    for name in ("person", "organization", "project", "interest", "distance", "work_at", "working_on",
                 "interested_in", "colleague"):
        one = written[name].agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("element"), "n")
        sizes = one if sizes is None else sizes.unionByName(one)
    return sizes


def load_csv_graph(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the graph tables from a folder of headered comma-separated feed files; return what is around each member.

    An empty field is a missing value. A missing organization, project or
    interest makes no node or edge, and a distance that is no number none
    that is close. Lines count in the order of the files.
    """
    feeds = {}
    for name in GRAPH_FEEDS:
        rows = read_feed_csv(spark, f"{csv_dir}/{CSV_FILES[name][0]}", name, lenient=True, multi_line=True)
        texts = [c for c, kind in rows.dtypes if kind == "string"]
        feeds[name] = stage_table(rows.withColumns({c: F.nullif(c, F.lit("")) for c in texts}), "csv_feed", name)
    for name, required in (("user_projects", "project"), ("user_interests", "interest")):
        feeds[name] = feeds[name].filter(F.col(required).isNotNull())
    written = store_graph(feeds, out_dir or _new_dir(spark, "csv_graph"))
    return member_surroundings(*(written[n] for n in ("person", "work_at", "distance", "working_on", "interested_in", "colleague")))


# ---------------------------------------------------------------- acquaintances

def _known_acquaintances(spark: SparkSession, root: str) -> DataFrame:
    return paths.known_edges(_feed(spark, root, "acquaintances"), _feed(spark, root, "members"))


def first_stated_names(members: DataFrame) -> DataFrame:
    """One row per member id: names of the line with the least seq, as typed."""
    return merges.insert_if_absent(members, "user_id", "seq", ["first_name", "last_name"]).select(
        "user_id", "first_name", "last_name"
    )


def incoming_acquaintances(spark: SparkSession, root: str) -> DataFrame:
    return paths.incoming_neighbors(_known_acquaintances(spark, root), WELL_KNOWN_MEMBERS)


def acquaintance_triplets(spark: SparkSession, root: str) -> DataFrame:
    return paths.edge_triplets(_known_acquaintances(spark, root), first_stated_names(_feed(spark, root, "members")))


def directed_two_hop_chains(spark: SparkSession, root: str) -> DataFrame:
    return paths.directed_two_hop(_known_acquaintances(spark, root))


def member_influence(spark: SparkSession, root: str) -> DataFrame:
    """How well known each member is, where being known by well-known members counts for more."""
    links = _known_acquaintances(spark, root).select(F.col("src_user_id").alias("src"), F.col("dst_user_id").alias("dst"))
    nodes = _feed(spark, root, "members").select(F.col("user_id").alias("node"))
    return influence.influence(nodes, links).select(F.col("node").alias("user_id"), "influence", F.col("n_in").alias("n_known_by"))


def reachable_acquaintances(spark: SparkSession, root: str) -> DataFrame:
    return paths.reachable_to(_known_acquaintances(spark, root), WELL_KNOWN_MEMBERS)


# ---------------------------------------------------------------- keyed merges of single feeds

def first_name_registry(spark: SparkSession, root: str) -> DataFrame:
    return merges.insert_if_absent(_feed(spark, root, "members"), "user_id", "seq", ["first_name", "last_name"])


def latest_employer(spark: SparkSession, root: str) -> DataFrame:
    return merges.upsert_latest(
        _feed(spark, root, "employment"), "user_id", "seq", ["organization", "organization_type"]
    )


def project_sets(spark: SparkSession, root: str) -> DataFrame:
    sets = merges.set_accumulate(_feed(spark, root, "user_projects"), "user_id", "project")
    return sets.withColumn("n_projects", F.size("projects"))


def skill_level_maps(spark: SparkSession, root: str) -> DataFrame:
    maps = merges.map_accumulate(_feed(spark, root, "user_skills"), "user_id", "skill", "level", "seq", "skills")
    return maps.withColumn("n_skills", F.size("skills"))


def interest_level_maps(spark: SparkSession, root: str) -> DataFrame:
    maps = merges.map_accumulate(
        _feed(spark, root, "user_interests"), "user_id", "interest", "level", "seq", "interests"
    )
    return maps.withColumn("n_interests", F.size("interests"))


def interest_history_lists(spark: SparkSession, root: str) -> DataFrame:
    lists = merges.list_append(_feed(spark, root, "user_interests"), "user_id", "interest", "seq", "history")
    return lists.withColumn("n_lines", F.size("history"))


# ---------------------------------------------------------------- feed checks and exports

def feed_problems(feeds: dict[str, DataFrame], members: DataFrame) -> DataFrame:
    """(``feed``, ``seq``, ``reason``) for every failed check, once per distinct line."""
    known = members.select("user_id").distinct()
    low, high = LEVEL_RANGE
    checks = []
    for name in ("employment", "user_projects", "user_skills", "user_interests"):
        unknown = feeds[name].join(known, "user_id", "left_anti")
        checks.append(unknown.select(F.lit(name).alias("feed"), "seq", F.lit("unknown_user").alias("reason")))
    for name in ("user_skills", "user_interests"):
        df = feeds[name]
        checks.append(df.filter(F.col("level").isNull()).select(
            F.lit(name).alias("feed"), "seq", F.lit("null_level").alias("reason")))
        checks.append(df.filter((F.col("level") < low) | (F.col("level") > high)).select(
            F.lit(name).alias("feed"), "seq", F.lit("level_out_of_range").alias("reason")))
    checks.append(feeds["employment"].filter(F.col("organization").isNull()).select(
        F.lit("employment").alias("feed"), "seq", F.lit("null_organization").alias("reason")))
    checks.append(feeds["org_distance"].filter(~is_decimal(F.col("miles"))).select(
        F.lit("org_distance").alias("feed"), "seq", F.lit("bad_distance").alias("reason")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.distinct()


def quarantine_bad_feed_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """List each feed line that fails a check; store passing and failing lines apart.

    Passing lines of each feed go to ``<out>/passed/<feed>``, failing lines
    (with all their reasons) to ``<out>/quarantined/<feed>``. Returns the
    (feed, seq, reason) list as written.
    """
    out_dir = out_dir or _new_dir(spark, "quarantine")
    names = ("members", "employment", "user_projects", "user_skills", "user_interests", "org_distance")
    feeds = {n: _feed(spark, root, n) for n in names}
    problems = overwrite_table(feed_problems(feeds, feeds["members"]), f"{out_dir}/problems")
    for name, df in feeds.items():
        bad = problems.filter(F.col("feed") == name).groupBy("seq").agg(
            F.array_sort(F.collect_set("reason")).alias("reasons")
        )
        overwrite_table(df.join(bad.select("seq"), "seq", "left_anti"), f"{out_dir}/passed/{name}")
        overwrite_table(df.join(bad, "seq"), f"{out_dir}/quarantined/{name}")
    return problems


def names_lines(members: DataFrame) -> DataFrame:
    """(``position``, ``line``): the header at 0, then one line per names row in seq order."""
    return feed_csv_lines(members, "members")


def names_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the names feed as one headered comma-separated text file the loader reads.

    Returns the lines, numbered from the header at 0.
    """
    out_dir = out_dir or _new_dir(spark, "export")
    return write_feed_csv(_feed(spark, root, "members"), "members", f"{out_dir}/names")


def feed_csv_export(
    spark: SparkSession, root: str, out_dir: str | None = None, lines_per_file: int = 1_000_000
) -> DataFrame:
    """Write all six loader feeds as headered comma-separated files, one folder per feed.

    Each feed goes to ``<out_dir>/<file name>`` (``names.csv``, ``orgs.csv``,
    ...), in files of up to ``lines_per_file`` lines and a header each.
    Returns (``feed``, ``position``, ``line``) for the header and every row.
    """
    out_dir = out_dir or _new_dir(spark, "export")
    written = [
        write_feed_csv(_feed(spark, root, feed), feed, f"{out_dir}/{name}", lines_per_file).select(
            F.lit(feed).alias("feed"), "position", "line"
        )
        for feed, (name, _) in CSV_FILES.items()
    ]
    out = written[0]
    for lines in written[1:]:
        out = out.unionByName(lines)
    return out


def divisibility_buckets(spark: SparkSession, root: str) -> DataFrame:
    lookups = _feed(spark, root, "lookups")
    rules = buckets.divisibility_rules(F.col("request_id"))
    return buckets.bucket_counts(lookups, rules).select(F.col("bucket").cast("int"), "n")
