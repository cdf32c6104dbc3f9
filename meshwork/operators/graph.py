"""Collaboration graph as DataFrames: one table per node label and edge type.

Built from the people feeds. Skills and organization types never enter the
graph. Names are case-folded the way the graph keys them: people and
organizations upper case, projects and interests lower case (full Unicode
case mapping, white space kept).

Membership is decided by the names feed: an edge exists only for ids that
appear there (semi-joins against the distinct member ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.functions.parse import CLOSE_MILES, closeby, parse_miles
from meshwork.operators.blocks import BLOCK, join_in_blocks

#: Interest lines that one task groups.
LINES_PER_TASK = 200_000
#: Pairs of colleagues that one task compares.
PAIRS_PER_TASK = 250_000


def member_ids(members: DataFrame) -> DataFrame:
    return members.select("user_id").distinct()


def person_nodes(members: DataFrame) -> DataFrame:
    """Distinct (user_id, upper first name, upper last name); a restated name is another node."""
    return members.select(
        "user_id", F.upper("first_name").alias("first_name"), F.upper("last_name").alias("last_name")
    ).distinct()


def organization_nodes(employment: DataFrame) -> DataFrame:
    """Distinct upper-cased employer names of the employer feed."""
    return (
        employment.filter(F.col("organization").isNotNull())
        .select(F.upper("organization").alias("organization"))
        .distinct()
    )


def project_nodes(projects: DataFrame) -> DataFrame:
    """Distinct lower-cased project names, whoever lists them."""
    return projects.select(F.lower("project").alias("project")).distinct()


def interest_nodes(interests: DataFrame) -> DataFrame:
    """Distinct lower-cased interest names, whoever lists them."""
    return interests.select(F.lower("interest").alias("interest")).distinct()


def unique_violations(nodes: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one node: ``key``, ``n``."""
    return nodes.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def person_key_conflicts(members: DataFrame) -> DataFrame:
    """Member ids whose names disagree (compared upper-cased): ``user_id``, ``n`` nodes."""
    return unique_violations(person_nodes(members), "user_id")


def distance_edges(distance: DataFrame, org_nodes: DataFrame, max_miles: float = CLOSE_MILES) -> DataFrame:
    """Undirected distance edges between known organizations.

    Both names are upper-cased and must be organization nodes (a header
    line or an unknown name matches nothing). The pair is ordered
    (``org_a <= org_b``); the row with the greatest ``seq`` sets the
    distance, parsed leniently if it is text (what is not a decimal number
    gives null), and ``closeby`` marks distances within ``max_miles``.
    """
    typed = dict(distance.dtypes)["miles"] == "string"
    a_nodes = org_nodes.select(F.col("organization").alias("_a"))
    b_nodes = org_nodes.select(F.col("organization").alias("_b"))
    rows = (
        distance.select(
            F.upper("org1").alias("_a"), F.upper("org2").alias("_b"), F.col("miles").alias("_miles"), "seq"
        )
        .join(a_nodes, "_a", "left_semi")
        .join(b_nodes, "_b", "left_semi")
    )
    return (
        rows.groupBy(F.least("_a", "_b").alias("org_a"), F.greatest("_a", "_b").alias("org_b"))
        .agg(F.max_by("_miles", "seq").alias("_miles"))
        .select("org_a", "org_b", (parse_miles(F.col("_miles")) if typed else F.col("_miles")).alias("miles"))
        .withColumn("closeby", closeby(F.col("miles"), max_miles))
    )


def work_at_edges(employment: DataFrame, members: DataFrame) -> DataFrame:
    """One edge per employer line of a member, replays included: ``user_id``, ``organization``, ``seq``."""
    return (
        employment.filter(F.col("organization").isNotNull())
        .join(member_ids(members), "user_id", "left_semi")
        .select("user_id", F.upper("organization").alias("organization"), "seq")
    )


def working_on_edges(projects: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (member, lower-cased project)."""
    return (
        projects.join(member_ids(members), "user_id", "left_semi")
        .select("user_id", F.lower("project").alias("project"))
        .distinct()
    )


def interested_in_edges(interests: DataFrame, members: DataFrame) -> DataFrame:
    """One edge per (member, lower-cased interest); the line with the greatest seq sets the level.

    Nearly every line is an edge of its own, so a task holds as many edges as
    it has lines. Lines are therefore dealt out in parts of a bounded size.
    """
    return (
        interests.join(member_ids(members), "user_id", "left_semi")
        .select("user_id", F.lower("interest").alias("interest"), "level", "seq")
        .repartition(interests.count() // LINES_PER_TASK + 1, "user_id", "interest")
        .groupBy("user_id", "interest")
        .agg(F.max_by("level", "seq").alias("level"))
    )


def employed_people(work_at: DataFrame) -> DataFrame:
    """Distinct people with at least one employment edge."""
    return work_at.select("user_id").distinct()


def with_employer_flag(working_on: DataFrame, work_at: DataFrame) -> DataFrame:
    flagged = employed_people(work_at).withColumn("_employed", F.lit(True))
    return working_on.join(flagged, "user_id", "left").select(
        "user_id", "project", F.coalesce(F.col("_employed"), F.lit(False)).alias("_employed")
    )


def colleague_edges(working_on: DataFrame, work_at: DataFrame, block: int = BLOCK, parts: int | None = None) -> DataFrame:
    """Undirected colleague edges (``user_a < user_b``): a shared project, and at least one employer.

    Each person-project row is tagged once with whether the person has an
    employer, so the pair test needs no further join. The self-join on
    ``project`` is the one place a large project costs pairs; such a project
    is cut into blocks of its members, which meet the others in tasks of their own.
    With ``parts``, the edges are dealt out by ``user_a`` to so many tasks.
    """
    tagged = with_employer_flag(working_on, work_at)
    a = tagged.select(F.col("user_id").alias("user_a"), "project", F.col("_employed").alias("_ea"))
    b = tagged.select(F.col("user_id").alias("user_b"), "project", F.col("_employed").alias("_eb"))
    pairs = (
        join_in_blocks(a, b, ["project"], "user_b", block)
        .filter((F.col("user_a") < F.col("user_b")) & (F.col("_ea") | F.col("_eb")))
        .select("user_a", "user_b")
    )
    return (pairs.repartition(parts, "user_a") if parts else pairs).distinct()


def graph_elements(
    members: DataFrame,
    employment: DataFrame,
    projects: DataFrame,
    interests: DataFrame,
    distance: DataFrame,
) -> dict[str, DataFrame]:
    """The nine graph tables, keyed by element name."""
    persons = person_nodes(members)
    orgs = organization_nodes(employment)
    work_at = work_at_edges(employment, members)
    working_on = working_on_edges(projects, members)
    return {
        "person": persons,
        "organization": orgs,
        "project": project_nodes(projects),
        "interest": interest_nodes(interests),
        "distance": distance_edges(distance, orgs),
        "work_at": work_at,
        "working_on": working_on,
        "interested_in": interested_in_edges(interests, members),
        "colleague": colleague_edges(working_on, work_at),
    }


def organization_partnerships(working_on: DataFrame, work_at: DataFrame, distance: DataFrame) -> DataFrame:
    """Pairs of organizations whose people share projects (``org_a < org_b``), and how far apart they are.

    A project joins two organizations when two different members do. The
    smallest and largest member id of each organization in a project tell
    this, so projects are counted without pairing their members. Pairs of
    members are counted from the colleague edges, where each occurs once
    however many projects it shares.

    There are many more pairs than lines, so they are counted first and
    dealt out in parts of a bounded size.
    """
    employers = work_at.select("user_id", "organization").distinct()
    working_on = working_on.join(employers, "user_id", "left_semi")
    size = F.count(F.lit(1))
    n_pairs = working_on.groupBy("project").agg((size * (size - 1) / 2).alias("n")).agg(F.sum("n")).first()[0]
    parts = int(n_pairs or 0) // PAIRS_PER_TASK + 1

    present = (
        working_on.join(employers, "user_id")
        .groupBy("project", "organization")
        .agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi"))
    )
    one = present.select("project", F.col("organization").alias("org_a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"))
    other = present.select("project", F.col("organization").alias("org_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
    same_sole_member = F.least("lo_a", "lo_b") == F.greatest("hi_a", "hi_b")
    projects = (
        one.join(other, "project")
        .filter((F.col("org_a") < F.col("org_b")) & ~same_sole_member)
        .select("org_a", "org_b", F.lit(1).alias("_project"), F.lit(0).alias("_pair"))
    )

    of_member = employers.groupBy("user_id").agg(F.collect_list("organization").alias("_orgs"))
    first = of_member.select(F.col("user_id").alias("user_a"), F.col("_orgs").alias("_a"))
    second = of_member.select(F.col("user_id").alias("user_b"), F.col("_orgs").alias("_b"))
    # Two members who both work at both organizations meet there twice; one of the two counts.
    again = F.array_contains("_b", F.col("_first")) & F.array_contains("_a", F.col("_second"))
    members = (
        colleague_edges(working_on, work_at, parts=parts)
        .join(first, "user_a")
        .repartition(parts, "user_b")
        .join(second, "user_b")
        .select("_a", "_b", F.explode("_a").alias("_first"))
        .select("_a", "_b", "_first", F.explode("_b").alias("_second"))
        .filter((F.col("_first") < F.col("_second")) | ((F.col("_first") > F.col("_second")) & ~again))
        .select(F.least("_first", "_second").alias("org_a"), F.greatest("_first", "_second").alias("org_b"),
                F.lit(0).alias("_project"), F.lit(1).alias("_pair"))
    )
    return (
        projects.unionByName(members)
        .repartition(parts, "org_a", "org_b")
        .groupBy("org_a", "org_b")
        .agg(F.sum("_project").alias("n_projects"), F.sum("_pair").alias("n_member_pairs"))
        .join(distance.select("org_a", "org_b", "miles", "closeby"), ["org_a", "org_b"], "left")
        .select("org_a", "org_b", "n_projects", "n_member_pairs", "miles", "closeby")
    )
