"""What the collaboration graph holds around each member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.operators.recommend import close_pairs


def _names(column: str) -> Column:
    return F.array_sort(F.collect_set(column))


def member_surroundings(
    person: DataFrame, work_at: DataFrame, distance: DataFrame, working_on: DataFrame, interested_in: DataFrame, colleague: DataFrame
) -> DataFrame:
    """One row per member: employers, organizations close to these, projects, interest levels and number of colleagues."""
    employers = work_at.select("user_id", "organization").distinct()
    close = employers.join(close_pairs(distance), F.col("organization") == F.col("from_org")).select(
        "user_id", F.col("to_org").alias("organization")).join(employers, ["user_id", "organization"], "left_anti")
    level = F.struct("interest", "level")
    ends = colleague.select(F.col("user_a").alias("user_id")).unionByName(colleague.select(F.col("user_b").alias("user_id")))
    out = person.select("user_id").distinct()
    for part in (
        employers.groupBy("user_id").agg(_names("organization").alias("organizations")),
        close.groupBy("user_id").agg(_names("organization").alias("close_organizations")),
        working_on.groupBy("user_id").agg(_names("project").alias("projects")),
        interested_in.groupBy("user_id").agg(F.map_from_entries(F.array_sort(F.collect_list(level))).alias("interests")),
        ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_colleagues")),
    ):
        out = out.join(part, "user_id", "left")
    none = F.array().cast("array<string>")
    return out.select(
        "user_id", *[F.coalesce(c, none).alias(c) for c in ("organizations", "close_organizations", "projects")],
        F.coalesce("interests", F.create_map().cast("map<string,int>")).alias("interests"), F.coalesce("n_colleagues", F.lit(0)).cast("long").alias("n_colleagues"))
