"""Explicit schemas and readers for the people-network feeds and the request log.

A feed folder holds one Parquet table per feed, named ``<feed>.parquet``.
Nothing is inferred: every read applies the schema below, so a feed with a
missing or retyped column fails at read time instead of producing wrong
joins later.

``seq`` is the line's position in its feed. First-wins and last-wins rules
are always decided by ``seq``, never by the physical order of rows.

Headered comma-separated files in the original loader layout can be read
with ``read_feed_csv``; a strict read rejects malformed numbers, a lenient
one turns them into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.functions.parse import parse_miles
from meshwork.functions.positions import with_position
from meshwork.sources.store import stage_table

FEED_SCHEMAS: dict[str, T.StructType] = {
    "members": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]),
    "employment": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("organization", T.StringType()),
        T.StructField("organization_type", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]),
    "user_projects": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]),
    "user_skills": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("skill", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]),
    "user_interests": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("interest", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]),
    "org_distance": T.StructType([
        T.StructField("org1", T.StringType()),
        T.StructField("org2", T.StringType()),
        T.StructField("miles", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]),
    "acquaintances": T.StructType([
        T.StructField("src_user_id", T.LongType()),
        T.StructField("dst_user_id", T.LongType()),
        T.StructField("since", T.IntegerType()),
    ]),
    "lookups": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_ref", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("interest", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "abstract_lines": T.StructType([
        T.StructField("shard", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
}

# The five feeds that make up a user profile, in the order the loader applies them.
PROFILE_FEEDS = ("members", "employment", "user_projects", "user_skills", "user_interests")


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table from a feed folder with its explicit schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))


def read_feeds(spark: SparkSession, root: str, names=PROFILE_FEEDS) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name) for name in names}


# Column names and types of the headered comma-separated feed files, by position.
CSV_LAYOUTS: dict[str, list[tuple[str, T.DataType]]] = {
    "members": [("user_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType())],
    "employment": [("user_id", T.LongType()), ("organization", T.StringType()),
                   ("organization_type", T.StringType())],
    "user_projects": [("user_id", T.LongType()), ("project", T.StringType())],
    "user_skills": [("user_id", T.LongType()), ("skill", T.StringType()), ("level", T.IntegerType())],
    "user_interests": [("user_id", T.LongType()), ("interest", T.StringType()), ("level", T.IntegerType())],
    "org_distance": [("org1", T.StringType()), ("org2", T.StringType()), ("miles", T.DoubleType())],
}


# File name and header line of each feed's comma-separated file, as the loader expects them.
CSV_FILES: dict[str, tuple[str, str]] = {
    "members": ("names.csv", "User_id, first name, last name"),
    "employment": ("orgs.csv", "User_id, organization, organization type"),
    "user_projects": ("projects.csv", "User_id, Project"),
    "user_skills": ("skills.csv", "User_id, Skill, Skill level"),
    "user_interests": ("interests.csv", "User_id, Interest, Interest level"),
    "org_distance": ("distance.csv", "Organization 1, Organization 2, Distance"),
}


def csv_field(value: Column) -> Column:
    """One comma-separated field: empty for null; quoted, with quotes doubled, when it holds
    a comma, a double quote or a line break; otherwise as is."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def feed_csv_lines(df: DataFrame, feed: str) -> DataFrame:
    """(``position``, ``line``): the feed's header at 0, then one line per row in seq order.

    Fields are taken by position in the layout ``read_feed_csv`` reads, so
    writing the lines and reading them back gives the rows again (a missing
    text field reads back as empty). Replayed rows are written again.
    """
    fields = [csv_field(F.col(name)) for name, _ in CSV_LAYOUTS[feed]]
    body = with_position(df.select("seq", F.concat_ws(",", *fields).alias("line")), ["seq"]).select(
        "position", "line"
    )
    header = df.sparkSession.createDataFrame([(0, CSV_FILES[feed][1])], "position bigint, line string")
    return header.unionByName(body)


def write_feed_csv(df: DataFrame, feed: str, path: str, lines_per_file: int | None = None) -> DataFrame:
    """Write a feed as headered comma-separated text under ``path``; returns the lines.

    Without ``lines_per_file`` one task writes the feed as one file. With it,
    each run of so many lines becomes a file of its own, header included, in
    a folder ``part=0000000000``, ``part=0000000001``, ...; tasks write them in
    parallel, and ``read_feed_csv`` reads them back in order. The numbered
    lines are staged once, so the files and the returned lines come from one
    sort.
    """
    lines = stage_table(feed_csv_lines(df, feed), "csv_lines", feed)
    if lines_per_file is None:
        lines.orderBy("position").coalesce(1).select("line").write.mode("overwrite").text(path)
        return lines
    files = max(1, -(-(lines.count() - 1) // lines_per_file))
    body = lines.filter("position > 0").withColumn("number", F.expr(f"(position - 1) div {lines_per_file}"))
    headers = df.sparkSession.range(files).select(
        F.lit(0).cast("long").alias("position"), F.lit(CSV_FILES[feed][1]).alias("line"), F.col("id").alias("number"))
    (
        body.unionByName(headers)
        .withColumn("part", F.lpad(F.col("number").cast("string"), 10, "0"))
        .repartition(files, "part").sortWithinPartitions("part", "position")
        .select("part", "line").write.mode("overwrite").partitionBy("part").text(path)
    )
    return lines


def _numeric(raw: Column, dtype: T.DataType, lenient: bool) -> Column:
    if lenient:
        return parse_miles(raw) if isinstance(dtype, T.DoubleType) else raw.try_cast(dtype)
    # A strict read raises on a missing number and on one that does not parse.
    return F.when(raw.isNull(), F.raise_error(F.lit("missing number in a strict feed read"))).otherwise(
        raw.cast(dtype)
    )


def read_feed_csv(
    spark: SparkSession, path: str, feed: str, lenient: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read a headered comma-separated feed by position and number its lines.

    Columns are taken by position and the header line is skipped. ``seq`` is
    the line's position over the files in path order, so first-wins and
    last-wins rules see the file order. Text fields keep their white space;
    an empty text field reads as ``''``. With ``lenient=False`` a number that
    does not parse fails the job; with ``lenient=True`` it becomes null.
    ``multi_line`` reads quoted fields that hold line breaks. Each file is then
    read by one task, so large feeds should come as several files.
    """
    layout = CSV_LAYOUTS[feed]
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(layout))])
    raw = (
        spark.read.schema(raw_schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("lineSep", "\n")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    columns = []
    for i, (name, dtype) in enumerate(layout):
        value = F.col(f"_c{i}")
        if isinstance(dtype, T.StringType):
            columns.append(F.coalesce(value, F.lit("")).alias(name))
        else:
            columns.append(_numeric(value, dtype, lenient).alias(name))
    numbered = with_position(raw, ["_file", "_block", "_row"], name="seq")
    return numbered.select(*columns, "seq")


def read_lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, "lookups")
