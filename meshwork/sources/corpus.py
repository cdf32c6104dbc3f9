"""Readers and writers for corpus lines and similarity rankings.

A corpus line is ``<doc id> <text>``: the id ends at the first space. Lines
can come from text files in a folder (any Hadoop file system URI, local or
an object store, with credentials from the Spark configuration) or from a
Parquet table with a ``line`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position
from meshwork.sources.feeds import read_feed


def read_corpus_text(spark: SparkSession, path: str) -> DataFrame:
    """Corpus lines from text files under ``path``: columns ``shard`` (file) and ``line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("shard"), F.col("value").alias("line")
    )


def read_corpus_table(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines from the ``abstract_lines`` table of a feed folder."""
    return read_feed(spark, root, "abstract_lines")


def write_corpus_text(lines: DataFrame, path: str) -> None:
    """Write corpus lines as text files, one file per shard where possible."""
    lines.repartition("shard").select("line").write.mode("overwrite").text(path)


def ranking_lines(ranking: DataFrame, rank_col: str = "rank") -> DataFrame:
    """One text line per ranked row: ``term<TAB>similarity``, plus the rank to order by."""
    return ranking.select(
        F.col(rank_col),
        F.concat_ws("\t", F.col("term"), F.col("similarity").cast("string")).alias("value"),
    )


def write_ranking(ranking: DataFrame, path: str, rank_col: str = "rank") -> None:
    """Save a ranking as text, one line per row, in rank order.

    The rows are range-partitioned by rank and each partition is written by
    its own task, so no single task holds the whole ranking. Part files are
    named by partition number, so reading them in name order gives the
    lines in rank order (``read_ranking_lines``).
    """
    ranking_lines(ranking, rank_col).orderBy(rank_col).select("value").write.mode("overwrite").text(path)


def read_ranking_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a saved ranking with their ``position`` (1, 2, ...) in rank order."""
    files = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    return with_position(files, ["_file", "_block", "_row"]).select("position", "value")
