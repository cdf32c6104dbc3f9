"""Where jobs keep what they write, and how they replace it safely.

Every job that writes takes an explicit output folder. When a caller gives
none, the folder is taken under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster must be a shared file system
or object store. Only a local session with no such setting gets a private
scratch folder, made once per session.

Two write styles are offered:

* ``overwrite_table``: a full refresh. Re-running a job after a stop writes
  the same rows again, so the table ends up the same.
* ``write_version`` / ``read_current``: numbered snapshots under one root.
  A snapshot counts only once Spark has committed it (its ``_SUCCESS``
  marker exists), so a reader never sees a half-written table and a merge
  that reads the current snapshot never overwrites what it reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version-"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Root of the session's shared checkpoint folder, set on a local session if missing."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; jobs share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meshwork-"))
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return "/".join([shared_dir(spark), "meshwork", *parts])


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Writes started inside delete their shuffle files as soon as they end.

    Spark otherwise keeps them until the driver happens to collect its garbage,
    so a job of many steps would hold the shuffles of all of them on disk.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def stage_table(df: DataFrame, *name: str) -> DataFrame:
    """Write an intermediate result once under the shared folder and read it back.

    A job that uses one intermediate in several branches (statistics joined
    back to the rows they came from, a sort that samples its input first)
    would otherwise recompute it, scan and parse included, once per branch.
    The written table cuts the lineage, survives lost executors, and later
    scans of it prune columns and push filters into Parquet. Each call
    writes a new folder, so concurrent jobs never share one.
    """
    path = job_dir(df.sparkSession, "stage", *name, uuid.uuid4().hex)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stage_table`` for tables that only steps inside the block read; they are deleted when it ends."""
    folder = job_dir(spark, "stage", name, uuid.uuid4().hex)

    def stage(df: DataFrame, table: str) -> DataFrame:
        with shuffles_freed(spark):
            df.write.parquet(f"{folder}/{table}")
        return spark.read.parquet(f"{folder}/{table}")

    try:
        yield stage
    finally:
        delete_path(spark, folder)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of a Parquet table; returns the table as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def _versions(spark: SparkSession, root: str) -> tuple[list[int], list[int]]:
    """(all version numbers, committed version numbers) under ``root``."""
    fs, hroot = _hadoop_path(spark, root)
    if not fs.exists(hroot):
        return [], []
    every, done = [], []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if not name.startswith(_VERSION_PREFIX):
            continue
        number = int(name[len(_VERSION_PREFIX):])
        every.append(number)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(number)
    return sorted(every), sorted(done)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    _, done = _versions(spark, root)
    if not done:
        return None
    return f"{root}/{_VERSION_PREFIX}{done[-1]:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed snapshot under ``root``."""
    path = current_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot under ``root`` and return it as read back.

    Numbers never repeat, even after a stopped write, so an unfinished
    snapshot is never mistaken for a committed one.
    """
    spark = df.sparkSession
    every, _ = _versions(spark, root)
    number = (every[-1] + 1) if every else 1
    path = f"{root}/{_VERSION_PREFIX}{number:06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
