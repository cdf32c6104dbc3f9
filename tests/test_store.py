"""Intermediate tables leave nothing behind but themselves."""

import time

from meshwork.sources.store import passing_tables, path_exists, shared_dir, stage_table


def _shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}


def test_staged_tables_free_their_shuffles(spark):
    counts = spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count()
    before = _shuffle_files(spark)
    stage_table(counts.repartition(3, "count"), "test")
    for _ in range(50):  # files go in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left


def test_passing_tables_are_deleted(spark):
    with passing_tables(spark, "test") as stage:
        table = stage(spark.range(5).toDF("k"), "numbers")
        assert table.count() == 5
        path = table.inputFiles()[0].rsplit("/", 1)[0]
        assert path_exists(spark, path)
    assert not path_exists(spark, path)
    assert path_exists(spark, shared_dir(spark))
