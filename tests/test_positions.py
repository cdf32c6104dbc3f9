"""Positions over a sort that has many output partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meshwork.functions.positions import with_position

_MANY_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def many_partitions(spark):
    before = {k: spark.conf.get(k) for k in _MANY_PARTITIONS}
    for k, v in _MANY_PARTITIONS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_every_row_gets_its_own_position(spark, many_partitions):
    n = 20_000
    rows = spark.range(0, n, 1, 12).select(
        ((F.col("id") * 7919) % n).alias("key"), F.concat(F.lit("payload "), F.col("id")).alias("payload")
    )
    got = with_position(rows, ["key"]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, n + 1))
    assert [r["key"] for r in got] == list(range(n))


def test_start_and_empty_input(spark):
    rows = spark.createDataFrame([(3,), (1,), (2,)], "key int")
    assert [tuple(r) for r in with_position(rows, ["key"], "at", start=0).orderBy("at").collect()] == [
        (1, 0), (2, 1), (3, 2)]
    assert with_position(rows.limit(0), ["key"]).count() == 0
