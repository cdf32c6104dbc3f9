"""Typed-in ids and distances: only exact digit strings count."""

from __future__ import annotations

from pyspark.sql import functions as F

from meshwork.functions.parse import closeby, is_decimal, parse_miles, parse_user_ref


def test_user_refs(spark):
    # Made-up ids as a user might type them.
    typed = ["12", " 0012 ", "12\n", "\t12", "12.0", "-17", "abc", "", None, "99999999999999999999", "١٢"]
    df = spark.createDataFrame([(t,) for t in typed], "t string")
    got = [r["id"] for r in df.select(parse_user_ref(F.col("t")).alias("id")).collect()]
    assert got == [12, 12, None, None, None, None, None, None, None, None, None]


def test_miles(spark):
    # Made-up distances as typed in the distance feed.
    typed = ["4", " 9.5 ", "10", "10.0001", "12 mi", "9,5", "n/a", "", None, "7\n", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in typed], "t string")
    rows = df.select(
        parse_miles(F.col("t")).alias("m"), is_decimal(F.col("t")).alias("ok"),
        closeby(parse_miles(F.col("t"))).alias("close"),
    ).collect()
    assert [r["m"] for r in rows] == [4.0, 9.5, 10.0, 10.0001, None, None, None, None, None, None, None, None]
    assert [r["ok"] for r in rows] == [True, True, True, True] + [False] * 8
    assert [r["close"] for r in rows] == [True, True, True] + [False] * 9
