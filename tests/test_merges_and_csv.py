"""Keyed merges applied in two batches equal one merge; CSV feeds survive a write and read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meshwork.operators import merges
from meshwork.plans import network
from meshwork.sources.feeds import read_feed, read_feed_csv


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def halves(df):
    middle = df.agg(F.median("seq").alias("m")).first()["m"]
    return df.filter(F.col("seq") <= middle), df.filter(F.col("seq") > middle)


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    root = os.path.join(data_root, "odd")
    return {n: read_feed(spark, root, n) for n in ("members", "employment", "user_projects", "user_interests")}


def test_insert_if_absent_in_two_batches(feeds):
    early, late = halves(feeds["members"])
    cols = ["first_name", "last_name"]
    once = merges.insert_if_absent(feeds["members"], "user_id", "seq", cols)
    base = merges.insert_if_absent(early, "user_id", "seq", cols)
    twice = merges.insert_if_absent(late, "user_id", "seq", cols, base=base)
    assert rows(twice, "user_id", "first_name", "last_name", "seq") == rows(
        once, "user_id", "first_name", "last_name", "seq"
    )


def test_upsert_latest_in_two_batches(feeds):
    early, late = halves(feeds["employment"])
    cols = ["organization", "organization_type"]
    once = merges.upsert_latest(feeds["employment"], "user_id", "seq", cols)
    base = merges.upsert_latest(early, "user_id", "seq", cols)
    twice = merges.upsert_latest(late, "user_id", "seq", cols, base=base)
    keys = ("user_id", "organization", "organization_type", "seq")
    assert rows(twice, *keys) == rows(once, *keys)


def test_set_accumulate_in_two_batches(feeds):
    early, late = halves(feeds["user_projects"])
    once = merges.set_accumulate(feeds["user_projects"], "user_id", "project")
    twice = merges.set_accumulate(late, "user_id", "project",
                                  base=merges.set_accumulate(early, "user_id", "project"))
    assert rows(twice, "user_id", "projects") == rows(once, "user_id", "projects")


def test_map_accumulate_in_two_batches(feeds):
    early, late = halves(feeds["user_interests"])
    once = merges.map_accumulate(feeds["user_interests"], "user_id", "interest", "level", "seq", "interests")
    kept = merges.latest_entries(early, "user_id", "interest", "level", "seq")
    twice = merges.map_accumulate(late, "user_id", "interest", "level", "seq", "interests", base_entries=kept)
    as_dicts = lambda df: sorted((r["user_id"], sorted(r["interests"].items())) for r in df.collect())
    assert as_dicts(twice) == as_dicts(once)


def test_list_append_in_two_batches(feeds):
    early, late = halves(feeds["user_interests"])
    once = merges.list_append(feeds["user_interests"], "user_id", "interest", "seq", "history")
    base = merges.list_append(early, "user_id", "interest", "seq", "history")
    twice = merges.list_append(late, "user_id", "interest", "seq", "history", base=base)
    assert rows(twice, "user_id", "history") == rows(once, "user_id", "history")


def test_names_csv_round_trip(spark, tmp_path):
    # Made-up names with commas, quotes, padding, empty and missing parts.
    members = spark.createDataFrame(
        [(1, "Ann", "Lee", 1), (2, 'Bo "B"', "Ray, Jr.", 2), (3, " Cy ", "", 3), (4, None, "Orr", 4),
         (5, "Élodie", None, 5), (1, "Ann", "Lee-Smith", 6)],
        "user_id bigint, first_name string, last_name string, seq bigint",
    )
    path = str(tmp_path / "names")
    network.names_lines(members).orderBy("position").coalesce(1).select("line").write.text(path)
    back = read_feed_csv(spark, path, "members")
    expected = [(u, f or "", last or "", s) for u, f, last, s in rows(members, "user_id", "first_name", "last_name", "seq")]
    assert rows(back, "user_id", "first_name", "last_name", "seq") == sorted(expected, key=repr)


def test_distance_csv_lenient_and_strict(spark, tmp_path):
    # Made-up distances as typed: a decimal, a unit, a comma decimal and an empty value.
    path = tmp_path / "distance.csv"
    path.write_text("Organization 1,Organization 2,Distance\nAcme,Bolt,4\nAcme,Core,9.5\nBolt,Core,12 mi\n"
                    "Core,Dune,\"9,5\"\nAcme,Dune,\n")
    lenient = read_feed_csv(spark, str(path), "org_distance", lenient=True)
    assert rows(lenient, "org1", "org2", "miles", "seq") == sorted([
        ("Acme", "Bolt", 4.0, 1), ("Acme", "Core", 9.5, 2), ("Bolt", "Core", None, 3),
        ("Core", "Dune", None, 4), ("Acme", "Dune", None, 5),
    ], key=repr)
    with pytest.raises(Exception):
        read_feed_csv(spark, str(path), "org_distance", lenient=False).collect()


@pytest.mark.parametrize("feed", ["members", "employment", "user_projects", "user_skills", "user_interests",
                                  "org_distance"])
def test_every_feed_csv_round_trip(spark, data_root, tmp_path, feed):
    from meshwork.sources.feeds import CSV_LAYOUTS, write_feed_csv

    table = read_feed(spark, os.path.join(data_root, "odd"), feed)
    path = str(tmp_path / feed)
    write_feed_csv(table, feed, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    back = read_feed_csv(spark, path, feed, lenient=True)
    layout = CSV_LAYOUTS[feed]
    names = [n for n, _ in layout]
    texts = {n for n, t in layout if t.simpleString() == "string"}
    # The distance feed keeps miles as typed text; read back leniently it is a number or null.
    if feed == "org_distance":
        table = table.withColumn("miles", F.col("miles").try_cast("double"))
        texts.discard("miles")
    # The file keeps the lines in seq order; the reader numbers them 1, 2, ... by position.
    expected = [tuple(("" if v is None else v) if n in texts else v for n, v in zip(names, r))
                for r in table.orderBy("seq").select(*names).collect()]
    got = [tuple(r) for r in back.orderBy("seq").select(*names).collect()]
    assert got == expected
    assert [r["seq"] for r in back.orderBy("seq").collect()] == list(range(1, len(expected) + 1))
