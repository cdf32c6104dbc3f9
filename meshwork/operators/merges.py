"""Keyed merges of feed lines into one row per key.

Each merge takes the change rows and, optionally, a base table of the same
shape as its own output, and returns the merged table. The order of lines is
the ``order`` column (the feed's ``seq``), never the physical row order, so a
merge gives the same answer however the rows are partitioned.

* ``insert_if_absent``: the first line per key wins; existing keys stay.
* ``upsert_latest``: the last line per key sets the values; new keys are added.
* ``set_accumulate``: values gather into a sorted set per key.
* ``map_accumulate``: entries gather into a map per key; per map key, the
  last line's value wins; lines with a null value are ignored.
* ``list_append``: values gather in line order, repeats kept.

All of them aggregate with map-side partial aggregation before the shuffle
on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keep_by(rows: DataFrame, key: str, order: str, values: Sequence[str], pick) -> DataFrame:
    packed = F.struct(*[F.col(v) for v in values], F.col(order).alias(order))
    return rows.groupBy(key).agg(pick(packed, F.col(order)).alias("_row")).select(
        key, *[F.col(f"_row.{v}").alias(v) for v in values], F.col(f"_row.{order}").alias(order)
    )


def insert_if_absent(
    rows: DataFrame, key: str, order: str, values: Sequence[str], base: DataFrame | None = None
) -> DataFrame:
    """First line per key wins. ``base`` keys are kept as they are."""
    first = _keep_by(rows, key, order, values, F.min_by)
    if base is None:
        return first
    return base.unionByName(first.join(base.select(key), key, "left_anti"))


def upsert_latest(
    rows: DataFrame, key: str, order: str, values: Sequence[str], base: DataFrame | None = None
) -> DataFrame:
    """Last line per key sets the values; with ``base``, a later line replaces a base row."""
    cols = [key, *values, order]
    combined = rows.select(*cols) if base is None else rows.select(*cols).unionByName(base.select(*cols))
    return _keep_by(combined, key, order, values, F.max_by)


def set_accumulate(
    rows: DataFrame, key: str, value: str, out: str | None = None, base: DataFrame | None = None
) -> DataFrame:
    """Distinct values per key, sorted by code point, as ``out`` (default ``value + 's'``)."""
    out = out or f"{value}s"
    values = rows.select(key, F.col(value))
    if base is not None:
        values = values.unionByName(base.select(key, F.explode(out).alias(value)))
    return values.groupBy(key).agg(F.array_sort(F.collect_set(value)).alias(out))


def latest_entries(rows: DataFrame, key: str, map_key: str, value: str, order: str) -> DataFrame:
    """One row per (key, map key): the value and order of the last line with a non-null value."""
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(key, map_key)
        .agg(F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), F.col(order)).alias("_e"))
        .select(key, map_key, F.col("_e.v").alias(value), F.col("_e.o").alias(order))
    )


def entries_to_map(entries: DataFrame, key: str, map_key: str, value: str, out: str) -> DataFrame:
    """Collect one row per (key, map key) into a map per key, entries sorted by map key."""
    return entries.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(map_key), F.col(value))))).alias(out)
    )


def map_accumulate(
    rows: DataFrame,
    key: str,
    map_key: str,
    value: str,
    order: str,
    out: str,
    base_entries: DataFrame | None = None,
) -> DataFrame:
    """Map per key of map key to the last stated non-null value.

    ``base_entries`` are earlier (key, map key, value, order) rows, such as
    the entries kept from a previous merge; they compete with the new lines
    by ``order``.
    """
    cols = [key, map_key, value, order]
    lines = rows.select(*cols)
    if base_entries is not None:
        lines = lines.unionByName(base_entries.select(*cols))
    return entries_to_map(latest_entries(lines, key, map_key, value, order), key, map_key, value, out)


def list_append(
    rows: DataFrame, key: str, value: str, order: str, out: str, base: DataFrame | None = None
) -> DataFrame:
    """Values per key in line order, repeats kept; lines sharing one ``order`` are one line.

    With ``base`` (key, ``out``), the new values are appended after the
    base list.
    """
    lines = rows.select(key, order, value).dropDuplicates([key, order])
    appended = lines.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
            lambda e: e["v"],
        ).alias(out)
    )
    if base is None:
        return appended
    return (
        base.select(key, F.col(out).alias("_old"))
        .join(appended, key, "full")
        .select(
            key,
            F.concat(
                F.coalesce(F.col("_old"), F.array().cast("array<string>")),
                F.coalesce(F.col(out), F.array().cast("array<string>")),
            ).alias(out),
        )
    )
