"""Consecutive 1, 2, 3, ... positions over a globally sorted DataFrame.

A ``row_number()`` window without ``partitionBy`` moves every row into one
task. Reports that number their rows in a global order instead sort with a
range-partitioned ``orderBy`` and derive each row's position from two
pieces that are cheap to get:

* inside a partition, ``monotonically_increasing_id()`` counts rows in
  order, starting at ``partition_id << 33``;
* the start of each partition is the number of rows in all earlier
  partitions, a table with one row per partition (small by construction,
  so it is safe to broadcast).

The sorted rows are written once with these two tags as stored columns, and
both pieces are read from that table. Sorting twice instead would not do: a
range sort picks its bounds anew for every plan, so the tags of one sort do
not fit the partition sizes of another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshwork.sources.store import stage_table

_PART = "_position_part"
_ROW = "_position_row"


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the row's position in ``order``, counting from ``start``.

    ``order`` must decide every pair of rows for the numbering to be unique
    up to rows that are equal in every ordering column.
    """
    ordered = stage_table(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias(_PART),
            F.monotonically_increasing_id().alias(_ROW),
        ),
        "positions",
    )
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    local = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .select(
            *df.columns,
            (F.coalesce(F.col("_before"), F.lit(0)) + local + F.lit(start)).cast("long").alias(name),
        )
    )
