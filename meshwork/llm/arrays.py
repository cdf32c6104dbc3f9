"""Built-in column expressions over arrays of words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a lambda."""
    return F.transform(F.array(value), use)[0]


def window_hashes(words: Column, n: int) -> Column:
    """64-bit hash of every run of ``n`` words, in order; none for fewer words.

    Reads single elements, since ``slice`` would copy the whole array for each window.
    """
    def grams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - n)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]))

    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) < n, none).otherwise(bind(F.transform(words, lambda w: F.xxhash64(w)), grams))
