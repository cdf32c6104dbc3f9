"""Rule-based labelling and counting of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Divisibility rules in the order they are tried: (label, divisors that must all divide).
DIVISIBILITY_RULES: tuple[tuple[int, tuple[int, ...]], ...] = ((15, (3, 5)), (5, (5,)), (3, (3,)))


def first_matching_label(rules: Sequence[tuple[object, Column]]) -> Column:
    """The label of the first rule whose condition holds, else null."""
    expr = None
    for label, condition in rules:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return expr


def divisibility_rules(value: Column, rules=DIVISIBILITY_RULES) -> list[tuple[object, Column]]:
    out = []
    for label, divisors in rules:
        cond = None
        for d in divisors:
            test = (value % F.lit(d)) == 0
            cond = test if cond is None else cond & test
        out.append((label, cond))
    return out


def bucket_counts(df: DataFrame, rules: Sequence[tuple[object, Column]], name: str = "bucket") -> DataFrame:
    """Label each row by its first matching rule, drop unmatched rows, count per label."""
    return (
        df.select(first_matching_label(rules).alias(name))
        .filter(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("n"))
    )
