"""Validation of the lookup request log.

A request names a member by a typed id and asks one of three things:
``collaborators`` (Query 1), ``trusted`` (Query 2, with an interest) or
``profile`` (Query 3). Replayed requests share a request id and are exact
copies, so one row per id is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.functions.parse import KIND_TRUSTED, normalize_kind, parse_user_ref


def parsed_requests(lookups: DataFrame) -> DataFrame:
    """One row per request id: ``request_id``, ``kind`` (trimmed, lower case), ``user_id`` (or null),
    ``interest`` (as typed), ``requested_at``."""
    return lookups.dropDuplicates(["request_id"]).select(
        "request_id",
        normalize_kind(F.col("kind")).alias("kind"),
        parse_user_ref(F.col("user_ref")).alias("user_id"),
        "interest",
        "requested_at",
    )


def seeds_of_kind(lookups: DataFrame, kind: str) -> DataFrame:
    """Distinct valid ids of the requests of one kind."""
    return (
        lookups.select(normalize_kind(F.col("kind")).alias("kind"), parse_user_ref(F.col("user_ref")).alias("user_id"))
        .filter((F.col("kind") == kind) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def trusted_requests(lookups: DataFrame) -> DataFrame:
    """Distinct (``user_id``, ``interest``) of valid trusted requests; the interest lower-cased, not trimmed."""
    return (
        lookups.select(
            normalize_kind(F.col("kind")).alias("kind"),
            parse_user_ref(F.col("user_ref")).alias("user_id"),
            F.lower(F.col("interest")).alias("interest"),
        )
        .filter((F.col("kind") == KIND_TRUSTED) & F.col("user_id").isNotNull() & F.col("interest").isNotNull())
        .select("user_id", "interest")
        .distinct()
    )
