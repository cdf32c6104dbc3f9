"""Column expressions that validate typed-in values from feeds and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits, optionally followed by a point and more digits. The
# end anchor is \z: Java's $ would also accept a final line break ("12\n").
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# One or more ASCII digits, and nothing after them.
DIGITS_PATTERN = r"^[0-9]+\z"

# Request kinds the lookup entry point dispatches.
KIND_COLLABORATORS = "collaborators"
KIND_TRUSTED = "trusted"
KIND_PROFILE = "profile"
REQUEST_KINDS = (KIND_COLLABORATORS, KIND_TRUSTED, KIND_PROFILE)

# Distance at or under which two organizations are close, in miles.
CLOSE_MILES = 10.0


def space_trim(text: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(text)


def parse_miles(text: Column) -> Column:
    """Distance as typed to a double: space-trimmed decimal digits, else null."""
    trimmed = space_trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def is_decimal(text: Column) -> Column:
    """True when ``text`` space-trimmed is digits optionally followed by a point and digits."""
    return F.coalesce(space_trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_user_ref(text: Column) -> Column:
    """A typed member id: space-trimmed ASCII digits (leading zeros allowed) that fit a bigint."""
    trimmed = space_trim(text)
    return F.when(trimmed.rlike(DIGITS_PATTERN), trimmed.try_cast("bigint"))


def normalize_kind(text: Column) -> Column:
    return F.lower(space_trim(text))


def closeby(miles: Column, limit: float = CLOSE_MILES) -> Column:
    """True within ``limit`` miles inclusive; a missing distance is not close."""
    return F.coalesce(miles <= F.lit(limit), F.lit(False))
