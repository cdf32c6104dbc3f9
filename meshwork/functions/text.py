"""Column expressions for corpus lines and tokens.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# A token is a maximal run of any other characters; case and punctuation stay.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"

# Prefixes that mark the tagged terms the similarity job works on.
ENTITY_PREFIXES = ("gene_", "disease_")


def line_doc_id(line: Column) -> Column:
    """Text before the first U+0020 space; the whole line if it has none."""
    return F.split(line, " ", 2).getItem(0)


def line_body(line: Column) -> Column:
    """Text after the first U+0020 space; null if the line has none."""
    return F.get(F.split(line, " ", 2), 1)


def tokens(text: Column) -> Column:
    """Array of the whitespace-separated tokens of ``text`` (empty for null).

    Splitting at runs of white space leaves an empty piece where the text
    starts or ends with white space; dropping empty pieces leaves exactly
    the maximal non-white-space runs.
    """
    pieces = F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def starts_with_any(term: Column, prefixes: Sequence[str]) -> Column:
    """Case-sensitive prefix test; a literal prefix, not a LIKE pattern."""
    test = F.lit(False)
    for prefix in prefixes:
        test = test | term.startswith(prefix)
    return test


def kept_tokens(text: Column, prefixes: Sequence[str] = ENTITY_PREFIXES) -> Column:
    """Tokens of ``text`` that start with one of ``prefixes``.

    Filtering the array before it is exploded keeps the untagged majority
    of tokens from ever becoming rows.
    """
    if any(p == "" for p in prefixes):
        return F.filter(tokens(text), lambda t: starts_with_any(t, prefixes))
    # A non-empty prefix never matches the empty pieces, so one filter does both.
    pieces = F.filter(F.split(text, WHITESPACE_RUN), lambda t: starts_with_any(t, prefixes))
    return F.coalesce(pieces, F.array().cast("array<string>"))
