"""Tokenizers and line parsers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: runs of characters other than ASCII letters, digits and underscore.
NON_WORD = "[^A-Za-z0-9_]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def words(line) -> Column:
    """Lower-cased words: Unicode lower-casing, then split on non-word runs; no empties."""
    parts = F.split(F.lower(_c(line)), NON_WORD, -1)
    return F.filter(parts, lambda t: t != "")


def space_tokens(line) -> Column:
    """Split on single spaces keeping case; trailing empty tokens are removed.

    An empty line gives one empty token and a line of only spaces gives none.
    """
    c = _c(line)
    stripped = F.regexp_replace(c, r" +\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def raw_tokens(line) -> Column:
    """Split on non-word runs keeping case; trailing empty tokens are removed.

    A leading separator gives a leading empty token, an empty line one empty
    token, and a line of only separators none.
    """
    c = _c(line)
    stripped = F.regexp_replace(c, NON_WORD + r"\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, NON_WORD, -1)))


def trim_control(col) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces, tabs, newlines)."""
    return F.regexp_replace(_c(col), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
