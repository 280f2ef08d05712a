"""Text helpers: blank tests, trimming and ASCII-only case changes.

All are plain Spark column expressions, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.vocab import ASCII_LOWER, ASCII_UPPER, unicode_whitespace


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or consists only of space characters."""
    return trim_spaces(F.coalesce(col(c), F.lit(""))) == ""


def ascii_upper(c: str | Column) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(col(c), ASCII_LOWER, ASCII_UPPER)


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(col(c), ASCII_UPPER, ASCII_LOWER)


def strip_whitespace(c: str | Column) -> Column:
    """Strip any Unicode white space (tabs and newlines included) from both ends."""
    return F.btrim(col(c), F.lit(unicode_whitespace()))


def null_if_token(c: str | Column, tokens: Iterable[str]) -> Column:
    """NULL when the value equals one of ``tokens`` (case-sensitive), else the value."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def lookup(key: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map ``key`` through a constant dictionary; unmatched or NULL keys give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if default is None else F.coalesce(found, F.lit(default))
