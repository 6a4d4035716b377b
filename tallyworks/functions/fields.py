"""Delimited fields with the splitting rules of Java's ``String.split``.

A line splits at every separator and trailing empty fields are dropped, except
that a line without any separator is a single field, itself, even when empty.
So ``"a,b,,"`` has two fields and ``",,"`` has none.

Fields are cut with ``substring_index`` (no regular expression, no array) and a
field count is answered with one anchored pattern, so wide lines such as log
records with a comma-rich agent string are never split completely.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sep_class(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("the field separator must be one character")
    return re.escape(sep)


def has_fields(line: Column, n: int, sep: str = ",") -> Column:
    """True when ``line`` has at least ``n`` fields (null for a null line).

    At least n fields means n-1 separators followed by some character that is
    not a separator: one anchored pattern, which measures several times faster
    than building substrings and stripping separators with ``translate``.
    """
    s = _sep_class(sep)
    if n <= 0:
        return line.isNotNull()
    if n == 1:
        # Only a line made of separators alone has no field at all.
        return ~line.rlike(f"^(?:{s})+\\z")
    return line.rlike(f"(?s)^(?:[^{s}]*{s}){{{n - 1}}}.*[^{s}]")


def has_separators(line: Column, n: int, sep: str = ",") -> Column:
    """True when ``line`` contains at least ``n`` separators (no regular expression)."""
    return F.length(F.substring_index(line, sep, n)) < F.length(line)


def field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields after dropping trailing empty ones."""
    s = _sep_class(sep)
    stripped = F.regexp_replace(line, f"(?:{s})+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None).cast("int"))
        .when(~line.contains(sep), F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.size(F.split(stripped, s, -1)))
    )


def field(line: Column, i: int, sep: str = ",") -> Column:
    """Field ``i`` (0-based), assuming the line has more than ``i`` fields."""
    if i == 0:
        return F.substring_index(line, sep, 1)
    return F.substring_index(F.substring_index(line, sep, i + 1), sep, -1)


def field_or_null(line: Column, i: int, sep: str = ",") -> Column:
    """Field ``i`` verbatim, or null when the line has no such field."""
    return F.when(has_fields(line, i + 1, sep), field(line, i, sep))


def split_first(line: Column, sep: str = ",") -> tuple[Column, Column]:
    """Key before the first separator and the rest after it ('' without one)."""
    key = F.substring_index(line, sep, 1)
    value = F.when(
        line.contains(sep), line.substr(F.length(key) + 2, F.length(line))
    ).otherwise(F.lit(""))
    return key, value
