"""Line clean-up and the three tokenizers, as Spark column expressions.

The tokenizers return arrays of words; callers explode them (with positions
where needed). All of them run inside whole-stage code generation: no Python
touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# Word separators of the whitespace tokenizer: space, tab, line feed, carriage
# return and form feed. Vertical tab and no-break space are word characters.
WHITESPACE_WORD = r"[^ \t\n\r\f]+"

# Characters that survive normalization; everything else becomes a space.
NORMALIZED_WORD = "[a-z0-9_]+"
NON_WORD_CHAR = "[^a-z0-9_]"


def clean_line(line: Column, offset: Column | None = None) -> Column:
    """Drop a byte-order mark opening a file and one trailing carriage return.

    The mark only counts at byte offset 0; pass the offset column to apply that
    rule, or None when the reader has already removed marks.
    """
    cleaned = line
    if offset is not None:
        cleaned = F.when(
            (offset == 0) & cleaned.startswith(BYTE_ORDER_MARK),
            F.substring(cleaned, 2, F.length(cleaned)),
        ).otherwise(cleaned)
    return F.when(
        cleaned.endswith("\r"), cleaned.substr(F.lit(1), F.length(cleaned) - 1)
    ).otherwise(cleaned)


def whitespace_words(line: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_WORD), 0)


def space_words(line: Column) -> Column:
    """Split at every single space, keeping leading and inner empty words.

    An empty line is one empty word, a line of only spaces has none, and
    trailing spaces never make words (the rules of Java's ``split(" ")``).
    """
    trimmed = F.rtrim(line)  # Spark's rtrim removes U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def normalize_text(line: Column) -> Column:
    """Unicode lower-case, then blank every character outside a-z, 0-9 and _."""
    return F.regexp_replace(F.lower(line), NON_WORD_CHAR, " ")


def normalized_words(line: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(line), F.lit(NORMALIZED_WORD), 0)


TOKENIZERS = {
    "whitespace": whitespace_words,
    "space": space_words,
    "normalized": normalized_words,
}


def tokenizer(name: str):
    """Look up a tokenizer by name: whitespace, space or normalized."""
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; expected one of {sorted(TOKENIZERS)}") from None
