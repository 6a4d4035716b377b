"""Inverted index over ``key,value`` lines: which keys point to each value.

The posting list of a value is one output row by definition, so its task has
to hold that row; everything before it is spread out. Repeated (value, key)
pairs are collapsed map-side, so a value cited by a third of all pairs ships
only its distinct citing keys with their multiplicities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.aggregate import count_non_empty, joined_lists, posting_lists
from tallyworks.operators.ranking import DEFAULT_LEVELS, sort_by_count, sort_by_key, top_count_levels
from tallyworks.sinks.text import write_lines
from tallyworks.sources.lines import read_lines
from tallyworks.sources.pairs import parse_pairs


def posting_list_index(pairs: DataFrame) -> DataFrame:
    """(value, keys array<string>): non-empty keys sorted by bytes, duplicates kept."""
    return posting_lists(pairs.select("key", "value"), group="value", item="key", name="keys")


def inverted_index(pairs: DataFrame, sep: str = ",") -> DataFrame:
    """(value, keys): the posting list joined with ``sep``; '' when it is empty."""
    return joined_lists(posting_list_index(pairs), "keys", sep)


def citation_counts(pairs: DataFrame) -> DataFrame:
    """(value, count): pairs with a non-empty key, per value."""
    return count_non_empty(pairs.select("key", "value"), group="value", item="key", name="count")


def top_cited(pairs: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """(value, count) for values among the ``levels`` highest citation counts."""
    return top_count_levels(citation_counts(pairs), "count", levels)


# File-to-file entry points -------------------------------------------------


def run_inverted_index(
    spark: SparkSession, input_path: str, output_path: str, sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """Write ``value<TAB>keys`` lines in byte order of value; fails if the output exists."""
    index = sort_by_key(inverted_index(parse_pairs(read_lines(spark, input_path))), "value")
    write_lines(index, output_path, "value", "keys", sep=sep, mode=mode)


def run_top_cited(
    spark: SparkSession, input_path: str, output_path: str, levels: int = DEFAULT_LEVELS, mode: str = "overwrite"
) -> None:
    """Write ``value,count`` lines of the most cited values, highest count first."""
    top = sort_by_count(top_cited(parse_pairs(read_lines(spark, input_path)), levels), "count", "value")
    write_lines(top, output_path, "value", "count", sep=",", mode=mode)
