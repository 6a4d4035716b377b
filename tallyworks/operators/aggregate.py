"""Counting and list building.

Every aggregate is a Spark ``groupBy`` and so plans as a partial aggregate in
each map task, one hash exchange of partial results and a final aggregate:
a hot key costs one partial row per task, never a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (or per combination of keys) as a bigint ``count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_source(df: DataFrame, key: str = "ip", source: str = "file_name", name: str = "count") -> DataFrame:
    """Rows per (source file, key)."""
    return count_by_key(df, source, key, name=name)


def merge_counts(df: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """Sum partial counts per key (zero and negative counts included)."""
    return df.groupBy(key).agg(F.sum(count).cast("bigint").alias(count))


def posting_lists(
    pairs: DataFrame, group: str = "value", item: str = "key", name: str = "keys"
) -> DataFrame:
    """For each ``group`` value, its non-empty ``item`` values sorted by bytes, duplicates kept.

    A group whose items are all empty gets an empty list. Each list is one row;
    :func:`item_multiplicities` has the same content in many rows.
    """
    listed = F.sort_array(F.collect_list(F.when(F.col(item) != "", F.col(item))))
    return pairs.groupBy(group).agg(listed.alias(name))


def item_multiplicities(pairs: DataFrame, group: str = "value", item: str = "key", name: str = "multiplicity") -> DataFrame:
    """How often each ``group`` value comes with each non-empty ``item``, one row for each two."""
    return pairs.where(F.col(item) != "").groupBy(group, item).agg(F.count(F.lit(1)).alias(name))


def joined_lists(lists: DataFrame, column: str = "keys", sep: str = ",") -> DataFrame:
    """Join a list column into one string; an empty list gives ''."""
    return lists.withColumn(column, F.array_join(F.col(column), sep))


def count_non_empty(
    pairs: DataFrame, group: str = "value", item: str = "key", name: str = "count"
) -> DataFrame:
    """Per ``group`` value, the number of its rows whose ``item`` is non-empty."""
    return pairs.groupBy(group).agg(
        F.count(F.when(F.col(item) != "", F.lit(1))).alias(name)
    )
