"""Ordering and "top count levels".

A top-L report keeps every key whose count is among the L highest *distinct*
counts, with all ties: with L = 11 it can be far longer than 11 rows. Globally
this is a semi-join against the L level values, which are found by a parallel
top-L over the distinct counts and broadcast (at most L rows, whatever the data
size), so no step gathers the counted keys into one task. Per group, the
distinct counts are ranked and joined back the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LEVELS = 11


def sort_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """Ascending byte order of ``key`` (Spark's binary string order)."""
    return df.orderBy(F.col(key).asc())


def sort_by_count(df: DataFrame, count: str = "count", key: str | None = None) -> DataFrame:
    """Highest count first; ties broken by ``key`` so that output is reproducible."""
    order = [F.col(count).desc()]
    if key is not None:
        order.append(F.col(key).asc())
    return df.orderBy(*order)


def count_levels(df: DataFrame, count: str = "count", levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The ``levels`` highest distinct values of ``count`` (at most ``levels`` rows)."""
    if levels < 1:
        raise ValueError("levels must be at least 1")
    return df.select(count).distinct().orderBy(F.col(count).desc()).limit(levels)


def top_count_levels(df: DataFrame, count: str = "count", levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Rows whose ``count`` is among the ``levels`` highest distinct counts, ties kept."""
    top = count_levels(df, count, levels)
    return df.join(F.broadcast(top), on=count, how="left_semi").select(*df.columns)


def top_count_levels_per_group(
    df: DataFrame, group: list[str], count: str = "count", levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Within each ``group``, rows whose count is among that group's top ``levels`` counts."""
    if levels < 1:
        raise ValueError("levels must be at least 1")
    # Only a group's distinct counts are ranked, so its keys stay spread over all tasks.
    names = {c: f"_top_{c}" for c in [*group, count]}
    w = Window.partitionBy(*[names[g] for g in group]).orderBy(F.col(names[count]).desc())
    pairs = df.select(*[F.col(c).alias(n) for c, n in names.items()]).distinct()
    top = pairs.withColumn("_level", F.row_number().over(w)).where(F.col("_level") <= levels)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])
    return df.join(top, same, "left_semi")


def dense_rank_top(df: DataFrame, count: str = "count", levels: int = DEFAULT_LEVELS) -> DataFrame:
    """The same result as :func:`top_count_levels` by a global dense rank.

    Kept as an independent formulation for tests; it funnels all keys through
    a single partition and is not meant for large inputs.
    """
    w = Window.orderBy(F.col(count).desc())
    return df.withColumn("_level", F.dense_rank().over(w)).where(F.col("_level") <= levels).drop("_level")
