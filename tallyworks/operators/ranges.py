"""Matching hits to named, possibly overlapping time windows.

The window table is expanded to one row per calendar day each window touches
and equi-joined with the hits on that day, then the exact bounds are checked.
That keeps the join a hash join (no nested loop over every window for every
hit). The expanded table is broadcast only after its row count has been
checked against ``broadcast_rows``; beyond that it is a shuffled join, whose
skewed days adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.times import parse_time, time_bound

MAX_BROADCAST_WINDOW_DAYS = 200_000


def filter_time_range(df: DataFrame, begin=None, end=None, ts: str = "ts", clock: str = "24h") -> DataFrame:
    """Rows with ``begin <= ts <= end``, inclusive at both ends.

    Bounds given as text are read by ``clock``; a bound that is not a time, or
    a begin after the end, keeps nothing. A missing bound leaves that side open.
    """
    cond = F.col(ts).isNotNull()
    if begin is not None:
        cond = cond & (F.col(ts) >= time_bound(begin, clock))
    if end is not None:
        cond = cond & (F.col(ts) <= time_bound(end, clock))
    return df.where(cond)


def parsed_windows(windows: DataFrame, clock: str = "24h") -> DataFrame:
    """(window_id, label, begin, end) for windows whose bounds are times, begin <= end."""
    return (
        windows.select(
            "window_id",
            "label",
            parse_time(F.col("begin_text"), clock).alias("begin"),
            parse_time(F.col("end_text"), clock).alias("end"),
        )
        .where(F.col("begin").isNotNull() & F.col("end").isNotNull() & (F.col("begin") <= F.col("end")))
    )


def window_days(windows: DataFrame) -> DataFrame:
    """One row per window and calendar day it overlaps."""
    days = F.sequence(F.to_date("begin"), F.to_date("end"), F.expr("INTERVAL 1 DAY"))
    return windows.withColumn("_day", F.explode(days))


def hits_in_windows(
    hits: DataFrame,
    windows: DataFrame,
    ts: str = "ts",
    broadcast_rows: int = MAX_BROADCAST_WINDOW_DAYS,
) -> DataFrame:
    """Each hit once per window containing it, with window_id and label added."""
    days = window_days(windows)
    # The size check reads at most one row past the limit.
    small = days.limit(broadcast_rows + 1).count() <= broadcast_rows
    right = F.broadcast(days) if small else days
    joined = hits.withColumn("_day", F.to_date(ts)).join(right, on="_day", how="inner")
    return joined.where((F.col(ts) >= F.col("begin")) & (F.col(ts) <= F.col("end"))).drop(
        "_day", "begin", "end"
    )
