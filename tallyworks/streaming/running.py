"""Running totals kept as segments, so that a micro-batch costs what it brings.

Each micro-batch publishes one segment: its own counts, merged with the segments
before it so that the n-th segment covers as many batches as the largest power
of two that divides n (1, 2, 1, 4, 1, 2, 1, 8, ...). The totals are the sum of at
most log2(n) + 1 segments, and a count is rewritten log2(n) times and not n times.

A replayed batch merges the same segments as at first and replaces its own, so
it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.storage import committed_versions, drop_versions, publish, version_path


def segments(batch_id: int) -> list[int]:
    """The segments whose sum is the totals after ``batch_id``, newest first; each is named for its last batch."""
    found, number = [], batch_id + 1
    while number > 0:
        found.append(number - 1)
        number &= number - 1
    return found


def _sum(counts: DataFrame) -> DataFrame:
    keys = [name for name in counts.columns if name != "count"]
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def _read(spark: SparkSession, base: str, found: list[int], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*(version_path(base, segment) for segment in found))


def add_counts(counts: DataFrame, base: str, batch_id: int, schema: str) -> None:
    """Publish the segment of ``batch_id``, whose own counts are ``counts`` (key columns and count)."""
    first = (batch_id + 1) & batch_id
    merged = [segment for segment in segments(batch_id - 1) if segment >= first]
    if merged:
        counts = _sum(counts.unionByName(_read(counts.sparkSession, base, merged, schema)))
    publish(counts, base, batch_id)


def read_running_totals(spark: SparkSession, base: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """The totals after ``batch_id``, or after the newest batch; no rows before the first one."""
    if batch_id is None:
        batch_id = max(committed_versions(spark, base), default=-1)
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return _sum(_read(spark, base, segments(batch_id), schema))


def drop_merged(spark: SparkSession, base: str, written: list[int], keep: int) -> None:
    """Delete the segments of ``written`` that none of its newest ``keep`` totals needs.

    ``written`` lists the batches that the caller has published, oldest first,
    and loses those deleted.
    """
    newest = written[-1]
    needed = {segment for batch_id in range(newest - keep + 1, newest + 1) for segment in segments(batch_id)}
    drop_versions(spark, base, [segment for segment in written if segment not in needed])
    written[:] = [segment for segment in written if segment in needed]
