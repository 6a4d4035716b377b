"""Streaming access-log jobs over a landing folder of line-record files.

None of them keeps state in Spark: every source file lands whole in one landing
file, so a micro-batch holds complete files, and copies of a line are in its batch.

* :func:`start_ip_totals_stream` adds each micro-batch's counts to running totals
  (and optionally publishes the top count levels). Files may arrive in any order
  and however late.
* :func:`start_ip_counts_by_file_stream` and :func:`start_hit_ingest` write the
  counts and hits of a batch once, as they are final. Their writes are keyed by
  batch id and replace only that batch's partition, which makes a replayed batch
  idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyworks.operators.ranking import DEFAULT_LEVELS, top_count_levels
from tallyworks.plans.access import ip_counts_by_file, time_range
from tallyworks.sinks.text import delimited, remove_success_marker
from tallyworks.functions.files import file_stem
from tallyworks.sources.logs import log_hits, rejected_log_lines
from tallyworks.streaming.landing import drop_versions, landing_records, publish
from tallyworks.streaming.running import add_counts, drop_merged, read_running_totals

TOTALS_SCHEMA = "ip string, count bigint"


def _start(df_writer, checkpoint_location: str, available_now: bool, processing_time: str | None):
    w = df_writer.option("checkpointLocation", checkpoint_location)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def start_ip_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    totals_dir: str,
    checkpoint_location: str,
    *,
    top_dir: str | None = None,
    levels: int = DEFAULT_LEVELS,
    clock: str = "24h",
    begin=None,
    end=None,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int = 2,
) -> StreamingQuery:
    """Keep running per-ip totals in ``totals_dir``, and the top levels in ``top_dir`` if given.

    Read the totals with :func:`tallyworks.streaming.running.read_running_totals`.
    ``totals_dir`` belongs to one ``checkpoint_location``. The totals after each of
    the newest ``keep_versions`` batches stay readable, at least two: a replay of
    the last batch starts from the one before it. A batch's cost follows the batch;
    only the top levels read all totals each time.
    """
    begin, end = time_range(clock, begin, end)
    keep_versions = max(2, keep_versions)
    records = landing_records(spark, landing_dir, max_files_per_trigger, max_file_age=max_file_age)
    written: list[int] = []
    tops: list[int] = []

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        hits = log_hits(batch, clock=clock, begin=begin, end=end)
        add_counts(hits.groupBy("ip").agg(F.count(F.lit(1)).alias("count")), totals_dir, batch_id, TOTALS_SCHEMA)
        written.append(batch_id)
        if top_dir is not None:
            totals = read_running_totals(batch.sparkSession, totals_dir, TOTALS_SCHEMA, batch_id)
            publish(top_count_levels(totals, "count", levels), top_dir, batch_id)
            tops.append(batch_id)
            drop_versions(spark, top_dir, tops[:-keep_versions])
            del tops[:-keep_versions]
        drop_merged(spark, totals_dir, written, keep_versions)

    writer = records.writeStream.foreachBatch(publish_batch)
    return _start(writer, checkpoint_location, available_now, processing_time)


def _batch_partitioned(df: DataFrame, batch_id: int):
    return (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def start_ip_counts_by_file_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    lines_dir: str,
    checkpoint_location: str,
    *,
    clock: str = "24h",
    begin=None,
    end=None,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per-file counts of each arriving file: a table in ``table_dir`` and
    ``ip,count`` lines under ``lines_dir/stem=<stem>/``."""
    begin, end = time_range(clock, begin, end)
    records = landing_records(spark, landing_dir, max_files_per_trigger, max_file_age=max_file_age)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = ip_counts_by_file(log_hits(batch, clock=clock, begin=begin, end=end)).persist()
        try:
            _batch_partitioned(counts, batch_id).partitionBy("batch_id").parquet(table_dir)
            lines = counts.select(
                delimited("ip", "count", sep=",").alias("value"), file_stem(F.col("file_name")).alias("stem")
            ).hint("rebalance", "stem")
            _batch_partitioned(lines, batch_id).partitionBy("stem", "batch_id").text(lines_dir)
            remove_success_marker(spark, lines_dir)
        finally:
            counts.unpersist()

    return _start(records.writeStream.foreachBatch(write_batch), checkpoint_location, available_now, processing_time)


def start_hit_ingest(
    spark: SparkSession,
    landing_dir: str,
    hits_dir: str,
    quarantine_dir: str,
    checkpoint_location: str,
    *,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append typed hits (with landed_at) to ``hits_dir`` and rejected lines to ``quarantine_dir``."""
    records = landing_records(spark, landing_dir, max_files_per_trigger, max_file_age=max_file_age)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            hits = log_hits(batch, keep=("landed_at",)).select("file_name", "offset", "ip", "ts", "landed_at")
            _batch_partitioned(hits, batch_id).partitionBy("batch_id").parquet(hits_dir)
            rejected = rejected_log_lines(batch, keep=("landed_at",))
            _batch_partitioned(rejected, batch_id).partitionBy("batch_id").parquet(quarantine_dir)
        finally:
            batch.unpersist()

    return _start(records.writeStream.foreachBatch(write_batch), checkpoint_location, available_now, processing_time)


def read_batch_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a batch-keyed table written by these streams, without the batch id."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")
