"""Running word counts over text files landing in a folder.

Each micro-batch adds the counts of its files to the running totals in the
output folder, so its cost follows its text and not all words seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyworks.plans.words import word_count
from tallyworks.streaming.landing import landing_text
from tallyworks.streaming.running import add_counts, drop_merged

WORD_COUNT_SCHEMA = "word string, count bigint"


def start_word_count_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_location: str,
    *,
    method: str = "whitespace",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    keep_versions: int = 2,
) -> StreamingQuery:
    """Keep running word counts in ``output_dir``, which belongs to one ``checkpoint_location``.

    Read them with :func:`tallyworks.streaming.running.read_running_totals`. The
    counts after each of the newest ``keep_versions`` batches (at least two) stay readable.
    """
    written: list[int] = []

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        add_counts(word_count(batch, method), output_dir, batch_id, WORD_COUNT_SCHEMA)
        written.append(batch_id)
        drop_merged(spark, output_dir, written, max(2, keep_versions))

    lines = landing_text(spark, landing_dir, max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(publish_batch).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
