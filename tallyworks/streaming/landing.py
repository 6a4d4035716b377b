"""Landing folders and published, versioned results.

A landing folder receives one file per source file as it arrives. For access
logs each landing file is a Parquet file of line records (file_name, offset,
line, landed_at), so that byte offsets survive; for plain text it is the text
file itself. The file source reads each new file exactly once and records its
progress in the query's checkpoint, so a stopped query resumes where it left
off. Files are picked up oldest first, ``max_files_per_trigger`` at a time.

Results that are replaced after every micro-batch are *published* as versions
(see :mod:`tallyworks.storage`): a replayed batch rewrites its own version, a
reader takes the newest version that committed, and no reader ever sees a
half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.files import is_visible, scan_file_name
from tallyworks.storage import committed_versions, drop_versions, publish, read_latest, version_path

__all__ = [
    "LINE_RECORD_SCHEMA",
    "committed_versions",
    "drop_versions",
    "landing_records",
    "landing_text",
    "publish",
    "read_latest",
    "version_path",
]

LINE_RECORD_SCHEMA = "file_name string, offset bigint, line string, landed_at timestamp_ntz"

MAX_FILE_AGE = "36500d"


def landing_records(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
    schema: str = LINE_RECORD_SCHEMA, max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Stream of line records from the Parquet files landing in ``landing_dir``.

    The file source ignores files older than ``max_file_age``, counted from the
    newest file it has seen. The default leaves none out; Spark remembers the
    names of all files within it, which a shorter age bounds.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    reader = reader.option("maxFileAge", max_file_age or MAX_FILE_AGE)
    return reader.parquet(landing_dir).where(is_visible(F.col("file_name")))


def landing_text(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Stream of (file_name, line) from text files landing in ``landing_dir``."""
    reader = spark.readStream.format("text").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_dir).select(scan_file_name().alias("file_name"), F.col("value").alias("line"))
