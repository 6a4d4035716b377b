"""Jobs over ``key,count`` files left by earlier counting runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.aggregate import merge_counts
from tallyworks.operators.ranking import DEFAULT_LEVELS, sort_by_count, sort_by_key, top_count_levels
from tallyworks.sinks.text import write_lines
from tallyworks.sources.counts import parse_counts, rejected_count_lines
from tallyworks.sources.lines import read_lines


def merged_counts(counts: DataFrame) -> DataFrame:
    """(key, count): the sum of every valid partial count per key."""
    return merge_counts(counts.select("key", "count"), "key", "count")


def ranked_counts(counts: DataFrame) -> DataFrame:
    """(count, key) of the merged counts, count first."""
    return merged_counts(counts).select("count", "key")


def top_merged_counts(counts: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """(key, count) for keys among the ``levels`` highest merged totals."""
    return top_count_levels(merged_counts(counts), "count", levels)


# File-to-file entry points -------------------------------------------------


def run_merge_counts(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write merged ``key,count`` lines in byte order of key, replacing the output."""
    merged = sort_by_key(merged_counts(parse_counts(read_lines(spark, input_path))), "key")
    write_lines(merged, output_path, "key", "count", sep=",", mode="overwrite")


def run_top_count_levels(
    spark: SparkSession, input_path: str, output_path: str, levels: int = DEFAULT_LEVELS
) -> None:
    """Write ``key,count`` lines of the top count levels, highest first, replacing the output."""
    top = sort_by_count(top_merged_counts(parse_counts(read_lines(spark, input_path)), levels), "count", "key")
    write_lines(top, output_path, "key", "count", sep=",", mode="overwrite")


def run_rank_counts(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> None:
    """Write ``count<TAB>key`` lines of all merged counts, highest count first."""
    ranked = sort_by_count(ranked_counts(parse_counts(read_lines(spark, input_path))), "count", "key")
    write_lines(ranked, output_path, "count", "key", sep="\t", mode=mode)


def run_split_counts(
    spark: SparkSession, input_path: str, good_path: str, rejected_path: str, on_malformed: str = "drop"
) -> None:
    """Write valid rows as ``key,count`` lines and rejected lines with their reason.

    Text folders carry no byte offsets, so rejects are written as
    ``reason<TAB>file_name<TAB>line``. With ``on_malformed="fail"`` a null or
    malformed line stops the run with an error, and no output is left.
    """
    lines = read_lines(spark, input_path)
    write_lines(parse_counts(lines, on_malformed=on_malformed), good_path, "key", "count", sep=",", mode="overwrite")
    bad = lines.withColumn("offset", F.lit(None).cast("bigint"))
    write_lines(rejected_count_lines(bad), rejected_path, "reason", "file_name", "line", sep="\t", mode="overwrite")
