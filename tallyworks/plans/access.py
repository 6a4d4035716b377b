"""Hits per client address in a time range: per file, in total and the busiest.

All counts come from one parse of the logs: lines are parsed and filtered by
time in the scan stage, copies of re-delivered lines are removed by a shuffle of
the kept (file_name, offset, ip) triples only, and counts are aggregated
partially before their own exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.aggregate import count_by_key, count_by_source, merge_counts
from tallyworks.operators.ranges import hits_in_windows, parsed_windows
from tallyworks.operators.ranking import (
    DEFAULT_LEVELS,
    sort_by_count,
    sort_by_key,
    top_count_levels,
    top_count_levels_per_group,
)
from tallyworks.sinks.text import read_by_stem, write_by_stem, write_lines
from tallyworks.sources.lines import LINE_KEY, read_lines
from tallyworks.sources.counts import parse_counts
from tallyworks.sources.logs import log_hits, rejected_log_lines
from tallyworks.storage import checkpoint

# The range the original jobs were run with (inclusive at both ends). Under the
# legacy clock the same text reads as 00:10:27 to 16:10:27.
DEFAULT_BEGIN = "2016-09-27 12:10:27"
DEFAULT_END = "2016-09-27 16:10:27"
LEGACY_BEGIN = "2016-9-27 12:10:27"
LEGACY_END = "2016-9-27 16:10:27"


def default_range(clock: str) -> tuple[str, str]:
    return (LEGACY_BEGIN, LEGACY_END) if clock == "legacy" else (DEFAULT_BEGIN, DEFAULT_END)


def time_range(clock: str, begin=None, end=None) -> tuple:
    """``begin`` and ``end``, each with its default when it isn't given."""
    first, last = default_range(clock)
    return first if begin is None else begin, last if end is None else end


def ip_counts_by_file(hits: DataFrame) -> DataFrame:
    """(file_name, ip, count) of hits."""
    return count_by_source(hits, "ip", "file_name")


def ip_counts_total(hits: DataFrame) -> DataFrame:
    """(ip, count) of hits over all files."""
    return count_by_key(hits, "ip")


def totals_from_file_counts(by_file: DataFrame) -> DataFrame:
    """Per-ip totals summed from per-file counts (a second, small aggregate)."""
    return merge_counts(by_file.select("ip", "count"), "ip", "count")


def ip_counts_by_day(hits: DataFrame) -> DataFrame:
    """(day, ip, count): hits per calendar day of event time and client address."""
    return count_by_key(hits.select(F.to_date("ts").alias("day"), "ip"), "day", "ip")


def ip_counts_rollup(hits: DataFrame) -> DataFrame:
    """Per (file_name, ip) counts plus per-ip totals with a null file_name."""
    by_file = ip_counts_by_file(hits)
    totals = totals_from_file_counts(by_file).select(
        F.lit(None).cast("string").alias("file_name"), "ip", "count"
    )
    return by_file.unionByName(totals)


def top_ips(hits: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """(ip, count) for addresses among the ``levels`` highest distinct counts."""
    return top_count_levels(ip_counts_total(hits), "count", levels)


def top_ips_by_file(hits: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """(file_name, ip, count) for each file's top count levels."""
    return top_count_levels_per_group(ip_counts_by_file(hits), ["file_name"], "count", levels)


def ip_counts_per_window(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """(window_id, label, ip, count) for every named window of ``windows``.

    ``windows`` has (window_id, label, begin_text, end_text); a window with a
    bound that is not a strict time, or with begin after end, selects nothing.
    """
    keys = [c for c in LINE_KEY if c in hits.columns]
    matched = hits_in_windows(hits.select(*keys, "ip", "ts"), parsed_windows(windows)).drop("ts")
    if len(keys) == len(LINE_KEY):
        matched = matched.distinct()
    return count_by_key(matched, "window_id", "label", "ip")


def top_ips_per_window(hits: DataFrame, windows: DataFrame, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Per window, the addresses among that window's ``levels`` highest counts."""
    return top_count_levels_per_group(ip_counts_per_window(hits, windows), ["window_id"], "count", levels)


# File-to-file entry points -------------------------------------------------


def _hits_from_files(spark, input_path, begin, end, clock):
    begin, end = time_range(clock, begin, end)
    return log_hits(read_lines(spark, input_path), clock=clock, begin=begin, end=end, distinct=False)


def run_ip_counts_by_file(
    spark: SparkSession, input_path: str, output_path: str, begin=None, end=None, clock: str = "24h"
) -> None:
    """Write ``ip,count`` lines under ``stem=<stem>/`` for each input log file.

    Replaces ``output_path``; writes no success marker.
    """
    by_file = ip_counts_by_file(_hits_from_files(spark, input_path, begin, end, clock))
    write_by_stem(by_file, output_path, "ip", "count")


def run_ip_counts_total(
    spark: SparkSession,
    input_path: str,
    by_file_path: str,
    total_path: str,
    begin=None,
    end=None,
    clock: str = "24h",
) -> None:
    """Write the per-file counts by stem, then the totals in byte order of ip.

    The per-file counts are materialized once (a reliable checkpoint) and both
    outputs are derived from them. Any failure raises before the next stage.
    """
    by_file = checkpoint(ip_counts_by_file(_hits_from_files(spark, input_path, begin, end, clock)))
    write_by_stem(by_file, by_file_path, "ip", "count")
    totals = sort_by_key(totals_from_file_counts(by_file), "ip")
    write_lines(totals, total_path, "ip", "count", sep=",", mode="overwrite", success_marker=False)


def run_top_ips(
    spark: SparkSession,
    input_path: str,
    totals_path: str,
    top_path: str,
    begin=None,
    end=None,
    levels: int = DEFAULT_LEVELS,
    clock: str = "24h",
) -> None:
    """Write all per-ip totals, then the top count levels, highest count first.

    The second stage reads the totals back from ``totals_path``, the way the
    hand-over between the two stages is kept on disk.
    """
    totals = ip_counts_total(_hits_from_files(spark, input_path, begin, end, clock))
    write_lines(sort_by_key(totals, "ip"), totals_path, "ip", "count", sep=",", mode="overwrite", success_marker=False)
    stored = read_counts_folder(spark, totals_path, key="ip")
    top = sort_by_count(top_count_levels(stored, "count", levels), "count", "ip")
    write_lines(top, top_path, "ip", "count", sep=",", mode="overwrite", success_marker=False)


def run_parse_logs(
    spark: SparkSession,
    input_path: str,
    hits_path: str,
    rejected_path: str | None = None,
    clock: str = "24h",
    on_malformed: str = "drop",
) -> None:
    """Write parsed hits as Parquet (file_name, ip, ts) and, apart from them,
    rejected lines with their reason as ``reason<TAB>file_name<TAB>line`` text.

    With ``on_malformed="fail"`` a null or short line stops the run with an
    error naming its file; the aborted write leaves no data files behind.
    """
    lines = read_lines(spark, input_path)
    hits = log_hits(lines, clock=clock, on_malformed=on_malformed, distinct=False)
    hits.write.mode("overwrite").parquet(hits_path)
    if rejected_path is not None:
        keyed = lines.withColumn("offset", F.lit(None).cast("bigint"))
        write_lines(
            rejected_log_lines(keyed, clock=clock, distinct=False), rejected_path, "reason", "file_name", "line", sep="\t", mode="overwrite"
        )


def read_counts_folder(spark: SparkSession, path: str, key: str = "key") -> DataFrame:
    """Read ``key,count`` lines written by these jobs as (key, count)."""
    return parse_counts(read_lines(spark, path)).select(F.col("key").alias(key), "count")


def read_counts_by_stem(spark: SparkSession, path: str) -> DataFrame:
    """Read per-stem ``ip,count`` folders back as (stem, line)."""
    return read_by_stem(spark, path)
