"""Access logs: comma-separated records ``client,user,time,request,...``.

Field 0 is the client key, kept verbatim (it is never validated as an address),
and field 2 the time. Lines with fewer than three fields, null lines and lines
whose time does not parse yield no hit. ``on_malformed="fail"`` turns a null or
short line into an error that names it, while bad times still drop quietly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.fields import field, has_fields, has_separators
from tallyworks.functions.times import parse_time, time_stage
from tallyworks.operators.ranges import filter_time_range
from tallyworks.sources.lines import LINE_KEY, distinct_lines, read_lines

HIT_COLUMNS = ["file_name", "offset", "ip", "ts"]


def _line_name(df: DataFrame) -> Column:
    parts = [F.col("file_name")]
    if "offset" in df.columns:
        parts += [F.lit(" at offset "), F.col("offset").cast("string")]
    return F.concat(*parts)


def log_hits(
    lines: DataFrame,
    *,
    clock: str = "24h",
    begin=None,
    end=None,
    on_malformed: str = "drop",
    distinct: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse log lines into hits (file_name, [offset,] ip, ts).

    ``begin``/``end`` (text read by ``clock``, or datetimes) keep only hits with
    ``begin <= ts <= end``; a bound that is not a time keeps nothing. The range
    is applied before copies are removed, so only kept hits are shuffled.
    ``keep`` names further input columns to carry along (e.g. ``landed_at``).
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    line = F.col("line")
    enough = has_fields(line, 3)
    if on_malformed == "fail":
        # In the value, not in a filter: Spark would drop null lines before a filter could see them.
        fault = F.raise_error(F.concat(F.lit("malformed log line in "), _line_name(lines))).cast("string")
        lines = lines.withColumn("line", F.when(line.isNull() | ~enough, fault).otherwise(line))
    keys = [c for c in LINE_KEY if c in lines.columns]
    # A time in field 2 needs two commas, and a non-empty field 2 makes three
    # fields, so the cheap comma check stands in for the full field count here.
    # The time is produced by a one-element explode: filters on a generator's
    # output stay above it, so Catalyst cannot copy the parse into every range
    # predicate and each line is parsed once.
    stage, finish = time_stage(field(line, 2), clock)
    parsed = (
        lines.where(has_separators(line, 2))
        .select(*keys, *keep, field(line, 0).alias("ip"), stage.alias("_time"))
        .select(*keys, *keep, "ip", F.explode(F.array(finish(F.col("_time")))).alias("ts"))
    )
    hits = filter_time_range(parsed, begin, end, "ts", clock)
    if distinct and "offset" in hits.columns:
        hits = distinct_lines(hits)
    return hits


def rejected_log_lines(
    lines: DataFrame, keep: tuple[str, ...] = (), clock: str = "24h", distinct: bool = True
) -> DataFrame:
    """Lines that give no hit under ``clock``, with the reason.

    reason is 'null' for a null line, 'fields' for fewer than three fields and
    'time' when field 2 is not a time. ``distinct`` removes re-delivered copies,
    which only lines with offsets can be told from repeated lines by.
    """
    line = F.col("line")
    reason = (
        F.when(line.isNull(), F.lit("null"))
        .when(~has_fields(line, 3), F.lit("fields"))
        .when(parse_time(field(line, 2), clock).isNull(), F.lit("time"))
    )
    rejected = lines.select(*LINE_KEY, "line", reason.alias("reason"), *keep).where(F.col("reason").isNotNull())
    return rejected.distinct() if distinct else rejected


def read_access_log(
    spark, path: str, *, clock: str = "24h", begin=None, end=None, on_malformed: str = "drop"
) -> DataFrame:
    """Hits (file_name, ip, ts) of a folder of comma-separated log files.

    A text folder carries no byte offsets, so every readable line is a hit,
    repeated lines included.
    """
    return log_hits(
        read_lines(spark, path), clock=clock, begin=begin, end=end, on_malformed=on_malformed, distinct=False
    )
