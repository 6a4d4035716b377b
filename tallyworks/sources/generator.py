"""Distributed load-test log generator.

Writes lines for clients ``192.168.0.1`` to ``192.168.0.<n>`` at one fixed time.
``layout="space"`` is the original load-test form ``<client> <yyyyMMddhhmmss>``
(12-hour clock, no commas), which the log parser deliberately cannot read;
``layout="csv"`` writes ``<client>,-,<yyyy-MM-dd HH:mm:ss>`` records that feed
the log jobs. Rows come from ``spark.range``, so generation is spread over all
executors and ``files`` output files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.times import format_stamp, wall_clock

LAYOUTS = ("space", "csv")
CLIENT_PREFIX = "192.168.0."


def generate_access_log(
    spark: SparkSession, n: int, ts: dt.datetime | str, layout: str = "space", files: int | None = None
) -> DataFrame:
    """``n`` generated lines as a single ``line`` column, in client order."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts)
    when = wall_clock(ts)
    ids = spark.range(1, n + 1, numPartitions=files) if files else spark.range(1, n + 1)
    client = F.concat(F.lit(CLIENT_PREFIX), F.col("id").cast("string"))
    if layout == "space":
        line = F.concat_ws(" ", client, format_stamp(when))
    else:
        line = F.concat_ws(",", client, F.lit("-"), F.date_format(when, "yyyy-MM-dd HH:mm:ss"))
    return ids.select(line.alias("line"))


def write_generated_log(
    spark: SparkSession, path: str, n: int, ts, layout: str = "space", files: int = 1, mode: str = "errorifexists"
) -> None:
    """Write ``n`` generated lines as ``files`` text files under ``path``."""
    generate_access_log(spark, n, ts, layout, files).write.mode(mode).text(path)
