"""Plain text output: one ``a<sep>b`` line per row, no header, quoting or escaping.

Spark's CSV writer would quote empty strings and separators and trim spaces,
so lines are assembled with ``concat_ws`` and written with the text writer.
As with any unquoted format, a key containing the separator does not survive a
round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.files import file_stem
from tallyworks.functions.text import BYTE_ORDER_MARK
from tallyworks.storage import path_exists, remove_path

MODES = ("errorifexists", "overwrite", "append", "ignore")


def delimited(*columns: str, sep: str = "\t") -> Column:
    """The columns joined by ``sep``; nulls are written as empty text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts)


def with_opening_mark(line: Column) -> Column:
    """``line`` after a byte-order mark, if it opens a task's file and starts with that character itself.

    Readers drop one mark at the start of a file, and would take it from the text.
    """
    row_of_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    opens = (row_of_task == 0) & line.startswith(BYTE_ORDER_MARK)
    return F.when(opens, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)


def remove_success_marker(spark: SparkSession, path: str) -> None:
    """Delete the empty file with which Spark marks a finished write that this job has just made to ``path``."""
    remove_path(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_lines(
    df: DataFrame,
    path: str,
    *columns: str,
    sep: str = "\t",
    mode: str = "errorifexists",
    success_marker: bool = True,
    partition_by: str | None = None,
) -> None:
    """Write ``columns`` of ``df`` as delimited text lines, in ``df``'s order.

    ``mode="errorifexists"`` (the default) fails when ``path`` exists;
    ``"overwrite"`` replaces it. With ``partition_by`` every distinct value gets
    its own ``<column>=<value>/`` folder and no empty file is written. Without
    ``success_marker``, the marker file that Spark leaves is removed again.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    line = delimited(*columns, sep=sep)
    if partition_by is None:
        cols = [with_opening_mark(line).alias("value")]
    else:
        cols = [line.alias("value"), F.col(partition_by)]
    writer = df.select(*cols).write.mode(mode)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    untouched = mode == "ignore" and path_exists(df.sparkSession, path)
    writer.text(path)
    if not success_marker and not untouched:
        remove_success_marker(df.sparkSession, path)


def write_by_stem(
    df: DataFrame,
    path: str,
    *columns: str,
    file_column: str = "file_name",
    sep: str = ",",
    mode: str = "overwrite",
    success_marker: bool = False,
) -> None:
    """Route rows to ``stem=<file name without last extension>/`` folders.

    Files that share a stem share a folder; their rows stay separate lines.
    """
    # Rebalancing on the stem keeps each stem's rows in few tasks (few files per
    # folder) while adaptive execution still splits a stem that is too large.
    routed = df.withColumn("stem", file_stem(F.col(file_column))).hint("rebalance", "stem")
    write_lines(
        routed, path, *columns, sep=sep, mode=mode, success_marker=success_marker, partition_by="stem"
    )


def read_by_stem(spark, path: str) -> DataFrame:
    """Read folders written by :func:`write_by_stem` as (stem, line)."""
    return (
        spark.read.schema("value string, stem string")
        .option("lineSep", "\n")
        .text(path)
        .select("stem", F.col("value").alias("line"))
    )
