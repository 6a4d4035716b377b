"""Raw lines, as a folder of text files or as a table of (file_name, offset, line).

Both forms feed the same jobs. A line table is what a landing process records
for every line it receives: the base name of the file, the byte offset of the
line and its text. Re-delivered lines repeat a (file_name, offset) pair and must
count once; tables whose producer guarantees one row per pair can skip that
step (``distinct=False``), which saves a full shuffle of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.files import is_visible, scan_file_name
from tallyworks.functions.text import clean_line

LINE_KEY = ["file_name", "offset"]

LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def visible_lines(lines: DataFrame) -> DataFrame:
    """Rows of files that a folder reader would read: no '_' or '.' names."""
    return lines.where(is_visible(F.col("file_name")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, offset): re-delivered copies count once.

    A re-delivered copy repeats its whole row, so removing identical rows of
    the (already projected) frame removes exactly the copies. That plans as a
    keys-only hash aggregate; de-duplicating on the key alone would keep one
    row per key with ``first()``, which Spark can only sort-aggregate for
    string columns.
    """
    return lines.distinct()


def read_line_table(
    spark: SparkSession, tables_dir: str, name: str, *, distinct: bool = True
) -> DataFrame:
    """Visible lines of a line table as (file_name, offset, line).

    ``distinct=True`` removes re-delivered copies; callers that filter lines
    first should pass False and call :func:`distinct_lines` on the smaller
    result, since Catalyst cannot move a filter on a non-key column below it.
    """
    df = visible_lines(read_table(spark, tables_dir, name).select(*LINE_KEY, "line"))
    return distinct_lines(df) if distinct else df


def text_of_lines(lines: DataFrame) -> DataFrame:
    """Lines as text: a byte-order mark at offset 0 and one trailing CR removed."""
    return lines.withColumn("line", clean_line(F.col("line"), F.col("offset")))


def read_lines(spark: SparkSession, path: str, *, line_sep: str | None = None) -> DataFrame:
    """Read a file or folder of UTF-8 text as (file_name, line), one row per line.

    LF, CR and CRLF end a line and a byte-order mark opening a file is not text.
    Files whose names start with '_' or '.' are skipped, as Hadoop-style folder
    readers do. ``file_name`` is the base name exactly as on disk.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path).select(
        scan_file_name().alias("file_name"), F.col("value").alias("line")
    )
