"""Binary hand-over files of (Text key, 32-bit IntWritable count) records.

Hadoop SequenceFiles have no DataFrame source or sink, so these two functions
use the RDD API. They are the one place in the library where rows pass through
Python; keep them off hot paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def write_sequence_counts(df: DataFrame, path: str, key: str = "word", count: str = "count") -> None:
    """Write (key, count) rows; a count outside 32 bits fails the job instead of wrapping."""
    c = F.col(count)
    checked = df.select(
        F.col(key).alias("k"),
        F.when(
            (c < INT_MIN) | (c > INT_MAX),
            F.raise_error(F.concat(F.lit("count does not fit in 32 bits: "), c.cast("string"))),
        )
        .otherwise(c)
        .cast("int")
        .alias("n"),
    )
    checked.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_counts(
    spark: SparkSession, path: str, key: str = "word", count: str = "count"
) -> DataFrame:
    """Read (Text, IntWritable) records back as (key string, count bigint)."""
    schema = T.StructType(
        [T.StructField(key, T.StringType(), True), T.StructField(count, T.LongType(), True)]
    )
    rdd = spark.sparkContext.sequenceFile(path, TEXT, INT)
    return spark.createDataFrame(rdd, schema)
