"""Key/value lines such as ``citing,cited``, split at the first separator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.fields import split_first
from tallyworks.sources.lines import read_lines


def parse_pairs(lines: DataFrame, sep: str = ",") -> DataFrame:
    """(…, key, value) from a ``line`` column; null lines give no pair.

    Later separators stay in the value, a line without one is all key with an
    empty value, and nothing is trimmed or unquoted.
    """
    key, value = split_first(F.col("line"), sep)
    keep = [c for c in lines.columns if c != "line"]
    return lines.where(F.col("line").isNotNull()).select(
        *keep, key.alias("key"), value.alias("value")
    )


def swap_pairs(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Exchange key and value, keeping any other columns in front."""
    keep = [c for c in pairs.columns if c not in (key, value)]
    return pairs.select(*keep, F.col(value).alias(key), F.col(key).alias(value))


def read_pairs(spark, path: str, sep: str = ",") -> DataFrame:
    """(file_name, key, value) of a folder of key/value text lines."""
    return parse_pairs(read_lines(spark, path), sep)
