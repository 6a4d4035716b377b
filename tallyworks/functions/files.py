"""File names as the jobs see them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_visible(file_name: Column) -> Column:
    """False for temporary or hidden files, whose names start with '_' or '.'."""
    return ~(file_name.startswith("_") | file_name.startswith("."))


def file_stem(file_name: Column) -> Column:
    """The name without its last '.' and what follows; a name without '.' is unchanged."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def scan_file_name() -> Column:
    """Base name of the file each scanned row came from, exactly as on disk.

    The scan's ``_metadata.file_name`` is percent-encoded but leaves '+' alone,
    so '+' is protected before decoding.
    """
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
