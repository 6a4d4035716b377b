"""A stored per-address totals table that new log files are folded into.

The store keeps two published tables (see :mod:`tallyworks.storage` for
versioning): ``totals`` (key, count) and ``ledger`` (file_name), the log
files already applied. Applying log lines:

1. parses the lines and keeps hits in the range, so that only narrow rows go on;
2. leaves out hits of files already in the ledger, and counts the rest per address;
3. full-outer-joins them with the current totals and publishes the sum as the
   next version, then publishes the grown ledger under the same version.

The ledger's version is the commit point: readers use the totals of the newest
committed ledger version, so a crash between the two writes leaves the store
as it was and a rerun rewrites the unfinished version. Keys match exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.access import time_range
from tallyworks.sources.lines import distinct_lines
from tallyworks.sources.logs import log_hits
from tallyworks.storage import committed_versions, publish, version_path

TOTALS_SCHEMA = "key string, count bigint"
LEDGER_SCHEMA = "file_name string"


def _paths(store_dir: str) -> tuple[str, str]:
    base = store_dir.rstrip("/")
    return f"{base}/totals", f"{base}/ledger"


def current_version(spark: SparkSession, store_dir: str) -> int | None:
    _, ledger = _paths(store_dir)
    versions = committed_versions(spark, ledger)
    return versions[-1] if versions else None


def read_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """The committed totals (key, count)."""
    version = current_version(spark, store_dir)
    if version is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    totals, _ = _paths(store_dir)
    return spark.read.schema(TOTALS_SCHEMA).parquet(version_path(totals, version))


def read_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Names of the log files already applied."""
    version = current_version(spark, store_dir)
    if version is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    _, ledger = _paths(store_dir)
    return spark.read.schema(LEDGER_SCHEMA).parquet(version_path(ledger, version))


def init_totals(spark: SparkSession, store_dir: str, totals: DataFrame) -> int:
    """Create the store with ``totals`` (key, count) as version 0 and an empty ledger."""
    if current_version(spark, store_dir) is not None:
        raise FileExistsError(f"a totals store already exists at {store_dir}")
    totals_path, ledger_path = _paths(store_dir)
    publish(totals.select(F.col("key").cast("string"), F.col("count").cast("bigint")), totals_path, 0)
    publish(spark.createDataFrame([], LEDGER_SCHEMA), ledger_path, 0)
    return 0


def apply_log_lines(
    spark: SparkSession,
    store_dir: str,
    lines: DataFrame,
    *,
    clock: str = "24h",
    begin=None,
    end=None,
) -> int:
    """Fold in-range hits of not-yet-applied files of ``lines`` into the store.

    ``lines`` has (file_name, offset, line). Returns the version now current;
    applying files that are all in the ledger changes nothing.
    """
    begin, end = time_range(clock, begin, end)
    version = current_version(spark, store_dir)
    if version is None:
        raise FileNotFoundError(f"no totals store at {store_dir}; call init_totals first")
    ledger = read_ledger(spark, store_dir)
    new_files = lines.select("file_name").distinct().join(ledger, on="file_name", how="left_anti")
    if new_files.isEmpty():
        return version
    parsed = log_hits(lines, clock=clock, begin=begin, end=end, distinct=False)
    hits = distinct_lines(parsed.join(ledger, on="file_name", how="left_anti"))
    added = hits.groupBy(F.col("ip").alias("key")).agg(F.count(F.lit(1)).alias("_added"))
    merged = read_totals(spark, store_dir).join(added, on="key", how="full_outer").select(
        "key", (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).alias("count")
    )
    totals_path, ledger_path = _paths(store_dir)
    nxt = version + 1
    publish(merged, totals_path, nxt)
    publish(ledger.unionByName(new_files).distinct(), ledger_path, nxt)
    return nxt
