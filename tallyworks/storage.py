"""Shared scratch space and lineage cuts.

Intermediate data goes under the folder the session names in
``spark.checkpoint.dir``: on a cluster that is shared storage every executor
can read, so a lost executor never takes a hand-over file with it. Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Published tables keep each version in <base>/v=<version>/.
VERSION_PREFIX = "v="


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="tallyworks-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for intermediate output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def remove_path(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``; only for folders this library created itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/{VERSION_PREFIX}{version:020d}"


def publish(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``base`` (replacing that version)."""
    path = version_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Versions of ``base`` whose write committed, oldest first."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_latest(spark: SparkSession, base: str, schema: str | None = None) -> DataFrame:
    """The newest committed version of a published table (empty with ``schema`` if none)."""
    versions = committed_versions(spark, base)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {base}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(base, versions[-1]))


def drop_versions(spark: SparkSession, base: str, versions) -> None:
    """Delete the given versions of ``base`` (callers pass only versions they wrote)."""
    for v in versions:
        fs, path = _fs(spark, version_path(base, v))
        fs.delete(path, True)
