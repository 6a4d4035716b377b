"""Written hand-over tables between the steps of one job.

Each table is Parquet in the session's shared checkpoint folder, so a lost
executor loses no step that has finished, later steps start from a plain scan,
and Spark knows the size of what it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.storage import remove_path, scratch_path

# Rows of a few numbers: at most some tens of MB in each executor.
BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, a written one of a few numbers per row, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(table) if table.count() <= rows else table


def limit_arrow_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at once to Python tasks of this session, for rows that hold whole texts' worth of tokens.

    The setting stays, as a lazy result is computed after its function has returned.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(name))
    if current <= 0 or current > rows:
        spark.conf.set(name, rows)


class Handover:
    """Writes hand-over tables and removes those that no result reads any more.

    With ``small``, which says that all tables of the job are, they are written
    by as many tasks as run at once. A file for each shuffle partition would take
    far longer than its few rows.
    """

    def __init__(self, spark: SparkSession, small: bool = False):
        self._spark = spark
        self._small = small
        self._paths: dict[int, str] = {}

    def gather(self, df: DataFrame) -> DataFrame:
        """``df``, dealt evenly to few tasks if the job is small."""
        return df.repartition(self._spark.sparkContext.defaultParallelism) if self._small else df

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` now and return it as a scan of the written table."""
        path = scratch_path(self._spark, name)
        self.gather(df).write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        table._handover = self  # ids stay unique while the table lives
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written here that nothing reads any more."""
        for table in tables:
            remove_path(self._spark, self._paths.pop(id(table)))
