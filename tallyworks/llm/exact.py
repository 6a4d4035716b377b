"""Exact deduplication that no large group of copies can slow down.

Copies are combined in three steps, and every step groups by the digest and the
whole text, so texts are equal only when every byte is: within each task (the
partial aggregation before a shuffle), within salted digest groups, then over
the winners of all salts. The salt is the reading task's number, so a group of
any size sends one row per task, and each reducer of the first merge gets a
share of those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.llm.handover import Handover

SALTS = 16


def sha256_hex(text: Column) -> Column:
    """Lower-case hex digest of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def combine_copies(texts: DataFrame, best: str, digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """One row per different text: digest, text, best (the largest), size (rows).

    ``texts`` has the columns ``text`` and ``best``. A null text equals an empty
    one. A null ``best`` loses to any other. ``digest`` only spreads the work:
    texts that share one but differ stay apart.
    """
    rows = texts.select(
        F.coalesce("text", F.lit("")).alias("text"),
        F.col(best).alias("best"),
        (F.spark_partition_id() % salts).alias("salt"),
    ).withColumn("digest", digest(F.col("text")))
    salted = rows.groupBy("digest", "text", "salt").agg(F.max("best").alias("best"), F.count("*").alias("size"))
    return salted.groupBy("digest", "text").agg(F.max("best").alias("best"), F.sum("size").alias("size"))


def label_copies(docs: DataFrame, digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text; other columns are ignored) with the copy that stays.

    Returns doc_id, keep_id (the largest doc_id among equal texts), group_size,
    kept and text_digest. A null text counts as empty. Rows that repeat both
    doc_id and text are all counted and all marked kept; a null doc_id is kept
    only when its whole group has none. Should two different texts ever share a
    digest, the job fails instead of merging them.
    """
    spark = docs.sparkSession
    groups = (
        combine_copies(docs.select("doc_id", "text"), "doc_id", digest, salts)
        .groupBy("digest")
        .agg(F.max("best").alias("keep_id"), F.sum("size").alias("group_size"), F.count("*").alias("texts"))
        .withColumn(
            "group_size",
            F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("two different texts share a digest")).cast("bigint")
            ),
        )
        .drop("texts")
    )
    groups = Handover(spark).write(groups, "copy-groups")
    rows = docs.select("doc_id", digest(F.coalesce("text", F.lit(""))).alias("digest"))
    return rows.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_digest"),
    )


def drop_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs`` with one row for each different text, all its columns as they are.

    The row with the largest doc_id stays; between rows that share it, the one
    whose other columns sort last. A null text equals an empty one.
    """
    # Maps have no order, but their entries do.
    maps = {f.name for f in docs.schema if isinstance(f.dataType, T.MapType)}
    others = [
        (F.map_entries(F.col(f"`{c}`")) if c in maps else F.col(f"`{c}`")).alias(f"c{i}")
        for i, c in enumerate(docs.columns)
        if c != "text"
    ]
    row = F.struct(F.col("doc_id"), *others, F.col("text").isNotNull().alias("has_text"))
    winners = combine_copies(docs.select("text", row.alias("best")), "best", salts=salts)

    def restored(i: int, name: str) -> Column:
        if name == "text":
            return F.when(F.col("best.has_text"), F.col("text"))
        return F.map_from_entries(f"best.c{i}") if name in maps else F.col(f"best.c{i}")

    return winners.select(*[restored(i, c).alias(c) for i, c in enumerate(docs.columns)])
