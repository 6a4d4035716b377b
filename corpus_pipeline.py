"""From raw documents to a training mix.

Each stage takes (spark, docs, tables folder) and returns what it keeps, with
the columns of ``docs``; its result is written and read again by the next one.

1. ``language``: documents in none of the known languages go.
2. ``exact_copies``: one document of each different text stays.
3. ``near_copies``: one document of each group of near-duplicates stays.
4. ``contamination``: documents with passages of benchmark items go.
5. ``mix``: documents are repeated or thinned to their sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.llm import contamination, exact, language, mixing, near
from tallyworks.llm.handover import Handover


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.keep_identified(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    hand = Handover(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = hand.write(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
