"""Documents ranked and related by who cites them.

Links are different (key, value) pairs with both sides non-empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.storage import checkpoint

DAMPING = 0.85
# Largest error of a rank, as a share of it.
TOLERANCE = 0.0005
# Links that one task works through in a round.
TASK_LINKS = 500_000


def links(pairs: DataFrame) -> DataFrame:
    """The different pairs with a key and a value."""
    return pairs.where("key <> '' and value <> ''").select("key", "value").distinct()


def citation_rank(pairs: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(doc, rank): weight that flows along links, as a share of the whole.

    A document passes on ``damping`` of its rank, in equal parts, to those it
    cites. What is not passed on, that of documents citing nobody included,
    goes to all documents alike. That part is the same for each document, so
    ranks are proportional to x = 1 + damping * (what x passes on), which needs
    no such share: x is summed up in rounds, each passing on only what the last
    one brought. Once no document receives more than ``tolerance``, all later
    rounds together can't add a larger share than that to any x.

    Links stay dealt out by the citing document from the start, so a round moves
    what documents gained and no links.
    """
    graph = links(pairs)
    out = graph.groupBy("key").agg(F.count("*").alias("out"))
    graph = checkpoint(graph.join(out, "key").select("key", "value", (F.lit(damping) / F.col("out")).alias("share")))
    docs = graph.select(F.explode(F.array("key", "value")).alias("doc")).distinct()
    gained = checkpoint(docs.select("doc", F.lit(1.0).alias("gain")))
    weights = gained
    tasks = max(graph.sparkSession.sparkContext.defaultParallelism, graph.count() // TASK_LINKS + 1)
    graph = graph.repartition(tasks, "key").persist()
    graph.count()  # Spark knows how they are dealt out once they are there
    while (gained.agg(F.max("gain")).first()[0] or 0.0) > tolerance:
        passed = graph.join(gained, F.col("key") == F.col("doc")).select(F.col("value").alias("doc"), (F.col("gain") * F.col("share")).alias("gain"))
        gained = checkpoint(passed.groupBy("doc").agg(F.sum("gain").alias("gain")))
        weights = weights.union(gained)
    graph.unpersist()
    ranks = checkpoint(weights.groupBy("doc").agg(F.sum("gain").alias("weight")))
    total = ranks.agg(F.sum("weight")).first()[0] or 1.0
    return ranks.select("doc", (F.col("weight") / F.lit(total)).alias("rank"))


def co_cited_values(pairs: DataFrame) -> DataFrame:
    """(value_a, value_b, count): every two values that at least one key points to, and how many keys do.

    The result grows with the square of a key's values. Keys that point to the
    same values are counted first, so each different set is spread out once.
    Sets are told apart by their size and 128 bits of hashes.
    """
    cited = links(pairs)
    hashed = [F.sum(F.xxhash64(F.lit(seed), "value").cast("decimal(38,0)")).alias(f"set{seed}") for seed in (1, 2)]
    sets = cited.groupBy("key").agg(F.count("*").alias("values"), *hashed).where("values > 1")
    sets = sets.groupBy("values", "set1", "set2").agg(F.min("key").alias("key"), F.count("*").alias("keys"))
    members = cited.join(sets.select("key", "keys"), "key")
    both = members.select("key", "keys", F.col("value").alias("value_a")).join(members.select("key", F.col("value").alias("value_b")), "key")
    return both.where("value_a < value_b").groupBy("value_a", "value_b").agg(F.sum("keys").alias("count"))
