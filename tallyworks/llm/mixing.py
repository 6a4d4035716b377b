"""Mixing sources to target weights by repeating or thinning their documents.

Sources share the corpus's words by weight. A target never exceeds
``max_repeats`` times its source; what a full source can't take goes to the
others by weight. A source's rate is its target over its size: each document is
taken floor(rate) times, and once more with a probability equal to the
fraction, decided by a hash of the document and a seed, so reruns agree.

Independent draws leave small sources some way off their targets. So one pass
adds up what each of several seeds would take, and every source uses the seed
that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.handover import Handover, sent_if_small

MAX_REPEATS = 3.0
BROADCAST_SOURCES = 100_000
SEEDS = 64
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("bigint")


def cyclic_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by a source's rank from 1."""
    return ((rank - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cyclic_weight, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Targets for (source, source_size), a row per source with null as one of them.

    Sources are ranked by code point, null last, and weighted by ``weight(rank)``.
    Sorted by how soon they are full, a source is full exactly when the share
    left by those before it still exceeds its limit, so running sums over one
    narrow row per source settle all targets at once. Returns source,
    source_size, target and rate; a corpus without words has targets of 0.
    """
    ranked = sizes.withColumn("weight", weight(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / weight_left).withColumn(
        "full", F.col("level") * F.col("weight") >= F.col("limit")
    )
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
    return (
        levels.withColumn("target", target)
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .select("source", "source_size", "target", "rate")
    )


def copies(rate: Column, seed: Column, identity: Column) -> Column:
    """How often to take a document: floor(rate), plus one when its hash falls under the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, identity), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def _best_seeds(docs: DataFrame, targets: DataFrame, seeds: range) -> DataFrame:
    """``targets`` with the seed whose extra copies bring each source nearest to its target.

    ``docs`` has doc_id, text and source, ``targets`` also target_source.
    """
    rows = docs.select("source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("own"))
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    taken = [F.sum(F.col("size") * copies(F.col("rate"), F.lit(seed), F.col("own"))).alias(f"taken{seed}") for seed in seeds]
    sums = joined.groupBy("target_source", "source_size", "target", "rate").agg(*taken)
    # The smallest of (distance, seed).
    nearest = F.least(*[F.struct(F.abs(F.col(f"taken{seed}") - F.col("target")), F.lit(seed).alias("seed")) for seed in seeds])
    return sums.select("target_source", "source_size", "target", "rate", nearest["seed"].alias("seed"))


def plan_mix(docs: DataFrame, seed: int = 0, weight=cyclic_weight, max_repeats: float = MAX_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with size, source_size, target, copies and taken.

    ``docs`` has doc_id, text, source and any other columns; they stay inside
    ``doc``, so no name can clash. A null text has no words and a null source
    is a source. Rows that repeat doc_id and text are decided alike. Of
    ``seeds`` seeds from ``seed`` on, each source uses the best.
    """
    hand = Handover(docs.sparkSession)
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = hand.write(source_targets(sizes, weight, max_repeats), "source-targets")
    targets = targets.withColumnRenamed("source", "target_source")
    # Usually a few sources; past the bound, a shuffled join whose large sources Spark splits.
    targets = hand.write(_best_seeds(docs, sent_if_small(targets, BROADCAST_SOURCES), range(seed, seed + seeds)), "source-seeds")
    targets = sent_if_small(targets, BROADCAST_SOURCES)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = rows.join(targets, F.col("doc.source").eqNullSafe(F.col("target_source")))
    return (
        joined.withColumn("size", word_count(F.col("doc.text")))
        .withColumn("copies", copies(F.col("rate"), F.col("seed"), F.xxhash64("doc.doc_id", "doc.text")))
        .select("doc", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix_sources(docs: DataFrame, seed: int = 0, weight=cyclic_weight, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``."""
    plan = plan_mix(docs, seed, weight, max_repeats).where(F.col("copies") > 0)
    return plan.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
