"""Connected components of a graph of links, as DataFrame joins.

Links are contracted in alternating steps: every node hands its larger
neighbours to its smallest one, then its smaller neighbours likewise. The
links end as stars around each component's smallest node, after a number of
rounds that grows with the logarithm of the longest chain. A node's minimum is
aggregated in each task first, and joined from a written table, so a node with
very many links is one that Spark can split. Up to a million links need no such
table: the minima are sent to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.handover import BROADCAST_ROWS, Handover


def _hand_over(links: DataFrame, hand: Handover, larger: bool, small: bool) -> DataFrame:
    """One step over links (a, b) with a < b."""
    seen = links.union(links.select("b", "a")) if larger else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = seen.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    least = F.broadcast(least) if small else hand.write(least, "least-neighbours")
    joined = seen.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("least").alias("a"), "b")
    else:
        moved = joined.select(F.col("least").alias("a"), "b").union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    out = hand.write(moved.where("a < b").distinct(), "links")
    if not small:
        hand.drop(least)
    return out


def _are_stars(links: DataFrame) -> bool:
    """Whether each distinct link (a, b) with a < b joins the centre of a star to a node with no other link."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("lower"), F.lit(0).alias("upper")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    degree = ends.groupBy("node").agg(F.max("lower").alias("lower"), F.sum("upper").alias("upper"))
    return degree.where("upper > 0 and upper + lower > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b: bigint); component is the smallest node.

    Repeated links, either direction and links of a node to itself are allowed;
    nodes without a link to another are not returned. ``links`` is read twice.
    """
    small = links.count() <= BROADCAST_ROWS
    hand = Handover(links.sparkSession, small)
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    current = hand.write(ordered, "links")
    while not _are_stars(current):
        for larger in (True, False):
            after = _hand_over(current, hand, larger, small)
            hand.drop(current)
            current = after
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        current.select("a", "a").distinct()
    )
