"""Near-duplicate documents by MinHash, sequential Bayesian pruning and an exact check.

A text is the set of its runs of five words. Texts with equal sets are one node
from the start. Each node gets a signature of 128 hashes, cut into 32 bands of
four; nodes that agree in a band share a bucket and may be similar.

Sending every pair of a bucket to a join would grow with the square of a group
of copies. Instead, buckets are settled in two steps. First each bucket's most
central member, the one that shares most buckets with others, is compared with
the rest: in a group of copies that is usually the text the others came from,
and most buckets turn out to be one component. In those that are not, every
member outside the main component is compared with all others, in blocks of
bounded size that return a link per component and no pairs. So each pair that
could join two components is compared in the end.

A comparison looks at the signatures in batches and stops when the chance that
the pair is similar enough, given the matches so far, falls under the chosen
miss probability. What survives is checked on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.components import connected_components
from tallyworks.llm.handover import Handover, sent_if_small
from tallyworks.llm.hashing import mix, sequence_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at the threshold misses all 32 bands of 4 hashes with a probability of 5e-6.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
BATCH = 32
MISS_PROBABILITY = 1e-6
BLOCK_ROWS = 512
# Up to so many numbers in all sets and signatures (some 256 MB), few tasks write each table.
SMALL_NUMBERS = 1 << 25
_TILE = 1 << 14


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, with A-Z lower-cased.

    A text with fewer words is one run; one without words has none.
    """
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    return np.unique(sequence_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    odd = rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd[:, None], rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of each of 128 permutations over the set."""
    factor, flip = _permutations()
    low = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(low), _TILE):
        np.minimum(least, ((low[start : start + _TILE] ^ flip) * factor).min(axis=1), out=least)
    return least


def _set_key(items: np.ndarray) -> int:
    """A 63-bit hash of the whole set."""
    total = mix(items ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(items))
    return int(mix(np.array([total]))[0] >> np.uint64(1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, signed = [], [], []
        for text in batch.column("text"):
            items = shingles(text.as_py())
            sizes.append(len(items))
            nodes.append(_set_key(items) if len(items) else None)
            signed.append(signature(items).tobytes() if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(nodes, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(signed, pa.binary()),
            ],
            ["doc_id", "text_key", "node", "n_shingles", "signature"],
        )


@lru_cache(maxsize=8)
def least_matches(miss: float = MISS_PROBABILITY, percent: int = SIMILARITY_PERCENT) -> tuple[int, ...]:
    """For each batch, the matches under which a pair is pruned.

    With every similarity equally likely at first, m matches in n hashes leave
    a chance of sum(C(n+1, i) t^i (1-t)^(n+1-i), i <= m) that it is t or more.
    """
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
            for c in ("signature_a", "signature_b")
        )
        alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
        for i, least in enumerate(least_matches()):
            part = slice(i * BATCH, (i + 1) * BATCH)
            matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(text.as_py()) for text in batch.column("text")]
        nodes = [_set_key(items) if len(items) else None for items in sets]
        # Rows that share an id but not the text are told apart by their sets.
        same = [i for i, node in enumerate(batch.column("node").to_pylist()) if node == nodes[i]]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("node").take(pa.array(same, pa.int64())),
                pa.array([sets[i].view(np.int64) for i in same], pa.list_(pa.int64())),
            ],
            ["node", "items"],
        )


def _full_sets(wanted: DataFrame, texts: DataFrame, nodes: DataFrame, hand: Handover) -> DataFrame:
    """(node, items): the whole shingle sets of the nodes in ``wanted``."""
    readers = hand.write(nodes.select("node", "doc_id").join(wanted, "node").toDF("node", "reader"), "readers")
    found = texts.join(sent_if_small(readers), F.col("doc_id").eqNullSafe(F.col("reader"))).select("node", "text")
    sets = hand.write(hand.gather(found.distinct()).mapInArrow(_sets, "node bigint, items array<bigint>"), "sets")
    hand.drop(readers)
    return sets


def _central_pairs(members: DataFrame, hand: Handover) -> DataFrame:
    """Pairs (a, b) of each bucket's most central member with its other members."""
    weight = members.groupBy("node").agg(F.sum("members").alias("weight"))
    weight = hand.write(weight, "weights")
    # Buckets that share their members also agree on ties.
    rank = F.col("weight") * 1024 + F.pmod(F.xxhash64("node"), F.lit(1024))
    pivots = hand.write(members.join(weight, "node").groupBy("bucket").agg(F.max_by("node", rank).alias("pivot")), "pivots")
    pairs = members.join(pivots, "bucket").where("node != pivot")
    return pairs.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def _compare(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, hand: Handover) -> DataFrame:
    """Links among candidate pairs: pruned by signature, then confirmed on full sets."""
    signed = nodes.select("node", "n_shingles", "signature")
    both = pairs.join(signed.toDF("a", "size_a", "signature_a"), "a").join(signed.toDF("b", "size_b", "signature_b"), "b")
    # Sets whose sizes differ too much can't share enough.
    fits = 100 * F.least("size_a", "size_b") >= SIMILARITY_PERCENT * F.greatest("size_a", "size_b")
    survivors = hand.write(hand.gather(both.where(fits)).mapInArrow(_prune, "a bigint, b bigint"), "survivors")
    sets = _full_sets(survivors.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts, nodes, hand)
    full = survivors.join(sets.toDF("b", "items_b"), "b").join(sets.toDF("a", "items_a"), "a")
    common = F.size(F.array_intersect("items_a", "items_b")).cast("bigint")
    union = F.size("items_a") + F.size("items_b") - common
    links = hand.write(full.where(100 * common >= SIMILARITY_PERCENT * union).select("a", "b"), "links")
    hand.drop(survivors, sets)
    return links


def _alive(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of two lists of signatures are not pruned."""
    matches = np.zeros((len(left), len(right)), dtype=np.int16)
    alive = np.ones(matches.shape, dtype=bool)
    for i, least in enumerate(least_matches()):
        for k in range(i * BATCH, (i + 1) * BATCH):
            matches += left[:, k, None] == right[None, :, k]
        alive &= matches >= least
    return alive


def _common_items(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many items each set of ``left`` shares with each of ``right``."""
    every = [*left, *right]
    items, place, counts = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(every)), [len(x) for x in every])
    shared = counts[place] > 1
    place, row = np.cumsum(counts > 1)[place[shared]] - 1, row[shared]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        part = slice(*np.searchsorted(place, (start, start + columns)))
        has = np.zeros((len(every), columns), dtype=np.float32)
        has[row[part], place[part] - start] = 1
        common += has[: len(left)] @ has[len(left) :].T
    return common.astype(np.int64)


def _link_block(block: pa.Table) -> pa.Table:
    """Links of a block's outsiders with its members in other components, one for each component."""
    out = block.filter(block["outsider"])
    others = block.filter(pc.invert(block["outsider"]))
    pairs: list[tuple[int, int]] = []
    if out.num_rows and others.num_rows:
        signed = [np.frombuffer(b"".join(t["signature"].to_pylist()), np.uint32).reshape(-1, HASHES) for t in (out, others)]
        groups = [t["component"].to_numpy() for t in (out, others)]
        alive = _alive(*signed) & (groups[0][:, None] != groups[1][None, :])
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if len(rows):
            sets = [[t["items"][int(i)].values.to_numpy() for i in at] for t, at in ((out, rows), (others, columns))]
            common = _common_items(*sets)
            sizes = [np.array([len(x) for x in part]) for part in sets]
            linked = 100 * common >= SIMILARITY_PERCENT * (sizes[0][:, None] + sizes[1][None, :] - common)
            linked &= alive[np.ix_(rows, columns)]
            names = [t["node"].to_numpy() for t in (out, others)]
            for i, row in enumerate(linked):
                near = columns[row]
                _, first = np.unique(groups[1][near], return_index=True)
                pairs += [(int(names[0][rows[i]]), int(names[1][j])) for j in near[first]]
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def _settle(members: DataFrame, components: DataFrame, nodes: DataFrame, texts: DataFrame, hand: Handover) -> DataFrame:
    """Links between the components that still share a bucket."""
    placed = members.where("members > 2").join(components, "node", "left")
    placed = hand.write(placed.withColumn("component", F.coalesce("component", "node")), "placed-members")
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max_by("component", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outside"))
    mixed = hand.write(mixed.where("outside > 0"), "mixed-buckets")
    open_members = hand.write(placed.join(mixed, "bucket"), "open-members")
    sets = _full_sets(open_members.select("node").distinct(), texts, nodes, hand)
    known = hand.write(sets.join(nodes.select("node", "signature"), "node"), "open-sets")

    # Blocks of members meet blocks of outsiders, so no task holds more than two of them.
    def blocks(rows: str) -> Column:
        return F.ceil(F.col(rows) / F.lit(BLOCK_ROWS)).cast("int")

    def own(rows: str) -> Column:
        return F.pmod(F.xxhash64("node"), blocks(rows)).cast("int")

    def every(rows: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(rows) - 1))

    sides = open_members.select(
        "bucket", "node", "component", F.lit(False).alias("outsider"), own("members").alias("x"), every("outside").alias("y")
    ).union(
        open_members.where("component != main").select(
            "bucket", "node", "component", F.lit(True), every("members"), own("outside")
        )
    )
    links = sides.join(known, "node").groupBy("bucket", "x", "y").applyInArrow(_link_block, "a bigint, b bigint")
    links = hand.write(links.distinct(), "links")
    hand.drop(placed, mixed, open_members, sets, known)
    return links


def group_near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key for every row of ``docs`` (doc_id, text).

    Two texts are linked when their sets share at least 75 % of their union.
    component_id is the smallest doc_id that links reach, and that document is
    kept. Null and blank texts have an empty set and are linked with nothing.
    Rows that repeat a doc_id are judged by their own texts; a component has no
    id only when none of its rows has one. Other columns are ignored. text_key
    is a hash of the text, which tells rows of one doc_id apart.
    """
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = Handover(docs.sparkSession).write(
        texts.withColumn("text_key", F.xxhash64("text")).mapInArrow(
            _signatures, f"doc_id {kind}, text_key bigint, node bigint, n_shingles bigint, signature binary"
        ),
        "signatures",
    )
    numbers = signed.agg(F.sum(F.col("n_shingles") + HASHES)).first()[0] or 0
    hand = Handover(docs.sparkSession, small=numbers <= SMALL_NUMBERS)
    nodes = signed.where("node is not null").groupBy("node", "n_shingles", "signature").agg(F.min("doc_id").alias("doc_id"))
    nodes = hand.write(nodes, "nodes")

    band = f"xxhash64(i, substring(signature, i * {4 * BAND_ROWS} + 1, {4 * BAND_ROWS}))"
    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> {band})")
    banded = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = hand.write(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    members = hand.write(banded.join(shared, "bucket"), "members")

    links = _compare(_central_pairs(members, hand), nodes, texts, hand)
    components = hand.write(connected_components(links), "components")
    links = components.union(_settle(members, components, nodes, texts, hand))
    components = hand.write(connected_components(links.toDF("a", "b")), "components")
    placed = nodes.select("node", "doc_id").join(components, "node", "left")
    placed = hand.write(placed.withColumn("component", F.coalesce("component", "node")), "placed")
    names = hand.write(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")), "names")
    named = placed.join(names, "component").select("node", "component_id")
    named = hand.write(named, "named")
    return signed.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("node").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
        "text_key",
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the kept document of each group, all columns as they are.

    Rows that repeat both doc_id and text are one document.
    """
    hand = Handover(docs.sparkSession)
    gone = group_near_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("gone"), "text_key")
    gone = sent_if_small(hand.write(gone, "near-copies"))
    same = docs["doc_id"].eqNullSafe(gone["gone"]) & (F.xxhash64(docs["text"]) == gone["text_key"])
    return docs.join(gone, same, "left_anti")
