"""Removing passages that occur more than once, with a count-min prefilter.

A window is a run of 35 words. Shuffling every window of a corpus to count it
would cost many times the corpus, so the work is done in two passes:

1. Each task counts in a count-min sketch, and the sketches are added up. Only
   each window's anchors are counted, its runs of eight words with the smallest
   hash. Equal windows have equal anchors at different places, so an anchor's
   count, and what the sketch makes of it, is never less than its window's: no
   repeated window is missed.
2. Windows whose anchor seems repeated are grouped exactly. Those that turn out
   to be single are sent back to their documents; all others are removed.

A sketch cell only matters as "two or more", so the merged sketch is one bit a
cell, and what tasks send grows with the text and not with the sketch's size.

A sketch too large for one worker stays spread over the cluster, as a table of
its occupied cells. Each text then gets the cells that it shares by a join, so
the share of windows that the second pass groups is the same for any input.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.handover import Handover
from tallyworks.llm.hashing import sequence_hashes, word_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
# Two rows of up to 2^29 cells: at most 128 MB in each worker, enough for some 6 GB of text.
SKETCH_ROWS = 2
MAX_CELL_BITS = 29
BLOCK_BITS = 16
_FLUSH = 1 << 22
_sketches: dict[str, np.ndarray] = {}


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


class Windows:
    """The windows of one text: hashes of their words and of their anchors."""

    def __init__(self, text: str | None, width: int = WINDOW_WORDS):
        self.words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
        self.width = width
        self.count = max(0, len(self.words) - width + 1)
        if self.count:
            short = min(ANCHOR_WORDS, width)
            self._runs = sequence_hashes(self.words, short)
            self._span = width - short + 1
            self.anchors = _sliding(self._runs, self._span, np.minimum)

    def anchor_places(self) -> np.ndarray:
        """The anchors' hashes, one for each place in the text that is an anchor of some window."""
        edge = np.zeros(self._span - 1, dtype=np.uint64)
        chosen = _sliding(np.concatenate([edge, self.anchors, edge]), self._span, np.maximum) == self._runs
        return self._runs[chosen]

    def hashes(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits for each window in ``at``: of its words in order, and of their sum."""
        total = np.concatenate([[np.uint64(0)], np.cumsum(self.words, dtype=np.uint64)])
        sums = (total[at + self.width] - total[at]) >> np.uint64(32)
        return sequence_hashes(self.words, self.width)[at].view(np.int64), sums.astype(np.uint32).view(np.int32)


def _cells(anchors: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    return (anchors >> np.uint64(32 * row)) & np.uint64((1 << cell_bits) - 1)


def _seems_repeated(windows: Windows, sketch: np.ndarray, cell_bits: int) -> np.ndarray:
    """Starts of the windows whose anchor is counted twice or more in every row."""
    left = np.arange(windows.count)
    for row in range(SKETCH_ROWS):
        cells = _cells(windows.anchors[left], row, cell_bits)
        left = left[(sketch[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return left


def _sketch_rows(anchors: np.ndarray, cell_bits: int) -> Iterator[dict]:
    """A task's sketch as the cells counted once and more often, by row and block of cells."""
    for row in range(SKETCH_ROWS):
        cells, counts = np.unique(_cells(anchors, row, cell_bits), return_counts=True)
        blocks, starts = np.unique(cells >> np.uint64(BLOCK_BITS), return_index=True)
        low, many = cells.astype(np.uint16), counts > 1
        for block, start, end in zip(blocks, starts, [*starts[1:], len(cells)], strict=True):
            part, more = low[start:end], many[start:end]
            yield {"row": row, "block": int(block), "once": part[~more].tobytes(), "more": part[more].tobytes()}


_SKETCH = pa.schema({"row": pa.int32(), "block": pa.int64(), "once": pa.binary(), "more": pa.binary()})


def _merge_blocks(group: pa.Table) -> pa.Table:
    """Add up one block of cells; a bit says whether a cell's count is two or more."""
    counts = np.zeros(1 << BLOCK_BITS, dtype=np.uint8)
    for once, more in zip(group["once"], group["more"], strict=True):
        cells = np.frombuffer(once.as_py(), dtype=np.uint16)
        counts[cells] = np.minimum(counts[cells] + 1, 2)
        counts[np.frombuffer(more.as_py(), dtype=np.uint16)] = 2
    bits = np.packbits(counts == 2, bitorder="little").tobytes()
    return pa.table({"row": group["row"][:1], "block": group["block"][:1], "bits": pa.array([bits], pa.binary())})


def _wanted_cell_bits(texts: DataFrame, width: int) -> int:
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Eight cells an anchor: words take about six bytes, and 2 of 29 are anchors.
    return max(BLOCK_BITS, int(size / 6 * 2 / (max(width - ANCHOR_WORDS, 0) + 2) * 8).bit_length())


def _build_sketch(texts: DataFrame, width: int, cell_bits: int) -> np.ndarray:
    """The merged sketch, one bit a cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for text in batch.column("text"):
                windows = Windows(text.as_py(), width)
                if windows.count:
                    held.append(windows.anchor_places())
                    n += len(held[-1])
                if n > _FLUSH:
                    yield pa.RecordBatch.from_pylist(list(_sketch_rows(np.concatenate(held), cell_bits)), _SKETCH)
                    held, n = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(list(_sketch_rows(np.concatenate(held), cell_bits)), _SKETCH)

    partial = texts.select("text").mapInArrow(count, "row int, block bigint, once binary, more binary")
    merged = partial.groupBy("row", "block").applyInArrow(_merge_blocks, "row int, block bigint, bits binary")
    sketch = np.zeros((SKETCH_ROWS, 1 << (cell_bits - 3)), dtype=np.uint8)
    step = 1 << (BLOCK_BITS - 3)
    for row, block, bits in merged.toLocalIterator():
        sketch[row, block * step : (block + 1) * step] = np.frombuffer(bits, dtype=np.uint8)
    return sketch


def _with_shared_cells(texts: DataFrame, width: int, hand: Handover) -> DataFrame:
    """``texts`` with ``shared``, the cells of each text's anchors that are counted twice or more.

    The sketch is one row of 2^64 cells, of which only occupied ones take space.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, place in zip(batch.column("text"), batch.column("place"), strict=True):
                windows = Windows(text.as_py(), width)
                if windows.count:
                    found, counts = np.unique(windows.anchor_places().view(np.int64), return_counts=True)
                    places = np.full(len(found), place.as_py(), np.int64)
                    yield pa.RecordBatch.from_arrays([places, found, counts.astype(np.int64)], ["place", "cell", "n"])

    counted = texts.select("text", "place").mapInArrow(cells, "place bigint, cell bigint, n bigint")
    counted = hand.write(counted, "cells")
    repeated = counted.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell")
    shared = counted.join(repeated, "cell").groupBy("place").agg(F.collect_set("cell").alias("shared"))
    found = hand.write(texts.join(shared, "place", "left"), "texts-with-shared-cells")
    hand.drop(counted)
    return found


def _covered(starts: np.ndarray, width: int, words: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``starts``."""
    edge = np.zeros(words + 1, dtype=np.int64)
    edge[starts] += 1
    edge[starts + width] -= 1
    return np.cumsum(edge[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, max_cell_bits: int = MAX_CELL_BITS
) -> DataFrame:
    """doc_id, n_words, n_removed and text for every row of ``docs`` (doc_id, text).

    Every word covered by a window that also starts anywhere else, in the same
    text or another, is removed, at all its places; text is the rest, joined by
    single spaces. Windows are judged on the texts as given. Null texts have no
    words. Repeated rows repeat each other's windows. Other columns are ignored.
    A sketch of more than 2^``max_cell_bits`` cells is not sent to the workers
    but stays a table; the result is the same.
    """
    hand = Handover(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("place"))
    cell_bits = _wanted_cell_bits(texts, width)
    if cell_bits > max_cell_bits:
        texts = _with_shared_cells(texts, width, hand)
        sent = None
    else:
        texts = texts.withColumn("shared", F.lit(None).cast("array<bigint>"))
        sent = docs.sparkSession.sparkContext.broadcast(_build_sketch(texts, width, cell_bits))
    name = uuid.uuid4().hex

    def merged_sketch() -> np.ndarray:
        if name not in _sketches:  # a worker process serves many tasks
            _sketches.clear()
            _sketches[name] = sent.value
        return _sketches[name]

    def seems_repeated(windows: Windows, shared: pa.ListScalar) -> np.ndarray:
        if sent:
            return _seems_repeated(windows, merged_sketch(), cell_bits)
        cells = shared.values.to_numpy() if shared.is_valid else np.zeros(0, np.int64)
        return np.flatnonzero(np.isin(windows.anchors.view(np.int64), cells))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, n = [], 0
            for text, shared, place in zip(*map(batch.column, ("text", "shared")), batch.column("place").to_pylist(), strict=True):
                windows = Windows(text.as_py(), width)
                at = seems_repeated(windows, shared) if windows.count else ()
                if len(at):
                    held.append((*windows.hashes(at), np.full(len(at), place, np.int64), at.astype(np.int32)))
                    n += len(at)
                if n > _FLUSH // 8:
                    yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*held, strict=True)], list("abpw"))
                    held, n = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*held, strict=True)], list("abpw"))

    found = texts.select("text", "shared", "place").mapInArrow(suspects, "a bigint, b int, p bigint, w int")
    grouped = found.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("p").alias("single_in"), F.max("w").alias("w"))
    singles = grouped.where("n = 1").groupBy("single_in").agg(F.collect_list("w").alias("singles"))
    singles = hand.write(singles, "single-windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, shared, single in zip(*map(batch.column, ("text", "shared", "singles")), strict=True):
                text = text.as_py() or ""
                windows = Windows(text, width)
                words = text.encode("utf-8", "surrogatepass").split()
                removed = 0
                if windows.count:
                    at = seems_repeated(windows, shared)
                    if single.is_valid:
                        at = np.setdiff1d(at, single.values.to_numpy(), assume_unique=True)
                    gone = _covered(at, width, len(words))
                    removed = int(gone.sum())
                    words = compress(words, ~gone) if removed else words
                n_words.append(len(windows.words))
                n_removed.append(removed)
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    rows = texts.join(singles, F.col("place") == F.col("single_in"), "left").select("doc_id", "text", "shared", "singles")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(remove, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
