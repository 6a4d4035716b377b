"""Alignment of two tokenizers' tokens over the same texts.

One tokenizer is a byte-level BPE (``tokenizers``, A), the other a sentencepiece
model (B); both see each text after a space. Tokens whose bytes overlap are
linked, and places where tokens of both end cut a text into groups.

The two token lists of a text are merged like sorted lists. All texts of a
batch are merged in lockstep: one state vector holds a pointer into A and one
into B for every lane, each step links the tokens under the pointers, advances
those that end first and marks a cut where both end, and lanes that are done
leave the vector. Neither tokenizer joins bytes across a single space between
other characters, so a long text takes as many lanes as its length deserves.

How many documents of the corpus hold a linked id pair is counted from the
written alignment. Pair counts go to every task while they are few; otherwise
the links are joined with them.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.handover import Handover, limit_arrow_batches
from tallyworks.llm.tokens import read_file

# A single space between characters that are not white space.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
# Without these, every space is a single one.
_WIDE = re.compile(r"\A\s|\s\s|\s\Z")
LANE_PIECES = 64
REMEMBERED_PIECES = 150_000
ENCODED_AT_ONCE = 4096
BYTES_AT_ONCE = 2 << 20
LINKS_AT_ONCE = 1 << 18
# 17 bytes a pair in every worker: 51 MB.
BROADCAST_PAIRS = 3_000_000
_ID_BITS = 20
# The usual split of byte-level vocabularies, as ``tokenizers`` names it and as a pattern.
BYTE_LEVEL_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_state: dict[str, object] = {}


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """Token ids of several texts in a row, as lanes whose bytes are the same for both tokenizers."""

    a: np.ndarray
    b: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray
    lane_stops: np.ndarray  # after each text's last lane


def _byte_level_encoder(spec: bytes):
    """For a byte-level BPE in a ``tokenizers`` file: a function from strings to token ids, and each id's bytes."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec.decode())
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    alphabet = _byte_alphabet()
    names = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {bytes(map(alphabet.__getitem__, name)): i for name, i in names.items() if set(name) <= alphabet.keys()}
    whole = json.loads(spec)
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in whole["model"]["merges"]]
    by_rank = [names[m] for m in merges] == list(range(len(ranks) - len(merges), len(ranks)))
    if by_rank and whole["normalizer"] is None and whole["pre_tokenizer"] == BYTE_LEVEL_SPLIT:
        # Merges in the order of their ids are what tiktoken applies, in a third of the time.
        import tiktoken

        encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda texts: list(map(encode, texts)), {i: b for b, i in ranks.items()}
    return (
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        {i: b for b, i in ranks.items()},
    )


class PairEncoder:
    """Encodes texts with both tokenizers, each different piece between single spaces once."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        # Spark runs a worker for each core; threads of their own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece

        encode_a, a_bytes = _byte_level_encoder(byte_level)
        model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        b_bytes = {
            i: bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        }
        if max(*a_bytes, *b_bytes) >= 1 << _ID_BITS:
            raise ValueError("a vocabulary has more than a million tokens")
        self.a_sizes, self.b_sizes = (
            np.array([len(v.get(i, b"")) for i in range(max(v) + 1)], dtype=np.int64) for v in (a_bytes, b_bytes)
        )
        self._whole_words = not any(re.search("[^▁]▁", name) for name in names)
        self._known_a: dict[str, bytes] = {}
        self._known_b: dict[str, bytes] = {}
        self._altered: set[str] = set()
        self._sides = (
            # The second tokenizer puts the space before a text by itself.
            (self._known_a, lambda part: encode_a([f" {p}" for p in part]), a_bytes.__getitem__),
            (self._known_b, lambda part: model.encode(part, num_threads=1), b_bytes.__getitem__),
        )

    def _learn(self, missing: list[str]) -> None:
        for start in range(0, len(missing), ENCODED_AT_ONCE):
            part = missing[start : start + ENCODED_AT_ONCE]
            for known, encode, spelled in self._sides:
                found = encode(part)
                ids, at = array("i", chain.from_iterable(found)), 0
                raw = ids.tobytes()
                for piece, own in zip(part, found, strict=True):
                    known[piece] = raw[at : at + 4 * len(own)]
                    at += 4 * len(own)
                if b"".join(map(spelled, ids)) != f" {' '.join(part)}".encode():
                    self._altered.update(p for p, own in zip(part, found, strict=True) if b"".join(map(spelled, own)) != f" {p}".encode())

    def _encode_pieces(self, pieces: pa.DictionaryArray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of all pieces in a row and where each piece's end, by both tokenizers."""
        different = pieces.dictionary.to_pylist()
        missing = [p for p in different if p not in self._known_a]
        if len(self._known_a) + len(missing) > REMEMBERED_PIECES:
            # The pieces seen last hold the frequent ones.
            for known, *_ in self._sides:
                kept = {p: known[p] for p in different if p in known}
                known.clear()
                known.update(kept)
            self._altered.intersection_update(kept)
        self._learn(missing)
        out = []
        for known, *_ in self._sides:
            own = [known[p] for p in different]
            stops = np.cumsum([len(ids) // 4 for ids in own], dtype=np.int64)
            lists = _lists(stops, np.frombuffer(b"".join(own), dtype=np.int32)).take(pieces.indices)
            out.append((lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)))
        return out

    def encode(self, texts: list[str | None]) -> Tokens:
        """A text that either tokenizer does not give back byte by byte has no tokens."""
        cut = [self._cut(t) if t else [] for t in texts]
        pieces = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        sides = self._encode_pieces(pieces)
        if not self._altered.isdisjoint(pieces.dictionary.to_pylist()):
            return self.encode([None if not self._altered.isdisjoint(own) else t for t, own in zip(texts, cut, strict=True)])
        stops = np.cumsum([len(own) for own in cut], dtype=np.int64)
        ends = [np.arange(start + LANE_PIECES, stop, LANE_PIECES) for start, stop in zip([0, *stops], stops, strict=False)]
        lanes = np.concatenate([x for end, stop in zip(ends, stops, strict=True) for x in (end, [stop])] or [stops]).astype(np.int64)
        lanes = np.unique(lanes[lanes > 0])  # texts without pieces have no lane
        (a, a_stops), (b, b_stops) = sides
        return Tokens(a, b, a_stops[lanes - 1], b_stops[lanes - 1], np.searchsorted(lanes, stops, side="right"))

    def _cut(self, text: str) -> list[str]:
        if not self._whole_words:
            return [text]
        return _BREAK.split(text) if _WIDE.search(text) else text.split(" ")


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_stops: np.ndarray, b_stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Moves of all lanes in a row, and the number of moves of each.

    ``a_ends`` and ``b_ends`` are the byte ends of all tokens, counted over all
    lanes. Every move is a link between the tokens under the pointers: 1 and 2
    advance only A or only B, and 3 advances both, which is a cut.
    """
    a, b = np.append(0, a_stops)[:-1], np.append(0, b_stops)[:-1]
    out = a + b  # a lane makes at most as many moves as it has tokens
    moves = np.zeros(len(a_ends) + len(b_ends), dtype=np.uint8)
    stop, lane = a_stops, np.arange(len(a_stops))
    sizes = np.zeros(len(a_stops), dtype=np.int64)
    first = out.copy()
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        a_moves, b_moves = a_end <= b_end, b_end <= a_end
        moves[out] = a_moves + 2 * b_moves.astype(np.uint8)
        a, b, out = a + a_moves, b + b_moves, out + 1
        going = a < stop
        if not going.all():
            done = ~going
            sizes[lane[done]] = out[done] - first[lane[done]]
            a, b, out, stop, lane = a[going], b[going], out[going], stop[going], lane[going]
    return moves[moves > 0], sizes


def _parts(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """Slices whose sizes add up to ``limit`` at most; a larger row stands alone."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _lists(stops: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(values))


def _strings(stops: np.ndarray, values: np.ndarray) -> pa.Array:
    offsets = np.append(0, stops).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """place, doc_id, a_ids, b_ids and moves for every row of ``docs`` (doc_id, text), as a written table.

    Each text is encoded after a space, without special tokens; their strings
    in it are plain text. ``moves`` has a byte for each link, see
    ``merge_in_lockstep``. Null and empty texts have no tokens, nor has a text
    that one tokenizer alters. ``place`` is a number of each row's own, so
    repeated rows stay apart. Other columns are ignored. Lowers the session's Arrow
    batch size to 1,000 rows.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    files = [read_file(spark, path) for path in (byte_level_path, pieces_path)]
    shared = spark.sparkContext.broadcast(files)
    name = uuid.uuid4().hex

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _state:  # a worker process serves many tasks
            _state.clear()
            _state[name] = PairEncoder(*shared.value)
        encoder, place = _state[name], TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in _parts(batch, pc.binary_length(batch.column("text")), BYTES_AT_ONCE):
                t = encoder.encode(part.column("text").to_pylist())
                ends = np.cumsum(encoder.a_sizes[t.a]), np.cumsum(encoder.b_sizes[t.b])
                moves, sizes = merge_in_lockstep(*ends, t.a_stops, t.b_stops)
                a_stops, b_stops, move_stops = (np.append(0, x)[t.lane_stops] for x in (t.a_stops, t.b_stops, np.cumsum(sizes)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(place, place + part.num_rows)),
                        part.column("doc_id"),
                        _lists(a_stops, t.a),
                        _lists(b_stops, t.b),
                        _strings(move_stops, moves),
                    ],
                    ["place", "doc_id", "a_ids", "b_ids", "moves"],
                )
                place += part.num_rows

    kind = docs.schema["doc_id"].dataType.simpleString()
    aligned = docs.select("doc_id", "text").mapInArrow(
        align, f"place bigint, doc_id {kind}, a_ids array<int>, b_ids array<int>, moves binary"
    )
    return Handover(spark).write(aligned, "aligned-tokens")


@dataclass
class Links:
    """The links of several aligned texts in a row."""

    text: np.ndarray  # number of each link's text
    pair: np.ndarray  # ids of both tokens as one number
    moves: np.ndarray


def _ids(batch: pa.RecordBatch, side: str) -> np.ndarray:
    return batch.column(side).flatten().to_numpy()


def links_of(batch: pa.RecordBatch) -> Links:
    """All links: each pointer stands where the moves before it have led."""
    moves = np.frombuffer(b"".join(batch.column("moves").to_pylist()), dtype=np.uint8)
    pair = np.zeros(len(moves), dtype=np.int64)
    for side, bit in (("a_ids", 1), ("b_ids", 2)):
        moved = (moves & bit) > 0
        pair = pair << _ID_BITS | _ids(batch, side)[np.cumsum(moved) - moved]
    sizes = pc.binary_length(batch.column("moves")).to_numpy(zero_copy_only=False)
    return Links(np.repeat(np.arange(batch.num_rows), sizes), pair, moves)


def _aligned_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _parts(batch, pc.binary_length(batch.column("moves")), LINKS_AT_ONCE)


def _held_pairs(links: Links) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair and number of links for each different pair of each text."""
    key, times = np.unique(links.text << 2 * _ID_BITS | links.pair, return_counts=True)
    return key >> 2 * _ID_BITS, key & ((1 << 2 * _ID_BITS) - 1), times


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _state.clear()  # the tokenizers are not needed any more
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    for part in _aligned_parts(batches):
        held.append(_held_pairs(links_of(part))[1])
        size += len(held[-1])
        if size > 8 * LINKS_AT_ONCE:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """pair, n (texts that hold it linked) and best (whether no pair with the same A id has more), as a written table."""
    hand = Handover(aligned.sparkSession)
    partial = aligned.select("a_ids", "b_ids", "moves").mapInArrow(_count_pairs, "pair bigint, n bigint")
    counts = hand.write(partial.groupBy("pair").agg(F.sum("n").alias("n")), "linked-pairs")
    a = F.shiftright("pair", _ID_BITS)
    most = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    judged = hand.write(counts.withColumn("a", a).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "judged-pairs")
    hand.drop(counts)
    return judged


@lru_cache(maxsize=1)
def _written_ids(size: int) -> pa.Array:
    """Every id in decimal, followed by a comma, a bar, a semicolon and nothing."""
    return pa.array([f"{i}{end}" for end in (",", "|", ";", "") for i in range(size)])


def groups_as_text(batch: pa.RecordBatch, links: Links) -> pa.Array:
    """Groups as ``a1,a2|b1;a3|b2,b3``: ids of A and of B between two cuts."""
    cut = links.moves == 3
    group = np.cumsum(cut) - cut
    a_moves, b_moves = links.moves & 1 > 0, links.moves & 2 > 0
    a_ids, b_ids = _ids(batch, "a_ids"), _ids(batch, "b_ids")
    size = 1 << int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length()
    order = np.zeros(len(a_ids) + len(b_ids), dtype=np.int64)
    # A group's A ids come after all B ids of the groups before it, its B ids after its own A ids too.
    order[np.arange(len(a_ids)) + np.append(0, np.cumsum(b_moves)[cut])[group[a_moves]]] = a_ids + size * cut[a_moves]
    order[np.arange(len(b_ids)) + np.cumsum(a_moves)[cut][group[b_moves]]] = b_ids + 2 * size * cut[b_moves]
    stops = np.cumsum(sum(pc.list_value_length(batch.column(c)).to_numpy() for c in ("a_ids", "b_ids")), dtype=np.int64)
    order[stops[stops > 0] - 1] = order[stops[stops > 0] - 1] % size + 3 * size
    words = _written_ids(size).take(pa.array(order))
    # The words lie in one buffer, one after the other.
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int32)[: len(words) + 1] if len(words) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.string(), len(stops), [None, pa.py_buffer(offsets[np.append(0, stops)]), words.buffers()[2]])


def describe_alignment(aligned: DataFrame, pairs: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """What two tokenizers share in every row of ``aligned``, given the corpus's linked ``pairs``.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is their A id's most frequent), count_sum (pair counts over all links)
    and groups, see ``groups_as_text``. Texts without tokens have zeros and ''.
    """
    spark = aligned.sparkSession
    few = pairs.count() <= broadcast_pairs
    table = pairs.orderBy("pair").toArrow() if few else pa.table({c: pa.array([], t) for c, t in (("pair", pa.int64()), ("n", pa.int64()), ("best", pa.bool_()))})
    shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _aligned_parts(batches):
            links = links_of(part)
            n_best = count_sum = np.zeros(part.num_rows)
            if few and len(links.pair):
                text, pair, times = _held_pairs(links)
                known, n, best = shared.value
                at = np.searchsorted(known, pair)
                n_best = np.bincount(text, times * best[at], part.num_rows)
                count_sum = np.bincount(text, times * n[at], part.num_rows)
            sizes = [pc.list_value_length(part.column(c)).cast(pa.int64()) for c in ("a_ids", "b_ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in ("place", "doc_id")),
                    *sizes,
                    *(
                        pa.array(x.astype(np.int64))
                        for x in (
                            np.bincount(links.text, links.moves == 3, part.num_rows),
                            np.bincount(links.text, minlength=part.num_rows),
                            n_best,
                            count_sum,
                        )
                    ),
                    groups_as_text(part, links),
                ],
                ["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    kind = aligned.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    found = aligned.mapInArrow(describe, f"place bigint, doc_id {kind}, {counts}, groups string")
    if not few:
        held = aligned.select("place", "a_ids", "b_ids", "moves").mapInArrow(_pairs_by_text, "place bigint, pair bigint, times bigint")
        sums = held.join(pairs, "pair").groupBy("place").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        )
        found = found.drop("n_best", "count_sum").join(sums, "place", "left").na.fill(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def _pairs_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _aligned_parts(batches):
        text, pair, times = _held_pairs(links_of(part))
        yield pa.RecordBatch.from_arrays(
            [part.column("place").take(pa.array(text)), pa.array(pair), pa.array(times)], ["place", "pair", "times"]
        )
