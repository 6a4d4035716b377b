r"""Documents that hold passages of benchmark items.

An Aho-Corasick automaton holds every window of the items' normalised words.
Each document's whole text is normalised the same way and scanned once; matches
are mapped back to words and to character offsets of the original text. Items
too large for one automaton are dealt to several, used one after another.

Words are runs of letters and digits of ASCII, lower-cased, and of any
characters beyond ASCII. Normalising works on UTF-8 bytes, where all of the
latter are bytes over 127.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Bytes of all windows in one automaton, which takes about 55 times as much memory.
PART_BYTES = 8 << 20

# Bytes of words stay, A-Z become a-z, all others become a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_automata: dict[tuple[str, int], ahocorasick.Automaton] = {}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _joined(words: list[bytes]) -> str:
    """Words with a space around each, a character for each byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def parts_of(items: Iterable[tuple[str, str]], window: int, part_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in parts whose windows hold about ``part_bytes``; long items are cut so that no window is lost."""
    part, size = [], 0
    for item_id, text in items:
        words = words_of(text)
        start, n = 0, max(1, len(words) - window + 1) if words else 0
        while start < n:
            end = start
            while end < n and size < part_bytes:
                size += sum(map(len, words[end : end + window])) + window + 1
                end += 1
            part.append((item_id, b" ".join(words[start : end + window - 1]).decode("utf-8", "surrogatepass")))
            if size >= part_bytes:
                yield part
                part, size = [], 0
            start = end
    if part:
        yield part


def build_automaton(items: list[tuple[str, str]], window: int = WINDOW) -> ahocorasick.Automaton:
    """Every run of ``window`` words of the items; an item with fewer words is one run."""
    owners: dict[str, set[str]] = defaultdict(set)
    lengths: dict[str, int] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            run = words[i : i + window]
            owners[key := _joined(run)].add(item_id)
            lengths[key] = len(run)
    automaton = ahocorasick.Automaton()
    for key, ids in owners.items():
        automaton.add_word(key, (lengths[key], tuple(sorted(ids))))
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, which of them lie in a matching run, and the items found."""
    words = words_of(text)
    found: set[str] = set()
    if not words or not len(automaton):
        return len(words), np.zeros(0, dtype=np.int64), found
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    ends = None
    for end, (length, ids) in automaton.iter(_joined(words)):
        if ends is None:  # position of the space after each word
            ends = np.cumsum([len(w) + 1 for w in words])
        last = int(np.searchsorted(ends, end)) + 1
        edge[last - length] += 1
        edge[last] -= 1
        found.update(ids)
    return len(words), np.flatnonzero(np.cumsum(edge[:-1])) if found else edge[:0], found


def char_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Offsets, in characters of the original text, of each run of neighbouring hit words."""
    if not len(hit):
        return []
    raw = text.encode("utf-8", "surrogatepass")
    flat = np.frombuffer(raw.translate(_FOLD), dtype=np.uint8) != 32
    bounds = np.flatnonzero(np.diff(np.concatenate([[False], flat, [False]]).astype(np.int8)))
    starts, ends = bounds[::2], bounds[1::2]
    # A character starts at every byte that does not continue one.
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)])
    cuts = np.flatnonzero(np.diff(hit) > 1) + 1
    return [(int(chars[starts[run[0]]]), int(chars[ends[run[-1]]])) for run in np.split(hit, cuts)]


class _Spool:
    """Arrays of texts in an unnamed file, to be read several times."""

    def __init__(self, batches: Iterable[pa.Array]):
        self.file = tempfile.TemporaryFile()
        with pa.ipc.new_stream(self.file, pa.schema({"text": pa.large_string()})) as out:
            for texts in batches:
                out.write_batch(pa.record_batch([texts.cast(pa.large_string())], names=["text"]))

    def __iter__(self) -> Iterator[pa.Array]:
        self.file.seek(0)
        for batch in pa.ipc.open_stream(self.file):
            yield batch.column(0)


def contamination(benchmark: DataFrame, window: int = WINDOW, part_bytes: int = PART_BYTES):
    """A function of a text column that returns what it shares with the benchmark.

    The result is a struct of n_words, n_hit, items (sorted ids), spans
    (character offsets) and contaminated. ``benchmark`` has item_id and text. A
    word is hit when it lies in any occurrence of an item's window, and a text
    is contaminated when at least a twentieth of its words are hit. Null texts
    have no words; items without words or without an id match nothing.

    Every worker holds the items' texts and one automaton. If they need several,
    a task keeps its texts in a temporary file, scans them with one automaton
    after another, and judges each text by all matches together.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    parts = parts_of(map(tuple, items.toLocalIterator()), window, part_bytes)
    shared = [spark.sparkContext.broadcast(part) for part in parts] or [spark.sparkContext.broadcast([])]
    name = uuid.uuid4().hex
    kind = pa.struct(
        {
            "n_words": pa.int64(),
            "n_hit": pa.int64(),
            "items": pa.list_(pa.string()),
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            "contaminated": pa.bool_(),
        }
    )

    @F.arrow_udf(
        "n_words bigint, n_hit bigint, items array<string>, "
        "spans array<struct<start:bigint,end:bigint>>, contaminated boolean"
    )
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in ([texts] for texts in batches) if len(shared) < 2 else [_Spool(batches)]:
            sizes: dict[int, int] = {}
            hits: dict[int, np.ndarray] = {}
            items: dict[int, set[str]] = defaultdict(set)
            for k, part in enumerate(shared):
                if (name, k) not in _automata:  # a worker process serves many tasks
                    _automata.clear()
                    _automata[name, k] = build_automaton(part.value, window)
                for i, text in enumerate(text for texts in group for text in texts):
                    sizes[i], hit, found = scan(text.as_py(), _automata[name, k])
                    if found:
                        hits[i] = np.union1d(hits[i], hit) if i in hits else hit
                        items[i] |= found
            i = 0
            for texts in group:
                out = []
                for text in texts.to_pylist():
                    n_words, hit = sizes[i], hits.get(i, ())
                    out.append(
                        {
                            "n_words": n_words,
                            "n_hit": len(hit),
                            "items": sorted(items.get(i, ())),
                            "spans": [{"start": a, "end": b} for a, b in char_spans(text, hit)] if len(hit) else [],
                            "contaminated": 0 < len(hit) and 20 * len(hit) >= n_words,
                        }
                    )
                    i += 1
                yield pa.array(out, type=kind)

    return judge


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """doc_id and the findings of ``contamination`` for every row of ``docs`` (doc_id, text).

    Other columns are ignored; repeated rows are judged one by one.
    """
    judge = contamination(benchmark, **options)
    return docs.select("doc_id", judge("text").alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without contaminated rows, all columns as they are."""
    judge = contamination(benchmark, **options)
    return docs.where(~judge(F.col("text"))["contaminated"])
