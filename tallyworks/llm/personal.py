"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find the plain cases. A character tagger, trained on those
cases, adds what the patterns drop: numbers that run into each other, or shapes
whose checksum fails. Every kind contains a digit or an @ sign, so the tagger
reads the text around each of those, in overlapping windows. The scores of
overlapping windows are averaged, and one best path is found for each whole
stretch, so no span is cut at a window's edge.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tagger import PAD, WINDOW, Tagger, encode

KINDS = ("email", "ip", "card", "phone")
TRAINING_WINDOWS = 6000
STRIDE = WINDOW // 2
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits whose beginning failed, so those starts are skipped.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_CHUNK = 2048
_taggers: dict[str, Tagger] = {}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with what may stand before it, from the last match on, and a domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that fit a pattern, by kind and start: those that pass its check, and those that fail."""
    good, failed = [("email", *s) for s in _emails(text)], []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        (good if all(len(p) < 4 and int(p) < 256 for p in parts) else failed).append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 13 and len(digits := _digits(m[0])) >= 13:
            (good if len(digits) <= 19 and luhn(digits) else failed).append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        (good if 9 <= len(_digits(m[0])) <= 15 else failed).append(("phone", *m.span()))
    return good, failed


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text within a window's half of a digit or an @ sign."""
    out: list[list[int]] = []
    for m in _SIGN.finditer(text):
        start, end = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def _windows(codes: np.ndarray) -> np.ndarray:
    """Overlapping windows of one stretch, the last filled up."""
    n = max(1, -(-(len(codes) - WINDOW) // STRIDE) + 1)
    full = np.full(STRIDE * (n - 1) + WINDOW, PAD, dtype=np.int16)
    full[: len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(full, WINDOW)[::STRIDE]


def tags_of(spans: list[Span], start: int, length: int) -> np.ndarray:
    """0 outside; 2k+1 where a span of kind k begins and 2k+2 inside it."""
    tags = np.zeros(length, dtype=np.int64)
    for kind, a, b in spans:
        a, b = a - start, b - start
        if b > 0 and a < length:
            tags[max(0, a) : b] = 2 * KINDS.index(kind) + 2
            if a >= 0:
                tags[a] -= 1
    return tags


def spans_of(tags: np.ndarray, start: int) -> list[Span]:
    """Spans that tags mark, from a place in the text on."""
    out, kind, began = [], None, 0
    for i, tag in enumerate([*tags, 0]):
        own = (tag - 1) // 2 if tag else None
        if kind is not None and (own != kind or tag % 2):
            out.append((KINDS[kind], start + began, start + i))
            kind = None
        if own is not None and kind is None:
            kind, began = own, i
    return out


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span could be of its kind at all."""
    digits = len(_digits(text))
    if kind == "email":
        return "@" in text[1:-1]
    if kind == "ip":
        return digits >= 4 and text.count(".") == 3
    return 13 <= digits <= 19 if kind == "card" else 9 <= digits <= 15


def tag_texts(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text."""
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in _stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    # The middle of a window knows its surroundings best.
    trust = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    held, size = [], 0
    for k, (i, a, b) in enumerate(places):
        held.append((i, a, b, _windows(encode(texts[i][a:b]))))
        size += len(held[-1][3])
        if size < _CHUNK and k + 1 < len(places):
            continue
        every = np.concatenate([h[3] for h in held])
        scores = np.concatenate([tagger.scores(every[j : j + _CHUNK]) for j in range(0, len(every), _CHUNK)]) * trust
        used = 0
        for i, a, b, windows in held:
            total = np.zeros((STRIDE * (len(windows) - 1) + WINDOW, scores.shape[2]), np.float32)
            weight = np.zeros((len(total), 1), np.float32)
            for j in range(len(windows)):
                part = slice(j * STRIDE, j * STRIDE + WINDOW)
                total[part] += scores[used + j]
                weight[part] += trust
            used += len(windows)
            path = tagger.best_path((total / weight)[: b - a])
            found[i] += [s for s in spans_of(path, a) if plausible(s[0], texts[i][s[1] : s[2]])]
        held, size = [], 0
    return found


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows with tags from checked patterns; those that touch a failed match say nothing and are left out."""
    for batch in batches:
        codes, tags = [], []
        for text in batch.column("text").to_pylist():
            good, failed = pattern_spans(text)
            # A card is also found inside other kinds' digits; the kind that covers more counts.
            good.sort(key=lambda s: s[1] - s[2])
            kept: list[Span] = []
            for s in good:
                if all(s[2] <= k[1] or s[1] >= k[2] for k in kept):
                    kept.append(s)
            for a, b in _stretches(text):
                if any(f[1] < b and f[2] > a for f in failed):
                    continue
                coded = encode(text[a:b])
                own = np.zeros(len(coded) + WINDOW, dtype=np.int64)
                own[: len(coded)] = tags_of(kept, a, len(coded))
                for j, window in enumerate(_windows(coded)):
                    codes.append(window.tobytes())
                    tags.append(np.resize(own[j * STRIDE : j * STRIDE + WINDOW], WINDOW).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(tags, pa.binary())], ["codes", "tags"])


def train_tagger(texts: DataFrame, windows: int = TRAINING_WINDOWS, seed: int = 0) -> Tagger:
    """Train on labelled windows of ``texts`` (text): those of patterns that passed their checks.

    Texts are drawn by hash, so reruns agree; at most ``windows`` windows are
    used, each of 64 characters. Without any, the tagger finds nothing.
    """
    signed = texts.select("text").where(F.col("text").rlike("[0-9@]"))
    share = windows / max(1, signed.count())
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / F.lit(float(1 << 53))
    examples = signed.where(draw < share).mapInArrow(_examples, "codes binary, tags binary")
    rows = examples.orderBy(F.xxhash64("codes", "tags"), "codes").limit(windows).collect()
    tagger = Tagger.new(2 * len(KINDS) + 1, seed=seed)
    if not rows:
        tagger.weights["bias"][0] = 100
        return tagger
    codes = np.frombuffer(b"".join(r.codes for r in rows), dtype=np.int16).reshape(-1, WINDOW)
    tags = np.frombuffer(b"".join(r.tags for r in rows), dtype=np.int64).reshape(-1, WINDOW)
    tagger.train(codes, tags, seed=seed)
    return tagger


def personal_data(spark: SparkSession, tagger: Tagger):
    """A function of a text column that returns its spans: kind, start, end (characters) and by_pattern.

    Spans are ordered by kind, then start. The tagger's spans are added where no
    pattern's span lies. A null text has none.
    """
    shared = spark.sparkContext.broadcast(tagger)
    name = uuid.uuid4().hex
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_pattern": pa.bool_()}))

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        if name not in _taggers:  # a worker process serves many tasks
            _taggers.clear()
            _taggers[name] = shared.value
        out: list[list[dict]] = [[] for _ in texts]
        signed = [(i, text) for i, x in enumerate(texts) if (text := x.as_py()) and _SIGN.search(text)]
        for (i, text), tagged in zip(signed, tag_texts([t for _, t in signed], _taggers[name]), strict=True):
            good, _ = pattern_spans(text)
            extra = [s for s in tagged if all(s[2] <= g[1] or s[1] >= g[2] for g in good)]
            rows = [(KINDS.index(k), a, b, True) for k, a, b in good] + [(KINDS.index(k), a, b, False) for k, a, b in extra]
            out[i] = [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in sorted(rows)]
        return pa.array(out, type=kind)

    return find


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id and spans for every row of ``docs`` (doc_id, text); other columns are ignored."""
    return docs.select("doc_id", personal_data(docs.sparkSession, tagger)("text").alias("spans"))
