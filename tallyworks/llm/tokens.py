"""Token counts from a stored cache of text digests.

A text's count depends only on its content and on the tokenizer's file, so
counts are stored under a digest of each. A run looks its texts up, encodes
each different text that is missing once, and appends those counts to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.exact import sha256_hex

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"
# Counts of single pieces that a worker remembers (about 60 MB).
REMEMBERED_PIECES = 300_000
TEXTS_AT_ONCE = 64
PIECES_AT_ONCE = 4096
_counters: dict[str, object] = {}


class TokenCounter:
    """Counts a text's tokens as the tokenizer's own library does, adding no special ones.

    Some tokenizers drop white space and never join what it separates; then a
    text's count is the sum of its pieces' counts. The first pieces that a worker
    meets, all common ones among them, are encoded once and remembered; the rest
    of each text is encoded together. ``spaced_out`` says whether that holds; for .json files it is found by
    the split rule, otherwise texts are encoded whole.
    """

    def __init__(self, name: str, data: bytes):
        if name.endswith(".json"):
            # Spark runs a worker for each core; threads of their own would only take memory.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(data.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._lengths = lambda texts: [
                len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self.spaced_out = _drops_white_space(data.decode())
        elif name.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=data)
            self._lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.spaced_out = False
        else:
            raise ValueError(f"no library for the tokenizer file {name}")
        self._pieces: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if not self.spaced_out:
            return self._lengths(texts)
        out = []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            out += self._count_pieces([t.replace("\n", " ").split(" ") for t in texts[start : start + TEXTS_AT_ONCE]])
        return out

    def _count_pieces(self, texts: list[list[str]]) -> list[int]:
        known = self._pieces
        if len(known) < REMEMBERED_PIECES:
            missing = list(set().union(*texts).difference(known))[: REMEMBERED_PIECES - len(known)]
            for start in range(0, len(missing), PIECES_AT_ONCE):
                part = missing[start : start + PIECES_AT_ONCE]
                known.update(zip(part, self._lengths(part), strict=True))
        return [sum(map(known.get, pieces, repeat(0))) + self._count_rare(pieces) for pieces in texts]

    def _count_rare(self, pieces: list[str]) -> int:
        """The tokens of those pieces that aren't remembered, encoded together."""
        rare = [piece for piece in pieces if piece not in self._pieces]
        parts = [rare[start : start + PIECES_AT_ONCE] for start in range(0, len(rare), PIECES_AT_ONCE)]
        return sum(self._lengths([" ".join(part)])[0] for part in parts)


def _drops_white_space(spec: str) -> bool:
    """Whether a tokenizer file keeps only the matches of a pattern that can't touch white space."""
    whole = json.loads(spec)
    split = whole.get("pre_tokenizer") or {}
    first = (split.get("pretokenizers") or [split])[0]
    pattern = (first.get("pattern") or {}).get("Regex")
    if first.get("type") != "Split" or first.get("behavior") != "Removed" or not first.get("invert") or not pattern:
        return False
    if any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in whole.get("added_tokens") or []):
        return False
    normalizer = whole.get("normalizer") or {}
    kinds = {n["type"] for n in normalizer.get("normalizers") or [normalizer] if n}
    # Neither alone nor between letters may a blank be part of a match.
    touches = any(regex.search(r"\s", m[0]) for m in regex.finditer(pattern, "a b  1 .\n, 's \t x"))
    return kinds <= {"NFC", "Replace", "Lowercase"} and not touches


def read_file(spark: SparkSession, path: str) -> bytes:
    """The tokenizer's file, a few MB, from the driver's disk or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, normalise=text_or_empty) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens for every row of ``docs`` (doc_id, text).

    ``normalise`` is applied to texts before their digests are taken and before
    they are encoded; by default it makes null texts empty. The cache at
    ``cache_path`` is a Parquet table that is created when absent; several jobs
    may append to it at once. Other columns are ignored, and repeated rows are
    returned as often as they occur.
    """
    spark = docs.sparkSession
    data = read_file(spark, tokenizer_path)
    version = hashlib.sha256(data).hexdigest()
    shared = spark.sparkContext.broadcast(data)
    name = os.path.basename(tokenizer_path)

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _counters:  # a worker process serves many tasks
            _counters[version] = TokenCounter(name, shared.value)
        for batch in batches:
            counts = _counters[version].count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(np.array(counts, np.int64))],
                ["tokenizer", "digest", "n_tokens"],
            )

    texts = docs.select(normalise(F.col("text")).alias("text")).withColumn("digest", sha256_hex(F.col("text")))
    # Texts of one digest are equal, so the largest is any of them; copies are merged before the shuffle.
    different = texts.groupBy("digest").agg(F.max("text").alias("text"))
    misses = different.join(cached().select("digest"), "digest", "left_anti").select("digest", "text")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    rows = docs.select("doc_id", normalise(F.col("text")).alias("text")).select(
        "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), sha256_hex(F.col("text")).alias("digest")
    )
    # Jobs that append at the same time may both store a text; its count is the same.
    known = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
