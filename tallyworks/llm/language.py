"""Language identification from averaged hashed subword embeddings.

A text's letters are lower-cased and cut into hashed groups of two and three
characters, with a mark at word edges. The mean of their embeddings goes
through a linear softmax. Embeddings and weights are trained together by
stochastic gradient descent on a bounded sample of labelled texts; a further
part of that sample calibrates the probabilities.

Being linear, a trained model is one table of scores per hashed group, so
predicting is a lookup and a mean over the whole text.

Probabilities only compare the learned languages with one another, so they do
not tell whether a text is in any of them. For that, each group has a
familiarity: the logarithm of its share in the language that uses it most. A
text is rejected when each of its passages is stranger than nearly all passages
that were held back from training. One that mixes known languages is familiar.
"""

from __future__ import annotations

import random
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PER_LANGUAGE = 1000
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 6
FALSE_REJECTS = 0.0005
SPREADS = 6
# Groups in a passage that is judged by itself: about 50 words.
STRETCH = 500
# Lengths, in words, of the passages drawn from each sampled text.
PASSAGES = (2, 6, 20, 60, 200, 600)
PIECE = 1 << 20
_models: dict[str, LanguageModel] = {}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def subwords(text: str) -> np.ndarray:
    """Hashed groups of two and three characters of ``text``, in its order; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    # Runs of other characters become one mark, 0; the text begins and ends with one.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    marked = np.concatenate([[0], np.where(letter, codes, 0)[keep], [0]]).astype(np.uint32)
    pairs = marked[:-1] * np.uint32(0x9E3779B1) + marked[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + marked[2:] * np.uint32(0x27D4EB2F)
    both = np.stack([triples, pairs[1:]], axis=1)
    inside = np.ones(both.shape, dtype=bool)
    inside[:, 0] = marked[1:-1] != 0
    hashes = np.concatenate([pairs[:1], both[inside]])
    return (hashes >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def strangeness(groups: np.ndarray, familiar: np.ndarray) -> float:
    """How far the most familiar passage of ``groups`` lies below 0, the usual familiarity.

    A few odd groups tell little, so a text shorter than a passage counts as if
    filled up with usual ones.
    """
    starts = np.arange(max(1, len(groups) // STRETCH)) * STRETCH
    sizes = np.diff(starts, append=len(groups))
    sums = np.add.reduceat(familiar[groups], starts, dtype=np.float64)
    return float((-sums / np.maximum(sizes, STRETCH)).min())


@dataclass
class LanguageModel:
    """Scores per hashed subword and language, familiarity per subword, and the strangeness that a text may have."""

    languages: list[str]
    scores: np.ndarray
    familiar: np.ndarray
    limit: float

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is rejected; the whole text is read, piece by piece."""
        text = text or ""
        total, n, strange = np.zeros(len(self.languages)), 0, (True, np.inf)
        for start in range(0, len(text) if self.languages else 0, PIECE):
            groups = subwords(text[start : start + PIECE])
            if not len(groups):
                continue
            n += len(groups)
            for i, column in enumerate(self.scores):
                total[i] += column[groups].sum(dtype=np.float64)
            # A short rest says less than any full passage before it.
            strange = min(strange, (len(groups) < STRETCH, strangeness(groups, self.familiar)))
        if not n:
            return UNKNOWN, 0.0, True
        p = _softmax(total / n)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), strange[1] > self.limit


def familiarity(uses: np.ndarray, held: list[np.ndarray]) -> tuple[np.ndarray, float]:
    """Familiarity per group and the limit of strangeness.

    ``uses`` counts the groups of each language; ``held`` has the groups of
    passages that are not counted in it. Without either, no limit can be told
    and nothing is strange.
    """
    shares = np.log((uses + 0.5) / (uses + 0.5).sum(axis=1, keepdims=True))
    familiar = shares.max(axis=0)
    if not held or not uses.any():
        return familiar.astype(np.float32), np.inf
    usual = np.median([familiar[groups].mean() for groups in held])
    strange = [strangeness(groups, familiar - usual) for groups in held]
    # Few passages do not show how far the rare ones lie; their spread tells at least.
    limit = max(np.quantile(strange, 1 - FALSE_REJECTS), SPREADS * np.std(strange))
    return (familiar - usual).astype(np.float32), float(limit)


def fit(examples: list[tuple[str, str, bool]], seed: int = 0) -> LanguageModel:
    """Train on (language, passage, for calibration) rows."""
    languages = sorted({lang for lang, *_ in examples})
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
    uses = np.zeros((len(languages), 1 << BUCKET_BITS))
    train, held, unseen = [], [], []
    for name, text, check in examples:
        lang, whole = languages.index(name), subwords(text)
        groups, counts = np.unique(whole, return_counts=True)
        if len(groups):
            (held if check else train).append((groups, (counts / counts.sum()).astype(np.float32), lang))
            if check:
                unseen.append(whole)
            else:
                uses[lang, groups] += counts
    train = train or held
    steps = EPOCHS * len(train)
    for epoch in range(EPOCHS):
        for i, k in enumerate(rng.permutation(len(train))):
            rate = 2.0 * (1 - (epoch * len(train) + i) / steps)
            groups, share, lang = train[k]
            mean = share @ embed[groups]
            error = _softmax(mean @ weights)
            error[lang] -= 1
            back = weights @ error
            weights -= np.float32(rate * 0.1) * np.outer(mean, error)
            embed[groups] -= np.float32(rate) * np.outer(share * min(len(groups), 50), back)
            seen[groups] = True
    embed[~seen] = 0
    scores = embed @ weights

    held = held or train
    logits = np.array([share @ scores[groups] for groups, share, _ in held])
    truth = np.array([lang for _, _, lang in held])
    # One temperature makes the probabilities honest on texts that training did not see.
    likelihood = {t: np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 60)}
    scores /= np.float32(max(likelihood, key=likelihood.get))
    return LanguageModel(languages, np.ascontiguousarray(scores.T), *familiarity(uses, unseen))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words = text.split()
            own = zlib.crc32(text.encode("utf-8", "surrogatepass"))
            draw = random.Random(own)
            for n in PASSAGES:
                start = draw.randrange(max(1, len(words) - n + 1))
                out.append({"lang": lang, "passage": " ".join(words[start : start + n]), "check": own % 5 == 0})
                if n >= len(words):
                    break
        yield pa.RecordBatch.from_pylist(out, pa.schema({"lang": pa.string(), "passage": pa.string(), "check": pa.bool_()}))


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE, seed: int = 0) -> LanguageModel:
    """Fit a model on ``labelled`` (text, lang), using at most ``per_language`` different texts of each language.

    Texts are drawn by their hash, so reruns agree, and copies of a text count
    once; rows without a text or a language are left out. From each text, short
    to long passages at random places are sent to the driver, never whole texts.
    """
    rows = labelled.select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("hash")).dropna()
    counts = rows.select("lang", "hash").distinct().groupBy("lang").count().withColumnRenamed("lang", "of")
    draw = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    drawn = rows.join(F.broadcast(counts), F.col("lang") == F.col("of")).where(draw * F.col("count") < per_language)
    # The draw meets the number only on average; the rank makes it a limit.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    sample = drawn.select("lang", "text", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= per_language)
    examples = sample.select("lang", "text").mapInArrow(_passages, "lang string, passage string, check boolean")
    return fit(sorted(tuple(r) for r in examples.collect()), seed)


def identifier(spark: SparkSession, model: LanguageModel):
    """A function of a text column that returns lang, score and rejected as a struct.

    A null text, or one without a letter, is ``und`` with a score of 0, and rejected.
    """
    shared = spark.sparkContext.broadcast(model)
    name = uuid.uuid4().hex

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        if name not in _models:  # a worker process serves many tasks
            _models.clear()
            _models[name] = shared.value
        found = [_models[name].identify(text.as_py()) for text in texts]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], ["lang", "score", "rejected"]
        )

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang, score and rejected for every row of ``docs`` (doc_id, text); other columns are ignored."""
    identify = identifier(docs.sparkSession, model)
    return docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without rejected rows, all columns as they are.

    A model that has learned no language can't tell a foreign text: every row stays.
    """
    if not model.languages:
        return docs
    identify = identifier(docs.sparkSession, model)
    return docs.where(~identify(F.col("text"))["rejected"])
