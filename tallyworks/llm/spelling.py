"""Groups of spelling variants: words that differ by one character, led by the most frequent form.

Comparing every two words is out of the question, so words meet in a join of
chunks and grams. The shorter word of a pair gives two chunks that don't
overlap, its halves; the other gives all its grams of that length, with their
places. One edit leaves one of the two halves whole and moves it by at most one
place, so near words always share a chunk and a gram within that shift. What
meets is verified by edit distance.

Where one chunk is so common that its words would make too many pairs, they are
joined once more by halves of what the chunk leaves over: the edit lies there,
so one of those halves is whole too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.handover import Handover

LETTERS = r"[A-Za-z\x{00C0}-\x{00FF}]+"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# A form must be this many times as frequent as its variant.
LEAD = 5
# Chunks that make more pairs than this are split.
PAIRS_PER_CHUNK = 10_000


def count_words(texts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n for the words of ``texts`` (text): runs of Latin letters, with A-Z lower-cased.

    Shorter and rarer words are left out; a null text has none.
    """
    # A long enough run always matches as a whole.
    long_runs = LETTERS.replace("+", f"{{{least_length},}}")
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(long_runs), 0)).alias("run"))
    # Only different runs are lower-cased.
    low = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counted = runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(low.alias("word")).agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _grams(size: str, start: str = "0") -> Column:
    """Every gram of ``size`` characters of ``word`` with its place."""
    return F.expr(f"transform(sequence(0, len - {size}), at -> struct(at, substring(word, at + 1, {size}) AS gram))")


def _chunks(size: str, first: str, last: str) -> Column:
    """Two chunks of ``size`` characters that start at ``first`` and ``last``, at every place within the shift."""
    return F.expr(
        f"transform(flatten(transform(array({first}, {last}), p -> transform(sequence(0, shift), s -> struct(p, s)))), "
        f"x -> struct(x.p + x.s AS at, substring(word, x.p + 1, {size}) AS gram, x.p AS start))"
    )


def near_words(words: DataFrame, pairs_per_chunk: int = PAIRS_PER_CHUNK) -> DataFrame:
    """Pairs (a, b) of different words of ``words`` (word) that one inserted, deleted or replaced character sets apart.

    Words have four characters or more; shorter ones are left out. Each pair is
    returned once, the shorter word first. Repeated rows change nothing.
    """
    hand = Handover(words.sparkSession)
    sized = words.select("word", F.length("word").alias("len")).where("len >= 4").distinct()
    # For the longer word, shift is how much shorter its partner is; for the shorter, how much longer.
    both = sized.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(1))))
    shorter = both.select("word", "len", "shift", F.explode(_chunks("(len div 2)", "0", "len - len div 2")).alias("c")).select(
        "word", "len", "shift", (F.col("len") + F.col("shift")).alias("size"), "c.*"
    )
    longer = both.select("word", "len", "shift", F.explode(_grams("((len - shift) div 2)")).alias("c")).select(
        "word", "shift", F.col("len").alias("size"), "len", "c.*"
    )
    key = ["gram", "at", "size", "shift"]
    shorter, longer = hand.write(shorter, "chunks"), hand.write(longer.join(shorter.select(*key).distinct(), key, "left_semi"), "grams")
    load = shorter.groupBy(key).agg(F.count("*").alias("chunks")).join(longer.groupBy(key).agg(F.count("*").alias("grams")), key)
    common = hand.write(load.where(F.col("chunks") * F.col("grams") > pairs_per_chunk).select(key), "common-chunks")

    rare = shorter.join(common, key, "left_anti").select(*key, F.col("word").alias("a")).join(
        longer.join(common, key, "left_anti").select(*key, F.col("word").alias("b")), key
    )
    # The rest of a word lies before or after its chunk.
    rest = F.expr("IF(start = 0, len div 2, 0)")
    left = shorter.join(common, key).withColumns({"from": rest, "rest": F.expr("len - len div 2")})
    left = left.select(*key, F.col("word").alias("a"), F.explode(_chunks("(rest div 2)", "from", "from + rest - rest div 2")).alias("d"))
    right = longer.join(common, key).withColumn("rest", F.expr("len - shift - (len - shift) div 2"))
    right = right.select(*key, F.col("word").alias("b"), F.explode(_grams("(rest div 2)")).alias("d"))
    second = [*key, "more", "more_at"]
    split = left.select(*key, F.col("d.gram").alias("more"), F.col("d.at").alias("more_at"), "a").join(
        right.select(*key, F.col("d.gram").alias("more"), F.col("d.at").alias("more_at"), "b"), second
    )
    met = rare.select("shift", "a", "b").union(split.select("shift", "a", "b"))
    # Words of one length meet from both sides.
    once = met.where("shift = 1 or a < b")
    pairs = hand.write(once.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct(), "near-words")
    hand.drop(shorter, longer, common)
    return pairs


def _roots(forms: DataFrame, hand: Handover) -> DataFrame:
    """word and root for (word, form): each word takes over its form's form, in doubling steps."""
    current = hand.write(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not current.where("moved").isEmpty():
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        joined = current.drop("moved").join(onward, "root", "left")
        after = joined.select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        after = hand.write(after, "roots")
        hand.drop(current)
        current = after
    return current.drop("moved")


def group_variants(words: DataFrame, lead: int = LEAD, pairs_per_chunk: int = PAIRS_PER_CHUNK) -> DataFrame:
    """word, n, n_near, form, form_n and root for every row of ``words`` (word, n), with different words.

    ``n_near`` is the number of words one character apart. The most frequent of
    them (ties: the first in code-point order) is the word's form if it occurs
    at least ``lead`` times as often; root is where forms lead in the end, or
    the word itself. Forms get ever more frequent, so they never run in circles.
    """
    hand = Handover(words.sparkSession)
    words = hand.write(words.select("word", "n"), "counted-words")
    pairs = near_words(words, pairs_per_chunk)
    sides = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counted = sides.join(words.toDF("near", "near_n"), "near")
    # The smallest of (-count, word) is the most frequent, then the first in order.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = counted.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= lead * F.col("n")
    judged = words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n"),
    )
    judged = hand.write(judged, "word-forms")
    roots = _roots(judged.where("form is not null"), hand)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
