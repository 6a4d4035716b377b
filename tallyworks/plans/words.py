"""Word counts and rankings under three tokenizers.

``whitespace`` keeps case and punctuation and splits at runs of ASCII blanks,
``space`` splits at every single space so empty words count, and
``normalized`` lower-cases and keeps runs of a-z, 0-9 and underscore.

Plans: read, clean, ``explode`` the token array, partial count per task, one
exchange, final count. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import normalize_text, tokenizer
from tallyworks.operators.aggregate import count_by_key
from tallyworks.operators.ranking import DEFAULT_LEVELS, sort_by_count, sort_by_key, top_count_levels
from tallyworks.sinks.text import write_lines
from tallyworks.sources.lines import read_lines


def words(lines: DataFrame, method: str = "whitespace", *, positions: bool = False) -> DataFrame:
    """One row per word occurrence; keeps the non-``line`` columns of ``lines``.

    With ``positions`` a bigint ``position`` (0-based index in the line) is added.
    """
    tokens = tokenizer(method)(F.col("line"))
    keep = [c for c in lines.columns if c != "line"]
    if positions:
        return lines.select(*keep, F.posexplode(tokens).alias("position", "word")).withColumn(
            "position", F.col("position").cast("bigint")
        )
    return lines.select(*keep, F.explode(tokens).alias("word"))


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Non-null lines with ``text``: lower-cased, non-word characters blanked one for one."""
    keep = [c for c in lines.columns if c != "line"]
    return lines.where(F.col("line").isNotNull()).select(
        *keep, normalize_text(F.col("line")).alias("text")
    )


def word_count(lines: DataFrame, method: str = "whitespace") -> DataFrame:
    """(word, count) over all lines."""
    return count_by_key(words(lines.select("line"), method), "word")


def word_count_by_file(lines: DataFrame, method: str = "whitespace") -> DataFrame:
    """(file_name, word, count): occurrences of each word in each file."""
    return count_by_key(words(lines.select("file_name", "line"), method), "file_name", "word")


def word_frequency_ranking(lines: DataFrame) -> DataFrame:
    """(count, word) of normalized words, count column first."""
    return word_count(lines, "normalized").select("count", "word")


def top_words(lines: DataFrame, levels: int = DEFAULT_LEVELS, method: str = "normalized") -> DataFrame:
    """(word, count) for words whose count is among the ``levels`` highest counts."""
    return top_count_levels(word_count(lines, method), "count", levels)


def word_relevance_by_file(lines: DataFrame) -> DataFrame:
    """(file_name, word, count, score): how much a word tells about a file.

    score is the word's share of the file's words times ln(files / files with
    the word), so a word that every file uses scores 0. Files without words
    don't count.
    """
    counts = word_count_by_file(lines, "normalized")
    sizes = counts.groupBy("file_name").agg(F.sum("count").alias("size"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    rarity = F.ln(sizes.agg(F.count("*")).scalar() / F.col("files"))
    return (
        counts.join(sizes, "file_name")
        .join(spread, "word")
        .select("file_name", "word", "count", (F.col("count") / F.col("size") * rarity).alias("score"))
    )


def word_neighbours(lines: DataFrame) -> DataFrame:
    """(first, second, count, expected): neighbouring words of a line, and how often chance would join them.

    expected is (pairs that start with first) * (pairs that end with second) / (all pairs).
    """
    tokens = lines.select(tokenizer("normalized")(F.col("line")).alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first"), F.expr("slice(words, 2, size(words))").alias("second"))
    counts = count_by_key(tokens.select(F.explode(pairs).alias("pair")).select("pair.first", "pair.second"), "first", "second")
    starts = counts.groupBy("first").agg(F.sum("count").alias("starting"))
    ends = counts.groupBy("second").agg(F.sum("count").alias("ending"))
    everything = counts.agg(F.sum("count")).scalar()
    expected = F.col("starting").cast("double") * F.col("ending") / everything
    return counts.join(starts, "first").join(ends, "second").select("first", "second", "count", expected.alias("expected"))


# File-to-file entry points -------------------------------------------------


def run_word_count(
    spark: SparkSession, input_path: str, output_path: str, method: str = "whitespace", mode: str = "errorifexists"
) -> None:
    """Read a folder of text, write ``word<TAB>count`` lines in byte order of word.

    Fails when ``output_path`` exists unless ``mode="overwrite"``.
    """
    counts = sort_by_key(word_count(read_lines(spark, input_path), method), "word")
    write_lines(counts, output_path, "word", "count", sep="\t", mode=mode)


def run_word_frequency_ranking(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read a folder of text, write ``count<TAB>word`` lines, highest count first.

    A single plan: there are no intermediate files to clean up.
    """
    ranked = sort_by_count(word_frequency_ranking(read_lines(spark, input_path)), "count", "word")
    write_lines(ranked, output_path, "count", "word", sep="\t")


def run_top_words(
    spark: SparkSession, input_path: str, output_path: str, levels: int = DEFAULT_LEVELS, mode: str = "overwrite"
) -> None:
    """Write ``count<TAB>word`` lines of the top count levels, highest first."""
    top = sort_by_count(top_words(read_lines(spark, input_path), levels), "count", "word")
    write_lines(top, output_path, "count", "word", sep="\t", mode=mode)
