"""The three tokenizers on hand-derived cases, and the word count jobs built on them."""

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.text import clean_line, normalize_text, tokenizer
from tallyworks.plans import words

CASES = [
    ("Hello world hello", ["Hello", "world", "hello"], ["Hello", "world", "hello"], ["hello", "world", "hello"]),
    (" a  b ", ["a", "b"], ["", "a", "", "b"], ["a", "b"]),
    ("", [], [""], []),
    ("   ", [], [], []),
    ("a\tb", ["a", "b"], ["a\tb"], ["a", "b"]),
    ("Don't stop_me, 42!", ["Don't", "stop_me,", "42!"], ["Don't", "stop_me,", "42!"], ["don", "t", "stop_me", "42"]),
    ("café 中文", ["café", "中文"], ["café", "中文"], ["caf"]),
    ("a\u000bb c", ["a\u000bb c"], ["a\u000bb c"], ["a", "b", "c"]),
    ("İx", ["İx"], ["İx"], ["i", "x"]),
]


@pytest.mark.parametrize("line,ws,sp,norm", CASES)
def test_tokenizers(spark, line, ws, sp, norm):
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(
        tokenizer("whitespace")(F.col("line")).alias("ws"),
        tokenizer("space")(F.col("line")).alias("sp"),
        tokenizer("normalized")(F.col("line")).alias("norm"),
    ).first()
    assert (got.ws, got.sp, got.norm) == (ws, sp, norm)


def test_null_line_has_no_words(spark):
    df = spark.createDataFrame([(None,)], "line string")
    for method in ("whitespace", "space", "normalized"):
        assert words.words(df, method).count() == 0


def test_counts_over_the_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES[:8]], "line string")
    ws = {r.word: r["count"] for r in words.word_count(df, "whitespace").collect()}
    sp = {r.word: r["count"] for r in words.word_count(df, "space").collect()}
    ranked = sorted(
        ((r["count"], r.word) for r in words.word_frequency_ranking(df).collect()), key=lambda t: (-t[0], t[1])
    )
    assert ws["a"] == 2
    assert sp[""] == 3 and "" not in ws
    assert ranked[:3] == [(3, "a"), (3, "b"), (2, "hello")]


def test_counts_sum_to_tokens(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    for method in ("whitespace", "space", "normalized"):
        total = words.word_count(df, method).agg(F.sum("count")).first()[0] or 0
        assert total == words.words(df, method).count()


def test_positions(spark):
    df = spark.createDataFrame([("f", 0, " a  b ")], "file_name string, offset bigint, line string")
    rows = words.words(df, "space", positions=True).orderBy("position").collect()
    assert [(r.position, r.word) for r in rows] == [(0, ""), (1, "a"), (2, ""), (3, "b")]


def test_clean_line(spark):
    df = spark.createDataFrame(
        [("﻿ab\r", 0), ("﻿ab\r", 5), ("x\r\r", 0), ("", 0)], "line string, offset bigint"
    )
    got = [r[0] for r in df.select(clean_line(F.col("line"), F.col("offset"))).collect()]
    assert got == ["ab", "﻿ab", "x\r", ""]


def test_normalize_keeps_length_per_character(spark):
    df = spark.createDataFrame([("Ab-ç\tİ_9",)], "line string")
    assert df.select(normalize_text(F.col("line"))).first()[0] == "ab   i _9"
