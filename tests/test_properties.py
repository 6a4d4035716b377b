"""Column expressions against plain-Python versions of the same rules, on generated text."""

import calendar
import datetime as dt
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.functions.fields import field_count, field_or_null, has_fields
from tallyworks.functions.text import normalized_words, space_words, whitespace_words
from tallyworks.functions.times import parse_time

ALPHABET = st.sampled_from(list("ab ,\t\x0b\x0c\r-:_İéΣ9 ") + ["\xa0", "٣", "中"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(line, sep):
    """Java String.split(sep) for a one-character separator."""
    if sep not in line:
        return [line]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def space_tokens(line):
    if line == "":
        return [""]
    if line.strip(" ") == "":
        return []
    return java_split(line.rstrip(" "), " ")


def column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokenizers_match_python(spark, lines):
    assert column(spark, lines, whitespace_words) == [re.findall(r"[^ \t\n\r\f]+", l) for l in lines]
    assert column(spark, lines, space_words) == [space_tokens(l) for l in lines]
    assert column(spark, lines, normalized_words) == [re.findall(r"[a-z0-9_]+", l.lower()) for l in lines]


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_field_count_matches_java_split(spark, lines):
    assert column(spark, lines, field_count) == [len(java_split(l, ",")) for l in lines]
    for k in range(1, 5):
        assert column(spark, lines, lambda c: has_fields(c, k)) == [len(java_split(l, ",")) >= k for l in lines]
    for i in range(3):
        want = [(java_split(l, ",") + [None] * 3)[i] for l in lines]
        assert column(spark, lines, lambda c: field_or_null(c, i)) == want


def python_count(text):
    stripped = text.strip(" \t")
    if not re.fullmatch(r"[+-]?\d+", stripped):
        return None
    sign, digits = (stripped[0], stripped[1:]) if stripped[0] in "+-" else ("", stripped)
    if not digits or not all(unicodedata.category(c) == "Nd" for c in digits):
        return None
    value = int("".join(str(unicodedata.decimal(c)) for c in digits)) * (-1 if sign == "-" else 1)
    return value if -(2**63) <= value < 2**63 else None


COUNTS = st.lists(
    st.one_of(
        st.integers(min_value=-(2**64), max_value=2**64).map(str),
        st.text(alphabet=st.sampled_from(list("0123456789+- \t.xe") + ["٣", "０", "²"]), max_size=8),
    ),
    min_size=1,
    max_size=40,
)


def legacy_python(y, mo, d, h, mi, s):
    if y < 1583:
        return None
    months = y * 12 + (mo - 1)
    year, month = divmod(months, 12)
    start = dt.datetime(year, month + 1, 1)
    return start + dt.timedelta(days=d - 1, hours=0 if h == 12 else h, minutes=mi, seconds=s)


FIELDS = st.tuples(
    st.integers(1500, 2100), st.integers(0, 40), st.integers(0, 70),
    st.integers(0, 50), st.integers(0, 130), st.integers(0, 130),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(FIELDS, min_size=1, max_size=40))
def test_clocks_match_python(spark, fields):
    texts = [f"{y}-{mo}-{d} {h}:{mi}:{s}" for y, mo, d, h, mi, s in fields]
    assert column(spark, texts, lambda c: parse_time(c, "legacy")) == [legacy_python(*f) for f in fields]

    def strict(y, mo, d, h, mi, s):
        ok = 1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h < 24 and mi < 60 and s < 60
        ok = ok and all(v < 100 for v in (mo, d, h, mi, s))
        return dt.datetime(y, mo, d, h, mi, s) if ok else None

    assert column(spark, texts, lambda c: parse_time(c, "24h")) == [strict(*f) for f in fields]
