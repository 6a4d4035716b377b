"""Java-style field splitting and count parsing."""

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.fields import field_count, field_or_null, split_first
from tallyworks.functions.text import clean_line


@pytest.mark.parametrize(
    "line,n,f0,f1,f2",
    [
        ("a,b,c,d", 4, "a", "b", "c"),
        ("a,b,,", 2, "a", "b", None),
        (",,", 0, None, None, None),
        ("", 1, "", None, None),
        ("abc", 1, "abc", None, None),
        (",a", 2, "", "a", None),
        ("a,,c", 3, "a", "", "c"),
        ("a,b,c\r", 3, "a", "b", "c\r"),
    ],
)
def test_fields(spark, line, n, f0, f1, f2):
    df = spark.createDataFrame([(line,)], "line string")
    c = F.col("line")
    got = df.select(field_count(c), field_or_null(c, 0), field_or_null(c, 1), field_or_null(c, 2)).first()
    assert tuple(got) == (n, f0, f1, f2)


@pytest.mark.parametrize(
    "line,key,value",
    [("c,y,z", "c", "y,z"), ("solo", "solo", ""), (",x", "", "x"), ('"1","2"', '"1"', '"2"'), ("a,", "a", "")],
)
def test_split_first(spark, line, key, value):
    df = spark.createDataFrame([(line,)], "line string")
    k, v = split_first(F.col("line"))
    assert tuple(df.select(k, v).first()) == (key, value)


def test_lines_of_any_length_stay_whole(spark):
    # A line of over a billion characters is too large for a test; no length but the line's own may bound the rest.
    line = F.col("line")
    for rest in split_first(line)[1], clean_line(line, F.col("offset")):
        assert "length(line)" in str(rest) and str(1 << 30) not in str(rest)
