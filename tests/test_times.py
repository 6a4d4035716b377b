"""Both log clocks and the 12-hour stamp layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.times import format_stamp, parse_time

T = dt.datetime

# Made-up time texts, many deliberately malformed.
STRICT = [
    ("2016-09-27 13:00:00", T(2016, 9, 27, 13, 0, 0)),
    ("2016-9-27 9:3:7", T(2016, 9, 27, 9, 3, 7)),
    ("2016-09-27 12:05:00", T(2016, 9, 27, 12, 5, 0)),
    (" 2016-09-27 13:00:00", None),
    ("2016-09-27T13:00:00", None),
    ("2016-09-27 13:00:00.123", None),
    ("2016-09-31 10:00:00", None),
    ("2016-09-32 10:00:00", None),
    ("2016-09-26 37:00:00", None),
    ("2016-09-27 24:00:00", None),
    ("2016-09-27 23:60:00", None),
    ("2016-09-27 23:00:60", None),
    ("16-09-27 10:00:00", None),
    ("1474985591", None),
    ("-", None),
    ("", None),
    ("N/A", None),
    (None, None),
]

LEGACY = [
    ("2016-09-27 13:00:00", T(2016, 9, 27, 13, 0, 0)),
    ("2016-09-31 10:00:00", T(2016, 10, 1, 10, 0, 0)),
    ("2016-09-26 37:00:00", T(2016, 9, 27, 13, 0, 0)),
    ("2016-09-27 12:05:00", T(2016, 9, 27, 0, 5, 0)),
    ("2016-09-27 14:03:11.123", T(2016, 9, 27, 14, 3, 11)),
    (" \t2016-9-27 9:3:7", T(2016, 9, 27, 9, 3, 7)),
    ("2016-09-27  13:00:00", T(2016, 9, 27, 13, 0, 0)),
    ("2016-13-01 00:00:00", T(2017, 1, 1, 0, 0, 0)),
    ("2016-09-00 00:00:00", T(2016, 8, 31, 0, 0, 0)),
    ("2016-09-27T13:00:00", None),
    ("2016-09-27 13:00:123456", None),
    ("1500-01-01 00:00:00", None),
    ("27/Sep/2016:14:03:11 +0000", None),
    ("junk", None),
    (None, None),
]


def _parse(spark, text, clock):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(parse_time(F.col("t"), clock)).first()[0]


@pytest.mark.parametrize("text,expected", STRICT)
def test_strict_24h(spark, text, expected):
    assert _parse(spark, text, "24h") == expected


@pytest.mark.parametrize("text,expected", LEGACY)
def test_legacy_clock(spark, text, expected):
    assert _parse(spark, text, "legacy") == expected


def test_unknown_clock(spark):
    with pytest.raises(ValueError):
        parse_time(F.col("t"), "ampm")


@pytest.mark.parametrize(
    "ts,stamp",
    [
        (T(2016, 9, 27, 16, 10, 27), "20160927041027"),
        (T(2016, 9, 27, 0, 5, 0), "20160927120500"),
        (T(2016, 9, 27, 12, 0, 1), "20160927120001"),
        (T(2016, 9, 27, 13, 0, 0), "20160927010000"),
    ],
)
def test_stamp(spark, ts, stamp):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    assert df.select(format_stamp(F.col("ts"))).first()[0] == stamp


def test_datetime_bounds_ignore_session_zone(spark):
    from tallyworks.functions.times import time_bound

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.range(1).select(time_bound(T(2016, 9, 27, 12, 10, 27)), time_bound("2016-09-27 12:10:27")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got) == (T(2016, 9, 27, 12, 10, 27), T(2016, 9, 27, 12, 10, 27))
