"""Log time parsing under two clocks, and the load generator's time stamp.

``24h`` is the strict reading used by default: exactly ``Y-M-D h:m:s`` with a
4-digit year, one or two digits elsewhere, a real calendar date, hour 0-23 and
minute and second 0-59.

``legacy`` reproduces a lenient 12-hour parser that older counting jobs used:
leading blanks allowed, 1-4 digits per field, hour 12 read as 0, every field
rolling over into the next (September 31st is October 1st, hour 37 of one day is
13:00 of the next), and text after the seconds ignored. Years before 1583 are
dropped because the old parser switched to the Julian calendar there.

Both return ``timestamp_ntz`` wall-clock values, null when the text is not a
time, and compile to plain JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCKS = ("24h", "legacy")

STRICT_24H = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"

LEGACY_12H = (
    r"(?s)^[ \t]*([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +"
    r"([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})(?![0-9]).*"
)

# Year from which the lenient parser's calendar is the proleptic Gregorian one.
FIRST_GREGORIAN_YEAR = 1583

# The load generator's layout: 14 digits on a 12-hour clock with no AM/PM mark.
STAMP_LAYOUT = "yyyyMMddhhmmss"


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _between(text: Column, sep: str, i: int) -> Column:
    """Part ``i`` (0, 1 or 2) of ``a<sep>b<sep>c``, cut without a regular expression."""
    if i == 0:
        return F.substring_index(text, sep, 1)
    if i == 1:
        return F.substring_index(F.substring_index(text, sep, 2), sep, -1)
    return F.substring_index(text, sep, -1)


def parse_time_24h(text: Column) -> Column:
    """Strict 24-hour ``Y-M-D h:m:s``; null for anything else or an impossible date.

    The pattern fixes the exact shape; Spark's own string-to-timestamp cast then
    reads the numbers and rejects impossible dates such as September 31st.
    """
    return F.when(text.rlike(STRICT_24H), text.try_cast("timestamp_ntz"))


def legacy_fields(text: Column) -> Column:
    """``Y-M-D h:m:s`` numbers of a legacy time text, or null when it is not one.

    Splitting the legacy reading into this step and :func:`legacy_time` lets a
    caller compute the regular expression once in its own projection.
    """
    return F.when(text.rlike(LEGACY_12H), F.regexp_replace(text, LEGACY_12H, "$1-$2-$3 $4:$5:$6"))


def legacy_time(fields: Column) -> Column:
    """The rolled-over wall-clock time of :func:`legacy_fields` output.

    Date arithmetic from 1 January of the year: add M-1 months, then D-1 days,
    then the time of day as a day-time interval, so every field overflows into
    the next exactly as a lenient calendar does.
    """
    date = F.substring_index(fields, " ", 1)
    clock = F.substring_index(fields, " ", -1)
    year = _int(_between(date, "-", 0))
    hour = _int(_between(clock, ":", 0))
    day = F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), _int(_between(date, "-", 1)) - 1),
        _int(_between(date, "-", 2)) - 1,
    )
    time_of_day = F.make_dt_interval(
        F.lit(0),
        F.when(hour == 12, F.lit(0)).otherwise(hour),
        _int(_between(clock, ":", 1)),
        _int(_between(clock, ":", 2)),
    )
    return F.when(year >= FIRST_GREGORIAN_YEAR, day.cast("timestamp_ntz") + time_of_day)


def parse_time_legacy(text: Column) -> Column:
    """Lenient 12-hour reading with roll-over; see the module docstring."""
    return legacy_time(legacy_fields(text))


def time_stage(text: Column, clock: str = "24h") -> tuple[Column, object]:
    """Two-step parse for DataFrame code: an expression for an intermediate
    column, and a function from that column to the time."""
    if clock == "24h":
        return text, parse_time_24h
    if clock == "legacy":
        return legacy_fields(text), legacy_time
    raise ValueError(f"unknown clock {clock!r}; expected one of {CLOCKS}")


def parse_time(text: Column, clock: str = "24h") -> Column:
    """Parse log time text under ``clock`` ("24h" or "legacy")."""
    if clock == "24h":
        return parse_time_24h(text)
    if clock == "legacy":
        return parse_time_legacy(text)
    raise ValueError(f"unknown clock {clock!r}; expected one of {CLOCKS}")


def time_bound(value, clock: str = "24h") -> Column:
    """A range bound as a literal column: text is read by ``clock``; datetimes pass through."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return parse_time(F.lit(value), clock)
    return wall_clock(value)


def wall_clock(value) -> Column:
    """A naive datetime as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def format_stamp(ts: Column) -> Column:
    """``yyyyMMddhhmmss`` on a 12-hour clock: 00:05 gives 12, 16:10 gives 04."""
    return F.date_format(ts, STAMP_LAYOUT)
