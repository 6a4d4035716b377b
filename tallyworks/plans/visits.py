"""Visits, audiences and page demand from access-log hits.

One client can send a large share of all lines, so nothing here sorts a
client's hits in one task. Hits are first counted per client and second, or cut
into hours; what is left per client is bounded by the time span, not by its
hits, and small enough to join across the cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VISIT_GAP_MINUTES = 30
SPAN_SECONDS = 60


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970 on the wall clock, whatever the session's time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _hour(seconds: Column) -> Column:
    return F.floor(seconds / 3600)


def _join_close(parts: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Merge stretches (started_at, ended_at, hits) with the same keys that lie at most ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    silent = F.col("started_at") - F.lag("ended_at").over(order)
    opened = parts.withColumn("opens", F.when(silent <= gap, 0).otherwise(1))
    return (
        opened.withColumn("visit", F.sum("opens").over(order))
        .groupBy(*keys, "visit")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hits").alias("hits"))
        .drop("visit")
    )


def visits(hits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """(ip, started_at, ended_at, hits): an address's hits with at most ``gap_minutes`` from each to the next."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    moments = hits.groupBy("ip", F.col("ts").alias("started_at")).agg(F.count("*").alias("hits"))
    moments = moments.select("ip", "started_at", F.col("started_at").alias("ended_at"), "hits", F.to_date("started_at").alias("day"))
    by_day = _join_close(moments, ["ip", "day"], gap)
    return _join_close(by_day.drop("day"), ["ip"], gap)


def visitors_by_day(hits: DataFrame) -> DataFrame:
    """(day, hits, ips, new_ips): hits, different addresses, and addresses without a hit on an earlier day."""
    daily = hits.groupBy("ip", F.to_date("ts").alias("day")).agg(F.count("*").alias("hits"))
    first = F.min("day").over(Window.partitionBy("ip"))
    return (
        daily.withColumn("is_new", (F.col("day") == first).cast("bigint"))
        .groupBy("day")
        .agg(F.sum("hits").alias("hits"), F.count("*").alias("ips"), F.sum("is_new").alias("new_ips"))
    )


def peak_rates(hits: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """(ip, peak_hits, peak_at): each address's busiest ``span_seconds``, and the first hit that starts such a span."""
    moments = hits.groupBy("ip", "ts").agg(F.count("*").alias("n")).withColumn("second", wall_seconds(F.col("ts")))
    # A moment also counts for spans that start in an hour before its own.
    own, earliest = _hour(F.col("second")), _hour(F.col("second") - (span_seconds - 1))
    spread = moments.withColumn("own", own).withColumn("hour", F.explode(F.sequence(earliest, own)))
    span = Window.partitionBy("ip", "hour").orderBy("second").rangeBetween(0, span_seconds - 1)
    counted = spread.withColumn("hits", F.sum("n").over(span)).where("hour = own")
    # The smallest of (-hits, ts) is the largest count at its earliest time.
    best = F.min(F.struct((-F.col("hits")).alias("less"), "ts"))
    return counted.groupBy("ip").agg(best.alias("best")).select("ip", (-F.col("best.less")).alias("peak_hits"), F.col("best.ts").alias("peak_at"))


def requested_page(request: Column) -> Column:
    """The page of a request: without its text up to the first space, and cut before the next space or ``?``."""
    rest = F.when(F.contains(request, F.lit(" ")), F.substring(request, F.instr(request, " ") + 1, F.length(request))).otherwise(request)
    return F.substring_index(F.substring_index(rest, " ", 1), "?", 1)


def page_demand(requests: DataFrame) -> DataFrame:
    """(page, hits, ips, errors, bytes) for hits with page, status and sent, the texts of their fields.

    A status of 4 or 5 and two digits is an error; ``sent`` counts when it has 1 to 15 digits.
    """
    error = F.col("status").rlike(r"^[45][0-9]{2}\z").cast("bigint")
    sent = F.when(F.col("sent").rlike(r"^[0-9]{1,15}\z"), F.col("sent")).otherwise("0").cast("bigint")
    # By page and address first: a page that everybody asks for is then one row per address.
    by_ip = requests.groupBy("page", "ip").agg(F.count("*").alias("hits"), F.sum(error).alias("errors"), F.sum(sent).alias("bytes"))
    return by_ip.groupBy("page").agg(
        F.sum("hits").alias("hits"), F.count("*").alias("ips"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes")
    )


def page_steps(requests: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """(from_page, to_page, steps): how often each page follows another within a visit.

    ``requests`` has file_name, offset, ip, ts and page; an address's hits are
    ordered by time, file and offset.
    """
    hit = F.struct("ts", "file_name", "offset", "page")
    placed = requests.select("ip", hit.alias("hit"), _hour(wall_seconds(F.col("ts"))).alias("hour"))
    inside = placed.select("ip", "hit", F.lead("hit").over(Window.partitionBy("ip", "hour").orderBy("hit")).alias("next"))
    # From the last hit of an hour to the first of the next hour that has any.
    edges = placed.groupBy("ip", "hour").agg(F.min("hit").alias("first"), F.max("hit").alias("hit"))
    across = edges.select("ip", "hit", F.lead("first").over(Window.partitionBy("ip").orderBy("hour")).alias("next"))
    near = F.col("next.ts") - F.col("hit.ts") <= F.make_dt_interval(mins=F.lit(gap_minutes))
    steps = inside.union(across).where(near)
    return steps.groupBy(F.col("hit.page").alias("from_page"), F.col("next.page").alias("to_page")).agg(F.count("*").alias("steps"))
