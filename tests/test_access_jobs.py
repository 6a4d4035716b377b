"""Hit counting on hand-built logs: both clocks, ranges, copies, top levels, windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyworks.plans import access
from tallyworks.sources.logs import log_hits, rejected_log_lines
from tests.conftest import lines_df

# Made-up log lines for the tests.
LOG = [
    ("a.csv", "10.0.0.1,x,2016-09-27 13:00:00"),
    ("a.csv", "10.0.0.1,x,2016-09-27 16:10:27"),
    ("a.csv", "10.0.0.2,x,2016-09-27 16:10:28"),
    ("a.csv", "10.0.0.2,x,2016-09-27 12:10:27"),
    ("a.csv", "10.0.0.3,x,2016-09-27 12:10:26"),
    ("a.csv", "10.0.0.3,x,2016-09-27 09:00:00"),
    ("b.log", "10.0.0.1,x,2016-9-27 14:0:0,extra"),
    ("b.log", "10.0.0.4,x,junk"),
    ("b.log", "10.0.0.4,x,2016-09-26 37:00:00"),
    ("b.log", "10.0.0.5,x"),
    ("b.log", ""),
    ("b.log", None),
]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def log(spark):
    return lines_df(spark, LOG)


def test_per_file_and_total_24h(log):
    hits = log_hits(log, begin=access.DEFAULT_BEGIN, end=access.DEFAULT_END)
    assert rows(access.ip_counts_by_file(hits), "file_name", "ip", "count") == [
        ("a.csv", "10.0.0.1", 2), ("a.csv", "10.0.0.2", 1), ("b.log", "10.0.0.1", 1)
    ]
    assert rows(access.ip_counts_total(hits), "ip", "count") == [("10.0.0.1", 3), ("10.0.0.2", 1)]


def test_per_file_and_total_legacy(log):
    hits = log_hits(log, clock="legacy", begin=access.LEGACY_BEGIN, end=access.LEGACY_END)
    assert rows(access.ip_counts_by_file(hits), "file_name", "ip", "count") == [
        ("a.csv", "10.0.0.1", 2), ("a.csv", "10.0.0.2", 1), ("a.csv", "10.0.0.3", 1),
        ("b.log", "10.0.0.1", 1), ("b.log", "10.0.0.4", 1),
    ]
    assert rows(access.ip_counts_total(hits), "ip", "count") == [
        ("10.0.0.1", 3), ("10.0.0.2", 1), ("10.0.0.3", 1), ("10.0.0.4", 1)
    ]


def test_reversed_and_invalid_ranges_keep_nothing(log):
    assert log_hits(log, begin="2016-09-28 00:00:00", end="2016-09-27 00:00:00").count() == 0
    assert log_hits(log, begin="yesterday", end=access.DEFAULT_END).count() == 0


def test_copies_count_once_but_repeated_lines_twice(spark):
    df = spark.createDataFrame(
        [("a", 0, "k,x,2016-09-27 13:00:00"), ("a", 0, "k,x,2016-09-27 13:00:00"), ("a", 24, "k,x,2016-09-27 13:00:00")],
        "file_name string, offset bigint, line string",
    )
    assert rows(access.ip_counts_total(log_hits(df)), "ip", "count") == [("k", 2)]


def test_malformed_reasons(log):
    got = {r.line: r.reason for r in rejected_log_lines(log).collect()}
    assert got == {"10.0.0.4,x,junk": "time", "10.0.0.4,x,2016-09-26 37:00:00": "time",
                   "10.0.0.5,x": "fields", "": "fields", None: "null"}


def test_every_line_is_a_hit_or_rejected(log):
    assert log_hits(log).count() + rejected_log_lines(log).count() == log.count()


def test_strict_mode_names_the_line(log):
    with pytest.raises(Exception, match="malformed log line in b.log"):
        log_hits(log, on_malformed="fail").collect()


def test_keys_stay_verbatim(spark):
    df = lines_df(spark, [("f", " 10.0.0.1,u,2016-09-27 13:00:00"), ("f", "10.0.0.1,u,2016-09-27 13:00:00"),
                          ("f", "FD00::1,u,2016-09-27 13:00:00"), ("f", "fd00::1,u,2016-09-27 13:00:00")])
    assert len(access.ip_counts_total(log_hits(df)).collect()) == 4


def test_rollup_totals_match_files(log):
    hits = log_hits(log, begin=access.DEFAULT_BEGIN, end=access.DEFAULT_END)
    r = access.ip_counts_rollup(hits)
    per_file = r.where(F.col("file_name").isNotNull()).groupBy("ip").agg(F.sum("count").alias("s"))
    totals = r.where(F.col("file_name").isNull()).select("ip", F.col("count").alias("s"))
    assert rows(per_file, "ip", "s") == rows(totals, "ip", "s")


def test_windows(spark, log):
    windows = spark.createDataFrame(
        [(1, "all", "2016-09-27 00:00:00", "2016-09-27 23:59:59"),
         (2, "instant", "2016-09-27 13:00:00", "2016-09-27 13:00:00"),
         (3, "reversed", "2016-09-28 10:00:00", "2016-09-28 09:00:00"),
         (4, "bad-begin", "yesterday", "2016-09-27 16:10:27"),
         (5, "month-end", "2016-09-30 00:00:00", "2016-09-31 00:00:00")],
        "window_id bigint, label string, begin_text string, end_text string",
    )
    got = rows(access.ip_counts_per_window(log_hits(log), windows), "window_id", "ip", "count")
    assert got == [(1, "10.0.0.1", 3), (1, "10.0.0.2", 2), (1, "10.0.0.3", 2), (2, "10.0.0.1", 1)]


def test_windows_without_broadcast_agree(spark, log):
    from tallyworks.operators.ranges import hits_in_windows, parsed_windows

    windows = spark.createDataFrame(
        [(1, "w", "2016-09-26 00:00:00", "2016-09-28 00:00:00")],
        "window_id bigint, label string, begin_text string, end_text string",
    )
    hits = log_hits(log).select("ip", "ts")
    a = hits_in_windows(hits, parsed_windows(windows))
    b = hits_in_windows(hits, parsed_windows(windows), broadcast_rows=0)
    assert rows(a, "window_id", "ip", "ts") == rows(b, "window_id", "ip", "ts")


def test_top_per_file(spark):
    data = [("f1", f"ip{i}", i) for i in range(1, 15)] + [("f2", "x", 1), ("f2", "y", 1)]
    df = spark.createDataFrame(data, "file_name string, ip string, count bigint")
    from tallyworks.operators.ranking import top_count_levels_per_group

    got = rows(top_count_levels_per_group(df, ["file_name"], "count", 11), "file_name", "count")
    assert [c for f, c in got if f == "f1"] == list(range(4, 15))
    assert [c for f, c in got if f == "f2"] == [1, 1]


def test_file_jobs_round_trip(spark, workdir):
    import os

    src = os.path.join(workdir, "logs")
    os.makedirs(src)
    files = {}
    for name, line in LOG:
        if line is not None:
            files.setdefault(name, []).append(line)
    files["access_log.csv"] = ["10.0.0.9,x,2016-09-27 13:00:00"]
    for name, lines in files.items():
        with open(os.path.join(src, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    by_file, total, top = (os.path.join(workdir, d) for d in ("by_file", "total", "top"))
    access.run_ip_counts_total(spark, src, by_file, total)
    stems = sorted(os.listdir(by_file))
    assert stems == ["stem=a", "stem=access_log", "stem=b"]
    assert not any(n.startswith("_SUCCESS") for n in os.listdir(total))
    got = spark.read.text(total).collect()
    assert [r.value for r in got] == ["10.0.0.1,3", "10.0.0.2,1", "10.0.0.9,1"]
    access.run_top_ips(spark, src, total, top, levels=1)
    assert [r.value for r in spark.read.text(top).collect()] == ["10.0.0.1,3"]
    # Running again replaces the outputs.
    access.run_ip_counts_by_file(spark, src, by_file, begin="2016-09-27 13:00:00", end="2016-09-27 13:00:00")
    lines = sorted((r.stem, r.line) for r in access.read_counts_by_stem(spark, by_file).collect())
    assert lines == [("a", "10.0.0.1,1"), ("access_log", "10.0.0.9,1")]


def test_results_do_not_depend_on_partitioning(spark, log):
    one = access.ip_counts_by_file(log_hits(log.coalesce(1)))
    many = access.ip_counts_by_file(log_hits(log.repartition(7)))
    assert rows(one, "file_name", "ip", "count") == rows(many, "file_name", "ip", "count")


def test_bounds_accept_datetimes(log):
    hits = log_hits(log, begin=dt.datetime(2016, 9, 27, 13), end=dt.datetime(2016, 9, 27, 13))
    assert rows(hits, "ip") == [("10.0.0.1",)]


def test_counts_by_day(spark):
    df = lines_df(spark, [("f", "k,u,2016-09-27 23:59:59"), ("f", "k,u,2016-09-28 00:00:00"), ("f", "k,u,2016-9-28 1:0:0")])
    got = rows(access.ip_counts_by_day(log_hits(df)), "day", "ip", "count")
    assert got == [(dt.date(2016, 9, 27), "k", 1), (dt.date(2016, 9, 28), "k", 2)]


def test_parse_logs_job(spark, workdir):
    import os

    src = os.path.join(workdir, "logs")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as fh:
        fh.write("k,u,2016-09-27 13:00:00\nk,u,junk\nshort\n")
    hits, bad = os.path.join(workdir, "hits"), os.path.join(workdir, "bad")
    access.run_parse_logs(spark, src, hits, bad)
    assert [r.ip for r in spark.read.parquet(hits).collect()] == ["k"]
    assert sorted(r.value for r in spark.read.text(bad).collect()) == ["fields\ta.csv\tshort", "time\ta.csv\tk,u,junk"]
    strict = os.path.join(workdir, "strict")
    with pytest.raises(Exception, match="malformed log line"):
        access.run_parse_logs(spark, src, strict, on_malformed="fail")
    left = [f for f in os.listdir(strict) if not f.startswith((".", "_"))] if os.path.exists(strict) else []
    assert left == []
