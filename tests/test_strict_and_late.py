"""Strict modes on null lines, separate range defaults, orderings, and the late-line and posting-pair reports."""

import datetime as dt

import pytest

from tallyworks import tables
from tallyworks.operators.ranking import top_count_levels_per_group

LOG = "file_name string, offset bigint, line string, landed_at timestamp_ntz"
COUNTS = "file_name string, offset bigint, line string"
NOW = dt.datetime(2016, 9, 28)


def folder(spark, path, **rows):
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("bad", [None, "short,line"])
def test_strict_modes_fail_on_a_single_bad_line(spark, workdir, bad):
    good = [("a-20160927.csv", 0, "1.1.1.1,u,2016-09-27 01:00:00,x", NOW)]
    path = folder(
        spark, workdir,
        log_lines=(LOG, [*good, ("a-20160927.csv", 40, bad, NOW)]),
        count_lines=(COUNTS, [("c", 0, "k,1"), ("c", 4, bad)]),
    )
    for report in (tables.access_log_strict, tables.count_lines_strict):
        with pytest.raises(Exception, match="malformed"):
            report(spark, path).collect()


def test_strict_modes_pass_clean_input_and_hidden_files(spark, workdir):
    path = folder(
        spark, workdir,
        log_lines=(LOG, [("a.csv", 0, "1.1.1.1,u,2016-09-27 01:00:00,x", NOW), ("_a.tmp", 0, None, NOW)]),
        count_lines=(COUNTS, [("c", 0, "k,1"), (".c", 0, None)]),
    )
    assert tables.access_log_strict(spark, path).count() == 1
    assert tables.count_lines_strict(spark, path).count() == 1


def test_each_bound_has_its_own_default(spark, workdir):
    times = ["2016-09-27 12:00:00", "2016-09-27 14:00:00", "2016-09-28 01:00:00"]
    rows = [("a.csv", 50 * i, f"1.1.1.{i},u,{t},x", NOW) for i, t in enumerate(times)]
    path = folder(spark, workdir, log_lines=(LOG, rows))
    by_begin = tables.ip_counts_total(spark, path, begin="2016-09-27 11:00:00").collect()
    assert sorted(r.ip for r in by_begin) == ["1.1.1.0", "1.1.1.1"]
    by_end = tables.ip_counts_total(spark, path, end="2016-09-29 00:00:00").collect()
    assert sorted(r.ip for r in by_end) == ["1.1.1.1", "1.1.1.2"]


def test_rankings_come_highest_first(spark, sf0001):
    for report in (tables.rank_count_files, tables.word_frequency_ranking):
        got = [r["count"] for r in report(spark, sf0001).collect()]
        assert got == sorted(got, reverse=True)


def test_top_levels_of_a_huge_group_with_ties(spark):
    rows = [("big", f"k{i}", i % 7) for i in range(5000)] + [("small", "x", 1), (None, "y", 2)]
    got = top_count_levels_per_group(spark.createDataFrame(rows, "g string, k string, count long"), ["g"], "count", 2)
    want = [r for r in rows if r[0] != "big" or r[2] >= 5]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_late_lines(spark, workdir):
    line = "1.1.1.1,u,2016-09-{} 01:00:00,x"
    rows = [
        ("a-20160927.csv", 0, line.format(26), NOW),
        ("a-20160927.csv", 40, line.format(27), NOW),
        ("a-20160931-20160928.csv", 0, line.format(20), NOW),
        ("undated.csv", 0, line.format(20), NOW),
        ("empty-20160927.csv", 0, None, NOW),
    ]
    got = {r[0]: tuple(r)[1:] for r in tables.late_lines_by_file(spark, folder(spark, workdir, log_lines=(LOG, rows))).collect()}
    assert got == {
        "a-20160927.csv": (dt.date(2016, 9, 27), 2, 1),
        "a-20160931-20160928.csv": (dt.date(2016, 9, 28), 1, 1),
        "undated.csv": (None, 1, None),
        "empty-20160927.csv": (dt.date(2016, 9, 27), 0, 0),
    }


def test_posting_pairs_expand_to_the_lists(spark, sf0001):
    lists = {r["value"]: r["keys"] for r in tables.posting_lists(spark, sf0001).collect()}
    pairs: dict = {}
    for r in tables.posting_pairs(spark, sf0001).collect():
        pairs.setdefault(r["value"], []).extend([r["key"]] * r["multiplicity"])
    for value, keys in pairs.items():
        assert sorted(keys, key=str.encode) == lists[value]
