"""Folding log files into stored totals: exact keys, idempotent per file."""

import pytest

from tallyworks.plans import totals as store
from tests.conftest import lines_df

IN = "2016-09-27 13:00:00"


def current(spark, root):
    return sorted(map(tuple, store.read_totals(spark, root).collect()))


def test_upsert(spark, workdir):
    base = spark.createDataFrame([("k1", 10), (" k1", 1), ("k2", 0)], "key string, count bigint")
    store.init_totals(spark, workdir, base)
    # Made-up log lines.
    logs = lines_df(spark, [("a.csv", f"k1,u,{IN}"), ("a.csv", f"k3,u,{IN}"), ("a.csv", "k1,u,2016-09-20 10:00:00")])
    assert store.apply_log_lines(spark, workdir, logs) == 1
    expect = [(" k1", 1), ("k1", 11), ("k2", 0), ("k3", 1)]
    assert current(spark, workdir) == expect
    assert store.apply_log_lines(spark, workdir, logs) == 1
    assert current(spark, workdir) == expect
    more = lines_df(spark, [("a.csv", f"k1,u,{IN}"), ("b.csv", f"k2,u,{IN}")])
    assert store.apply_log_lines(spark, workdir, more) == 2
    assert current(spark, workdir) == [(" k1", 1), ("k1", 11), ("k2", 1), ("k3", 1)]
    assert sorted(r.file_name for r in store.read_ledger(spark, workdir).collect()) == ["a.csv", "b.csv"]


def test_init_twice_fails(spark, workdir):
    base = spark.createDataFrame([("k", 1)], "key string, count bigint")
    store.init_totals(spark, workdir, base)
    with pytest.raises(FileExistsError):
        store.init_totals(spark, workdir, base)
