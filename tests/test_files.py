"""Sources and sinks: each case writes into a fresh folder and reads it back."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.files import file_stem
from tallyworks.plans import counts, index, words
from tallyworks.sinks.sequence import read_sequence_counts, write_sequence_counts
from tallyworks.sinks.text import read_by_stem, write_by_stem, write_lines
from tallyworks.sources.generator import generate_access_log
from tallyworks.sources.lines import read_lines


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_read_lines_endings_bom_hidden_names(spark, workdir):
    # Made-up files with mixed line endings, a byte-order mark and hidden names.
    _write(workdir, "a b_1.csv", "﻿x\r\ny\rz\n\nw".encode())
    _write(workdir, "c+d.csv", b"q\n")
    _write(workdir, "e%f.txt", b"r")
    _write(workdir, "_skip", b"bad\n")
    _write(workdir, ".skip", b"bad\n")
    got = sorted((r.file_name, r.line) for r in read_lines(spark, workdir).collect())
    assert got == sorted([("a b_1.csv", l) for l in ["x", "y", "z", "", "w"]] + [("c+d.csv", "q"), ("e%f.txt", "r")])


@pytest.mark.parametrize("name,stem", [("a.csv", "a"), ("a.b.csv", "a.b"), ("noext", "noext"), ("a.", "a"), ("x y+z_1.log", "x y+z_1")])
def test_file_stem(spark, name, stem):
    assert spark.createDataFrame([(name,)], "n string").select(file_stem(F.col("n"))).first()[0] == stem


def test_write_lines_no_quotes_and_fail_if_exists(spark, workdir):
    out = os.path.join(workdir, "out")
    df = spark.createDataFrame([("", 1), ("a,b", 2), (" sp ", 3)], "key string, count bigint")
    write_lines(df.orderBy("count"), out, "key", "count", sep=",")
    assert [r.value for r in spark.read.text(out).collect()] == [",1", "a,b,2", " sp ,3"]
    with pytest.raises(Exception):
        write_lines(df, out, "key", "count", sep=",")
    write_lines(df.limit(1), out, "key", "count", sep=",", mode="overwrite")
    assert spark.read.text(out).count() == 1


def test_lines_keep_an_opening_byte_order_mark(spark, workdir):
    out = os.path.join(workdir, "marked")
    keys = ["\ufeffa", "\ufeffb", "\ufeff\ufeffc", "d", "\ufeff"]
    for parts in (1, 5):  # marks open a file, or follow other lines
        df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n int").repartitionByRange(parts, "n")
        write_lines(df.sortWithinPartitions("n"), out, "key", "n", mode="overwrite")
        assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(f"{k}\t{i}" for i, k in enumerate(keys))


def test_write_by_stem(spark, workdir):
    out = os.path.join(workdir, "by_stem")
    df = spark.createDataFrame(
        [("a.csv", "1.1.1.1", 2), ("a.log", "1.1.1.1", 5), ("b c+d.csv", "2.2.2.2", 1), ("20160927.csv", "3", 1)],
        "file_name string, ip string, count bigint",
    )
    write_by_stem(df, out, "ip", "count")
    assert "_SUCCESS" not in os.listdir(out)
    got = sorted((r.stem, r.line) for r in read_by_stem(spark, out).collect())
    assert got == [("20160927", "3,1"), ("a", "1.1.1.1,2"), ("a", "1.1.1.1,5"), ("b c+d", "2.2.2.2,1")]
    for folder in os.listdir(out):
        for f in os.listdir(os.path.join(out, folder)):
            assert os.path.getsize(os.path.join(out, folder, f)) > 0 or f.startswith(".")


def test_sequence_round_trip(spark, workdir):
    path = os.path.join(workdir, "seq")
    df = spark.createDataFrame([("", 1), ("中文", 2147483647), ("é", -2147483648)], "word string, count bigint")
    write_sequence_counts(df, path)
    back = read_sequence_counts(spark, path)
    assert back.schema.simpleString() == "struct<word:string,count:bigint>"
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_sequence_overflow_fails(spark, workdir):
    df = spark.createDataFrame([("big", 2147483648)], "word string, count bigint")
    with pytest.raises(Exception, match="32 bits"):
        write_sequence_counts(df, os.path.join(workdir, "seq"))


def test_generator(spark):
    ts = dt.datetime(2016, 9, 27, 16, 10, 27)
    assert [r.line for r in generate_access_log(spark, 2, ts).collect()] == [
        "192.168.0.1 20160927041027", "192.168.0.2 20160927041027"
    ]
    assert generate_access_log(spark, 1, ts, "csv").first().line == "192.168.0.1,-,2016-09-27 16:10:27"


def test_generated_csv_feeds_top_ips(spark):
    from tallyworks.plans.access import top_ips
    from tallyworks.sources.logs import log_hits

    gen = generate_access_log(spark, 5000, dt.datetime(2016, 9, 27, 13), "csv", files=4)
    lines = gen.withColumn("file_name", F.lit("gen.csv"))
    top = top_ips(log_hits(lines, begin="2016-09-27 12:10:27", end="2016-09-27 16:10:27", distinct=False))
    assert top.count() == 5000


def test_word_count_job(spark, workdir):
    src = os.path.join(workdir, "in")
    _write(src, "t.txt", "b a  a\n\nc\r\n".encode())
    out = os.path.join(workdir, "wc")
    words.run_word_count(spark, src, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["a\t2", "b\t1", "c\t1"]
    with pytest.raises(Exception):
        words.run_word_count(spark, src, out)
    out2 = os.path.join(workdir, "wcs")
    words.run_word_count(spark, src, out2, "space")
    assert [r.value for r in spark.read.text(out2).collect()] == ["\t2", "a\t2", "b\t1", "c\t1"]
    out3 = os.path.join(workdir, "rank")
    words.run_word_frequency_ranking(spark, src, out3)
    assert [r.value for r in spark.read.text(out3).collect()] == ["2\ta", "1\tb", "1\tc"]


def test_index_and_count_jobs(spark, workdir):
    # Made-up pair and count files, including malformed lines.
    src = os.path.join(workdir, "pairs")
    _write(src, "p.txt", b"a,x\nb,x\na,x\nc,y,z\nsolo\n,x\n,w\n")
    out = os.path.join(workdir, "idx")
    index.run_inverted_index(spark, src, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["\tsolo", "w\t", "x\ta,a,b", "y,z\tc"]
    csrc = os.path.join(workdir, "counts")
    _write(csrc, "c1.csv", b"k1,5\nk2, 3\nbad\n")
    _write(csrc, "c2.csv", b"k1,-2\nk3,+7\nk4,1e3\n")
    merged = os.path.join(workdir, "merged")
    counts.run_merge_counts(spark, csrc, merged)
    assert [r.value for r in spark.read.text(merged).collect()] == ["k1,3", "k2,3", "k3,7"]
    top = os.path.join(workdir, "top")
    counts.run_top_count_levels(spark, csrc, top, levels=1)
    assert [r.value for r in spark.read.text(top).collect()] == ["k3,7"]


def test_command_line(workdir):
    import subprocess
    import sys

    src = os.path.join(workdir, "in")
    _write(src, "t.txt", b"b a a\n")
    out = os.path.join(workdir, "out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    subprocess.run([sys.executable, "-m", "tallyworks", "word-count", src, out], check=True, env=env, timeout=600,
                   capture_output=True)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as fh:
                lines += fh.read().splitlines()
    assert lines == ["a\t2", "b\t1"]


def test_ranked_file_jobs(spark, workdir):
    # Made-up text, pair and count files.
    text = os.path.join(workdir, "text")
    _write(text, "t.txt", b"b a a c c c\n")
    out = os.path.join(workdir, "top_words")
    words.run_top_words(spark, text, out, levels=2)
    assert [r.value for r in spark.read.text(out).collect()] == ["3\tc", "2\ta"]
    pairs = os.path.join(workdir, "pairs")
    _write(pairs, "p.txt", b"1,x\n2,x\n3,y\n,z\n")
    out = os.path.join(workdir, "top_cited")
    index.run_top_cited(spark, pairs, out, levels=1)
    assert [r.value for r in spark.read.text(out).collect()] == ["x,2"]
    cnt = os.path.join(workdir, "counts")
    _write(cnt, "c.csv", b"k1,5\nk2,9\nbad\nk3,x\n")
    out = os.path.join(workdir, "rank")
    counts.run_rank_counts(spark, cnt, out)
    assert [r.value for r in spark.read.text(out).collect()] == ["9\tk2", "5\tk1"]
    good, bad = os.path.join(workdir, "good"), os.path.join(workdir, "bad")
    counts.run_split_counts(spark, cnt, good, bad)
    assert sorted(r.value for r in spark.read.text(good).collect()) == ["k1,5", "k2,9"]
    assert sorted(r.value for r in spark.read.text(bad).collect()) == ["count\tc.csv\tk3,x", "fields\tc.csv\tbad"]
