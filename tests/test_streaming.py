"""Streaming jobs on small landing folders built by the test, including restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.streaming import logs as streams
from tallyworks.streaming.landing import committed_versions, read_latest
from tallyworks.streaming.running import add_counts, drop_merged, read_running_totals
from tallyworks.streaming.words import WORD_COUNT_SCHEMA, start_word_count_stream

SCHEMA = pa.schema([("file_name", pa.string()), ("offset", pa.int64()), ("line", pa.string()), ("landed_at", pa.timestamp("us"))])


def land(folder, name, lines, landed):
    """Write one landing file of made-up log records, stamped with its arrival time."""
    os.makedirs(folder, exist_ok=True)
    offs, pos = [], 0
    for line in lines:
        offs.append(pos)
        pos += len((line or "").encode()) + 1
    table = pa.table({"file_name": [name] * len(lines), "offset": offs, "line": lines,
                      "landed_at": [landed] * len(lines)}, SCHEMA)
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(table, tmp)
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(tmp, (stamp, stamp))
    os.replace(tmp, os.path.join(folder, f"{name}.parquet"))


def land_copy(folder, name, lines, landed):
    """A landing file whose records repeat (re-delivered copies of the same offsets)."""
    os.makedirs(folder, exist_ok=True)
    offs = list(range(len(lines)))
    table = pa.table({"file_name": [name] * (2 * len(lines)), "offset": offs + offs, "line": lines + lines,
                      "landed_at": [landed] * (2 * len(lines))}, SCHEMA)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    stamp = landed.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def run(q):
    q.awaitTermination()
    assert q.exception() is None


T0 = dt.datetime(2016, 9, 28, 0, 30)
IN = "2016-09-27 13:00:00"


def totals(spark, path):
    return sorted(map(tuple, read_running_totals(spark, path, streams.TOTALS_SCHEMA).collect()))


def test_totals_stream_resumes_without_double_counting(spark, workdir):
    landing, out, top, ck = (os.path.join(workdir, d) for d in ("landing", "totals", "top", "ck"))
    land(landing, "a.csv", [f"k1,u,{IN}", f"k2,u,{IN}", "bad"], T0)
    land_copy(landing, "b.csv", [f"k1,u,{IN}"], T0 + dt.timedelta(minutes=5))
    land(landing, "_a.csv.tmp", [f"k9,u,{IN}"], T0)
    # A third batch, without hits in the range, so that the first run has a version to prune.
    land(landing, "d.csv", ["k1,u,2016-09-20 10:00:00"], T0 + dt.timedelta(minutes=10))
    run(streams.start_ip_totals_stream(spark, landing, out, ck, top_dir=top, max_files_per_trigger=1))
    assert totals(spark, out) == [("k1", 2), ("k2", 1)]
    # A restart with nothing new changes nothing; a new file adds only its hits.
    run(streams.start_ip_totals_stream(spark, landing, out, ck, top_dir=top, max_files_per_trigger=1))
    assert totals(spark, out) == [("k1", 2), ("k2", 1)]
    land(landing, "c.csv", [f"k2,u,{IN}", f"k2,u,{IN}", "k3,u,2016-09-20 10:00:00"], T0 + dt.timedelta(days=2))
    run(streams.start_ip_totals_stream(spark, landing, out, ck, top_dir=top, max_files_per_trigger=1))
    assert totals(spark, out) == [("k1", 2), ("k2", 3)]
    assert sorted(map(tuple, read_latest(spark, top, streams.TOTALS_SCHEMA).collect())) == [("k1", 2), ("k2", 3)]
    # The first run deleted its first segment, which the second one holds too.
    assert 0 not in committed_versions(spark, out)


def test_running_totals_rewrite_little_and_count_replays_once(spark, workdir):
    schema, written, rows = "key string, count bigint", [], 0
    for batch_id in range(9):
        for _ in range(2 if batch_id in (3, 6) else 1):  # a replay publishes the same batch again
            added = spark.createDataFrame([("all", 1), (f"k{batch_id}", 2)], schema)
            add_counts(added, workdir, batch_id, schema)
        written.append(batch_id)
        rows += spark.read.parquet(f"{workdir}/v={batch_id:020d}").count()
        drop_merged(spark, workdir, written, keep=2)
        for last in {max(0, batch_id - 1), batch_id}:
            want = {"all": last + 1} | {f"k{i}": 2 for i in range(last + 1)}
            assert dict(map(tuple, read_running_totals(spark, workdir, schema, last).collect())) == want
    assert committed_versions(spark, workdir) == written == [7, 8]
    assert rows == 9 + (1 + 2 + 1 + 4 + 1 + 2 + 1 + 8 + 1)


def test_totals_stream_keeps_late_files_and_counts_a_replayed_batch_once(spark, workdir):
    landing, out, ck = (os.path.join(workdir, d) for d in ("landing", "totals", "ck"))
    land(landing, "a.csv", [f"k1,u,{IN}"], T0)
    run(streams.start_ip_totals_stream(spark, landing, out, ck))
    # Stamped a month before the file that has been read.
    land(landing, "b.csv", [f"k1,u,{IN}", f"k2,u,{IN}"], T0 - dt.timedelta(days=30))
    run(streams.start_ip_totals_stream(spark, landing, out, ck))
    assert totals(spark, out) == [("k1", 2), ("k2", 1)]
    # Without its commit entry, the last batch has published but not ended, and runs again.
    last = max(int(name) for name in os.listdir(os.path.join(ck, "commits")) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(path := os.path.join(ck, "commits", name)):
            os.remove(path)
    run(streams.start_ip_totals_stream(spark, landing, out, ck))
    assert totals(spark, out) == [("k1", 2), ("k2", 1)]


def test_by_file_stream_and_replay(spark, workdir):
    landing, table, lines, ck = (os.path.join(workdir, d) for d in ("landing", "table", "lines", "ck"))
    land(landing, "a.csv", [f"k1,u,{IN}", f"k1,u,{IN}"], T0)
    land(landing, "a.log", [f"k1,u,{IN}"], T0 + dt.timedelta(minutes=1))
    run(streams.start_ip_counts_by_file_stream(spark, landing, table, lines, ck, max_files_per_trigger=1))
    got = sorted(map(tuple, streams.read_batch_table(spark, table, "file_name string, ip string, count bigint").collect()))
    assert got == [("a.csv", "k1", 2), ("a.log", "k1", 1)]
    text = spark.read.schema("value string, stem string, batch_id bigint").text(lines)
    assert sorted((r.stem, r.value) for r in text.collect()) == [("a", "k1,1"), ("a", "k1,2")]


def test_ingest_writes_hits_and_quarantine(spark, workdir):
    landing, hits, bad, ck = (os.path.join(workdir, d) for d in ("landing", "hits", "bad", "ck"))
    land(landing, "a.csv", [f"k1,u,{IN}", "short", None, "k2,u,junk"], T0)
    land_copy(landing, "b.csv", [f"k3,u,{IN}"], T0 + dt.timedelta(hours=1))
    run(streams.start_hit_ingest(spark, landing, hits, bad, ck, max_files_per_trigger=1))
    run(streams.start_hit_ingest(spark, landing, hits, bad, ck, max_files_per_trigger=1))
    got = streams.read_batch_table(spark, hits, "file_name string, offset bigint, ip string, ts timestamp_ntz, landed_at timestamp_ntz")
    assert sorted((r.file_name, r.ip) for r in got.collect()) == [("a.csv", "k1"), ("b.csv", "k3")]
    reasons = sorted(r.reason for r in spark.read.parquet(bad).collect())
    assert reasons == ["fields", "null", "time"]


def test_word_count_stream(spark, workdir):
    landing, out, ck = (os.path.join(workdir, d) for d in ("landing", "out", "ck"))
    os.makedirs(landing)
    for i, text in enumerate(["a b\n", "b  c\r\n\n"]):
        path = os.path.join(landing, f"f{i}.txt")
        with open(path, "w", newline="") as fh:
            fh.write(text)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    run(start_word_count_stream(spark, landing, out, ck, max_files_per_trigger=1))
    assert sorted(map(tuple, read_running_totals(spark, out, WORD_COUNT_SCHEMA).collect())) == [("a", 1), ("b", 2), ("c", 1)]
