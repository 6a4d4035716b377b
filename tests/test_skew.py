"""Hot keys: one client, one file and one cited value each hold a third of all rows."""

from collections import Counter

from pyspark.sql import functions as F

from tallyworks.operators.ranking import top_count_levels_per_group
from tallyworks.plans import access, index
from tallyworks.sources.logs import log_hits
from tallyworks.sources.pairs import parse_pairs

N = 6000
IN = "2016-09-27 13:00:00"


def skewed_log(spark):
    # Made-up hits: a third from one client, a third of all lines in one file.
    rows = []
    for i in range(N):
        ip = "172.16.5.20" if i % 3 == 0 else f"10.0.{i % 50}.{i % 7}"
        f = "hot.csv" if i % 3 == 1 else f"f{i % 40}.csv"
        rows.append((f, i * 40, f"{ip},u,{IN}"))
    rows += rows[:300]  # re-delivered copies
    return spark.createDataFrame(rows, "file_name string, offset bigint, line string").repartition(16), rows[:N]


def test_hot_client_and_file_counts(spark):
    df, rows = skewed_log(spark)
    hits = log_hits(df)
    want_total = Counter(line.split(",")[0] for _, _, line in rows)
    assert {r.ip: r["count"] for r in access.ip_counts_total(hits).collect()} == want_total
    want_file = Counter((f, line.split(",")[0]) for f, _, line in rows)
    got_file = {(r.file_name, r.ip): r["count"] for r in access.ip_counts_by_file(hits).collect()}
    assert got_file == want_file
    top = {r.ip: r["count"] for r in access.top_ips(hits, 1).collect()}
    assert top == {"172.16.5.20": N // 3}
    per_file = top_count_levels_per_group(access.ip_counts_by_file(hits), ["file_name"], "count", 1)
    hot = {r.ip for r in per_file.where(F.col("file_name") == "hot.csv").collect()}
    best = max(c for (f, _), c in want_file.items() if f == "hot.csv")
    assert hot == {ip for (f, ip), c in want_file.items() if f == "hot.csv" and c == best}


def test_hot_cited_value(spark):
    lines = [("p", i, f"{1000 + i % 997},{'1000042' if i % 3 == 0 else str(2000 + i % 101)}") for i in range(N)]
    pairs = parse_pairs(spark.createDataFrame(lines, "file_name string, offset bigint, line string").repartition(16))
    got = {r.value: r["keys"] for r in index.posting_list_index(pairs).collect()}
    want = {}
    for _, _, line in lines:
        k, v = line.split(",", 1)
        want.setdefault(v, []).append(k)
    assert got == {v: sorted(ks) for v, ks in want.items()}
    cites = {r.value: r["count"] for r in index.citation_counts(pairs).collect()}
    assert cites["1000042"] == N // 3
