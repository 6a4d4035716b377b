"""Visits, audiences, page steps and citation ranks on small made-up cases."""

import datetime as dt
import random
import re

import numpy as np
import pytest

from tallyworks.__main__ import main
from tallyworks.plans import citations, visits
from tallyworks.plans.words import word_neighbours, word_relevance_by_file

HITS = "file_name string, offset long, ip string, ts timestamp_ntz, page string"
START = dt.datetime(2016, 9, 27, 23, 50)


def hits_at(spark, seconds_by_ip):
    rows = [("f", i, ip, START + dt.timedelta(seconds=s), f"/{s % 3}") for ip, at in seconds_by_ip.items() for i, s in enumerate(at)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, HITS)


def test_visits_end_after_the_gap(spark):
    """Exactly 30 minutes is one visit, a second more is two; midnight doesn't matter."""
    hits = hits_at(spark, {"a": [0, 1800, 3600], "b": [0, 1801], "": [0, 0, 0]})
    got = sorted((r.ip, (r.ended_at - r.started_at).seconds, r.hits) for r in visits.visits(hits).collect())
    assert got == [("", 0, 3), ("a", 3600, 3), ("b", 0, 1), ("b", 0, 1)]


@pytest.fixture(scope="module")
def busy():
    """One address with most hits over several days, and quiet ones."""
    rng = random.Random(2)
    return {"busy": sorted(rng.randrange(400_000) for _ in range(4000)), **{f"q{i}": [rng.randrange(400_000) for _ in range(5)] for i in range(40)}}


def test_busy_address_matches_plain_search(spark, busy):
    hits = hits_at(spark, busy)
    want_visits, want_steps, want_peaks = [], {}, {}
    for ip, seconds in busy.items():
        seconds = sorted(seconds)
        visit = [seconds[0]]
        for before, s in zip(seconds, seconds[1:]):
            if s - before > 1800:
                want_visits.append((ip, len(visit)))
                visit = []
            else:
                step = f"/{before % 3}", f"/{s % 3}"
                want_steps[step] = want_steps.get(step, 0) + 1
            visit.append(s)
        want_visits.append((ip, len(visit)))
        counts = {s: sum(s <= x < s + 60 for x in seconds) for s in seconds}
        best = max(counts.values())
        want_peaks[ip] = best, START + dt.timedelta(seconds=min(s for s, n in counts.items() if n == best))
    assert sorted((r.ip, r.hits) for r in visits.visits(hits).collect()) == sorted(want_visits)
    assert {(r.from_page, r.to_page): r.steps for r in visits.page_steps(hits).collect()} == want_steps
    assert {r.ip: (r.peak_hits, r.peak_at) for r in visits.peak_rates(hits).collect()} == want_peaks


def test_new_visitors_add_up(spark, busy):
    days = visits.visitors_by_day(hits_at(spark, busy)).orderBy("day").collect()
    assert sum(d.new_ips for d in days) == len(busy) and days[0].new_ips == days[0].ips
    assert sum(d.hits for d in days) == sum(map(len, busy.values()))


def test_citation_ranks_solve_the_equations(spark):
    """A graph with a circle, a link to itself, repeated links, dead ends and a much-cited document."""
    rng = random.Random(3)
    pairs = [(str(rng.randrange(60)), str(rng.choice([7, rng.randrange(90)]))) for _ in range(250)]
    pairs += [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a"), ("a", "b"), ("", "x"), ("x", ""), ("lone", "end")]
    links = {(k, v) for k, v in pairs if k and v}
    docs = sorted({d for link in links for d in link})
    flow = np.zeros((len(docs), len(docs)))
    for k, v in links:
        flow[docs.index(v), docs.index(k)] = 1 / sum(a == k for a, _ in links)
    flow[:, flow.sum(axis=0) == 0] = 1 / len(docs)
    exact = np.linalg.solve(np.eye(len(docs)) - 0.85 * flow, np.full(len(docs), 0.15 / len(docs)))
    got = {r.doc: r.rank for r in citations.citation_rank(spark.createDataFrame(pairs, "key string, value string")).collect()}
    assert list(map(got.get, docs)) == pytest.approx(exact, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_rounds_of_citation_ranks_move_no_links(spark, monkeypatch):
    """The links are dealt out by key once, not again in each round."""
    plans, keep = [], citations.checkpoint

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(citations, "checkpoint", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        citations.citation_rank(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "key string, value string"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rounds = [plan for plan in plans[2:] if "Join" in plan]
    assert len(rounds) == 4
    assert not [plan for plan in rounds if re.search(r"hashpartitioning\(key#\d+, \d+\), ENSURE_REQUIREMENTS", plan)]


def test_values_cited_by_equal_sets(spark):
    pairs = [("k", "x"), ("k", "y"), ("k", "y"), ("m", "y"), ("m", "x"), ("n", "x"), ("n", "y"), ("n", "z"), ("o", "x"), ("", "z")]
    got = citations.co_cited_values(spark.createDataFrame(pairs, "key string, value string")).collect()
    assert sorted(map(tuple, got)) == [("x", "y", 3), ("x", "z", 1), ("y", "z", 1)]


def test_no_rows(spark):
    pairs = spark.createDataFrame([], "key string, value string")
    lines = spark.createDataFrame([], "file_name string, line string")
    hits = hits_at(spark, {})
    results = [citations.citation_rank(pairs), citations.co_cited_values(pairs), visits.visits(hits), visits.visitors_by_day(hits),
               visits.page_steps(hits), visits.peak_rates(hits), word_neighbours(lines), word_relevance_by_file(lines)]
    assert [r.count() for r in results] == [0] * len(results)


def test_generate_log_command(spark, workdir):
    assert main(["generate-log", f"{workdir}/log", "300", "--time", "2016-09-27 16:10:27", "--files", "3"]) == 0
    lines = {r.value for r in spark.read.text(f"{workdir}/log").collect()}
    assert lines == {f"192.168.0.{i} 20160927041027" for i in range(1, 301)}
