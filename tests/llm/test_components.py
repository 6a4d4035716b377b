"""Connected components against a plain search."""

import random

from tallyworks.llm.components import connected_components


def brute_components(links):
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    return sorted((n, c) for n, c in least.items() if n in linked)


def test_chains_rings_stars_and_repeated_links(spark):
    rng = random.Random(4)
    chain = list(range(0, 40))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(100, 101), (101, 102), (102, 100), (100, 100), (101, 100), (200, 200)]
    links += [(-5, 300 + i) for i in range(20)] + [(340, 300 + i) for i in range(15, 25)]
    links += [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(35)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == brute_components(links)


def test_links_that_are_stars_already(spark):
    links = [(1, 2), (1, 3), (4, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]


def test_few_links_are_written_by_few_tasks(spark):
    """Not as one file for each shuffle partition, which takes far longer than the rows."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = connected_components(spark.range(400).selectExpr("id div 4 * 4 as a", "id as b"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got.count() == 400
    assert len(got.inputFiles()) <= spark.sparkContext.defaultParallelism
