"""Top count levels, orderings and the inverted index."""

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.ranking import dense_rank_top, sort_by_count, sort_by_key, top_count_levels
from tallyworks.plans import index
from tallyworks.sources.pairs import parse_pairs, swap_pairs


@pytest.fixture
def counted(spark):
    data = [(f"k{n}", n) for n in range(1, 14)] + [("tie13", 13), ("tie3", 3)]
    return spark.createDataFrame(data, "key string, count bigint")


@pytest.mark.parametrize("levels,low,n_rows", [(11, 3, 13), (10, 4, 11), (1, 13, 2)])
def test_top_levels(counted, levels, low, n_rows):
    got = top_count_levels(counted, "count", levels).collect()
    assert len(got) == n_rows
    assert min(r["count"] for r in got) == low
    assert sorted(map(tuple, got)) == sorted(map(tuple, dense_rank_top(counted, "count", levels).collect()))


def test_top_levels_keep_all_ties(spark):
    df = spark.createDataFrame([(f"k{i}", 1) for i in range(50)], "key string, count bigint")
    assert top_count_levels(df).count() == 50


def test_top_levels_plan_is_broadcast_semi_join(counted):
    plan = top_count_levels(counted)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Broadcast" in plan
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_orders(spark):
    df = spark.createDataFrame([("b", 1), ("a", 3), ("B", 3), ("é", 2), ("", 2)], "key string, count bigint")
    assert [r.key for r in sort_by_key(df).collect()] == ["", "B", "a", "b", "é"]
    assert [r["count"] for r in sort_by_count(df, "count", "key").collect()] == [3, 3, 2, 2, 1]


# Made-up key,value lines, with a line lacking a separator and empty keys.
LINES = ["a,x", "b,x", "a,x", "c,y,z", "solo", ",x", ",w"]


@pytest.fixture
def pairs(spark):
    df = spark.createDataFrame([("p", i, l) for i, l in enumerate(LINES)] + [("p", 99, None)],
                               "file_name string, offset bigint, line string")
    return parse_pairs(df)


def test_inverted_index(pairs):
    got = {r.value: r["keys"] for r in index.inverted_index(pairs).collect()}
    assert got == {"": "solo", "w": "", "x": "a,a,b", "y,z": "c"}


def test_posting_lists_and_citations(pairs):
    lists = {r.value: r["keys"] for r in index.posting_list_index(pairs).collect()}
    assert lists == {"": ["solo"], "w": [], "x": ["a", "a", "b"], "y,z": ["c"]}
    cites = {r.value: r["count"] for r in index.citation_counts(pairs).collect()}
    assert cites == {"": 1, "w": 0, "x": 3, "y,z": 1}
    assert {r.value for r in index.top_cited(pairs, 1).collect()} == {"x"}


def test_swap_twice_is_identity(pairs):
    again = swap_pairs(swap_pairs(pairs))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pairs.collect()))


def test_hot_value_list_is_complete(spark):
    df = spark.createDataFrame([("p", i, f"{i % 7},hot") for i in range(3000)],
                               "file_name string, offset bigint, line string").repartition(8)
    row = index.posting_list_index(parse_pairs(df)).where(F.col("value") == "hot").first()
    assert len(row["keys"]) == 3000 and row["keys"] == sorted(row["keys"])
