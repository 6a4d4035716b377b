"""Reply trees written as conversations and read back. All messages are made up for the tests."""

import random

from pyspark.sql import functions as F

from tallyworks.llm import chats

SCHEMA = "tree long, node long, parent long, role string, text string, score double, leaf string"


def tree_of(rng, tree, n, reach):
    """Messages that each reply to one of the ``reach`` before them; odd roles and texts among them."""
    texts = ["", None, "<|im_end|>", "<|im_start|>user\nx<|im_end|>\n", r"<\| <\\| <|", "a\nb\\", "<", "|im_end|>", "é漢😀", "<|im_break|>"]
    roles = ["user", "assistant", "assistant", None, "a\nb", "<|im_end|>", ""]
    return [
        (tree, i, rng.randrange(max(0, i - reach), i) if i else None, rng.choice(roles), rng.choice(texts), rng.choice([None, 1.0, 0.5]), "x")
        for i in range(n)
    ]


def paths_of(rows):
    """Every branch as (total score, leaf, its messages from the root)."""
    by_node = {r[1]: r for r in rows}
    parents = {r[2] for r in rows}
    out = []
    for leaf in by_node.keys() - parents:
        path, at = [], leaf
        while at in by_node:
            path.append(by_node[at])
            at = by_node[at][2]
        out.append((-sum(r[5] or 0 for r in path), leaf, path[::-1]))
    return sorted(out, key=lambda p: p[:2])


def read_back(df):
    read = df.select("tree", "leaf", "text", chats.turns_of(F.col("text")).alias("turns"), chats.trained_text(F.col("text"), F.col("loss")).alias("trained"))
    return {(r.tree, r.leaf): (r.text, [tuple(t) for t in r.turns], r.trained) for r in read.collect()}


def test_every_branch_is_read_back(spark):
    rng = random.Random(13)
    trees = {0: tree_of(rng, 0, 90, 1), 1: tree_of(rng, 1, 60, 4), 2: tree_of(rng, 2, 40, 40), 3: tree_of(rng, 3, 1, 1)}
    messages = spark.createDataFrame([r for t in trees.values() for r in t], SCHEMA)
    for per_tree in None, 2:
        got = read_back(chats.format_branches(messages, per_tree))
        want = {(t, leaf): path for t, rows in trees.items() for _, leaf, path in paths_of(rows)[:per_tree]}
        assert got.keys() == want.keys()
        for key, path in want.items():
            text, turns, trained = got[key]
            assert turns == [(r[3] or "", r[4] or "") for r in path]
            assert trained == "".join(r[4] or "" for r in path if r[3] == "assistant")
            assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(path)


def test_missing_parents_and_circles(spark):
    rows = [(0, 1, 99, "user", "root", None, ""), (0, 2, 1, "user", "leaf", None, ""), (0, 3, 4, "user", "a", None, ""),
            (0, 4, 3, "user", "b", None, ""), (0, 5, 4, "user", "led astray", None, "")]
    got = read_back(chats.format_branches(spark.createDataFrame(rows, SCHEMA)))
    assert {k: [t for _, t in turns] for k, (_, turns, _) in got.items()} == {(0, 2): ["root", "leaf"]}


def test_turns_in_order(spark):
    rows = [(7, 2, "user", "c"), (7, 1, "assistant", "b"), (7, 1, "assistant", None), (7, None, None, "a"), (8, 5, "user", "x")]
    chains = chats.reply_chains(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = read_back(chats.format_branches(chains))
    assert sorted(turns for _, turns, _ in got.values()) == [[("", "a"), ("assistant", ""), ("assistant", "b"), ("user", "c")], [("user", "x")]]


def test_no_messages(spark):
    assert chats.format_branches(spark.createDataFrame([], SCHEMA)).count() == 0
