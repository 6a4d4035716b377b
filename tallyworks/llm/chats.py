r"""Training conversations from trees of replies.

A message names the one it replies to, so every message without replies ends a
branch that began at a root. Branches are found by self-joins in doubling
steps: first every message learns who stands 1, 2, 4, ... places above it, as
far as there is anybody; then each branch collects its messages by the same
steps, from the longest to the shortest. A branch of a thousand messages takes
ten steps each way, and short ones drop out early. The branches of a tree are
ranked by the sum of their scores.

Each branch becomes one text. A turn is written as ``<|im_start|>role``, a line
break, its text, ``<|im_end|>`` and a line break. No ``<|`` of a message's own
survives: it gets a backslash in the middle, and one that has backslashes there
gets one more, so every text can be read back. The spans of the turns to learn
from are the loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.handover import Handover

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|im_break|>"
TRAINED_ROLE = "assistant"
SALTS = 64


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_chains(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as messages that each reply to the one before.

    Turns that share a number are ordered by role and text, nulls first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("bigint").alias("node"), "role", "text")
    return numbered.select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def _climb(messages: DataFrame, hand: Handover) -> list[DataFrame]:
    """For 1, 2, 4, ... places: (tree, node, up) for the messages with another that far above them.

    The last table is empty, unless messages reply in a circle: those that lead
    there are still in it after more places than there are messages.
    """
    nodes = messages.select("tree", F.col("node").alias("up"))
    replies = messages.select("tree", "node", F.col("parent").alias("up")).join(nodes, ["tree", "up"], "left_semi")
    steps = [hand.write(replies.select("tree", "node", "up"), "steps-up")]
    size = messages.count()
    while not steps[-1].isEmpty() and 2 ** (len(steps) - 1) <= size:
        below = steps[-1]
        above = below.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
        steps.append(hand.write(below.join(above, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "steps-up"))
    return steps


def _best(found: DataFrame, messages: DataFrame, per_tree: int) -> DataFrame:
    """The branches of each tree with the highest sums, ranked among parts of it first, so that a large tree is no single task."""
    scored = found.join(messages.select("tree", "node", "score"), ["tree", "node"])
    ranked = scored.groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"))
    ranked = ranked.withColumn("salt", F.pmod(F.xxhash64("leaf"), F.lit(SALTS)))
    for keys in (["tree", "salt"], ["tree"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("total"), "leaf"))
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= per_tree)
    return found.join(ranked.select("tree", "leaf"), ["tree", "leaf"], "left_semi")


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """tree, leaf, above and node: the messages of each branch, ``above`` places before its last one.

    ``messages`` has tree, node, parent and score, with different nodes in each
    tree. A message whose parent is null or missing is a root. ``per_tree``
    keeps the branches whose scores add up to most, ties by the smaller leaf;
    by default all stay. Null scores are 0. Messages that reply in a circle have
    no root, and branches that lead there are left out.
    """
    hand = Handover(messages.sparkSession)
    steps = _climb(messages, hand)
    replied = steps[0].select("tree", F.col("up").alias("node")).distinct()
    ends = messages.select("tree", "node").join(replied, ["tree", "node"], "left_anti").join(steps[-1], ["tree", "node"], "left_anti")
    found = hand.write(ends.select("tree", F.col("node").alias("leaf"), F.lit(0).cast("bigint").alias("above"), "node"), "branches")
    for i in range(len(steps) - 2, -1, -1):
        higher = found.join(steps[i], ["tree", "node"]).select("tree", "leaf", (F.col("above") + 2**i).alias("above"), F.col("up").alias("node"))
        after = hand.write(found.union(higher), "branches")
        hand.drop(found)
        found = after
    hand.drop(*steps)
    return found if per_tree is None else _best(found, messages, per_tree)


def format_branches(messages: DataFrame, per_tree: int | None = None, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """tree, leaf, text and loss (spans of text, in characters) for each branch of ``messages``.

    See ``branches`` for their choice; ``messages`` has role and text too. A
    null text or role is empty. Only texts of ``trained_role`` are under the
    loss mask, without the marks around them. Other columns are ignored.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    turns = branches(messages, per_tree).join(messages.select("tree", "node", "role", "text"), ["tree", "node"])
    parts = turns.select(
        "tree", "leaf", "above", F.concat(head, body, F.lit(f"{END}\n")).alias("turn"), F.length(head).alias("head"),
        F.length(body).alias("body"), F.col("role").eqNullSafe(F.lit(trained_role)).alias("trained"),
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    placed = parts.withColumn("start", start).withColumn("end", F.col("start") + F.col("body"))
    inorder = F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "trained", "start", "end")))
    grouped = placed.groupBy("tree", "leaf").agg(inorder.alias("turns"))
    return grouped.select(
        "tree", "leaf", F.array_join("turns.turn", "").alias("text"),
        F.expr("transform(filter(turns, t -> t.trained), t -> struct(t.start, t.end))").alias("loss"),
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def trained_text(text: Column, loss: Column) -> Column:
    """What stands under the loss mask of a formatted text, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")
