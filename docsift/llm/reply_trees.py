"""Conversations for chat training, taken from trees of replies.

A tree has many paths from its first message to a last reply. Self-joins that
double the distance each time give every message its depth and the summed score
of the path to it. The best last replies are chosen, and the same joins, used in
falling order of distance, list the messages above each. Everything is DataFrame
operations, and only keys take part in the joins; texts are added at the end.

The template marks a turn as ``<|role|>text<|end|>`` and a line break. Control
strings inside a text get a backslash after their first character, and one more
if they have some already, so they can be told from marks and restored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.storage import stored

KEY = ["tree", "node"]
#: What follows the first character of ``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>`` and ``<</SYS>>``.
CONTROL_REST = r"(\||/?s>|/?INST\]|</?SYS>)"
END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Restore what ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_REST, r"$1$2$3")


def turns_as_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations ``(conv_id, turn, role, text)`` as trees in which each turn answers the one before.

    Turns without a number come first; equal numbers are ordered by role and text.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.where("conv_id is not null").select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return rows.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))


def best_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, branch, node, depth)``: the messages on the best ``branches`` paths of each tree.

    A path's score is the mean score of its messages; ties go to the longer path,
    then to the smaller leaf. A message whose parent is missing starts a tree of
    its own branch. Messages in a circle of parents have no first message and are
    on no path.
    """
    keys = nodes.select(*KEY, "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = keys.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = keys.join(known, ["tree", "parent"], "left").select(
        *KEY, F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).alias("steps"), "score")
    links = stored(links, "reply-links")
    inner = links.select("tree", F.col("up").alias("node")).where("node is not null").distinct()
    # Messages that have reached the first of their tree are done and take no part in later rounds.
    done, waiting = [links.where("up is null")], links.where("up is not null")
    jumps, left_before = [], None
    while (left := waiting.count()) and left != left_before:
        jumps.append(waiting.select(*KEY, "up", "steps"))
        above = reduce(DataFrame.union, done, waiting).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("score").alias("gain"))
        moved = stored(waiting.join(above, ["tree", "up"]).select(
            *KEY, F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("score") + F.col("gain")).alias("score")), "reply-links")
        done.append(moved.where("up is null"))
        waiting, left_before = moved.where("up is not null"), left

    rank = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("steps")), F.desc("steps"), "node")
    leaves = reduce(DataFrame.union, done).join(inner, KEY, "left_anti").withColumn("branch", F.row_number().over(rank))
    path = stored(leaves.where(F.col("branch") <= branches).select(
        "tree", F.col("node").alias("leaf"), "branch", "node", F.col("steps").alias("depth")), "reply-paths")
    for i in reversed(range(len(jumps))):
        # Every distance is one sum of falling powers of two, so each message is listed once.
        higher = path.join(jumps[i], KEY).select("tree", "leaf", "branch", F.col("up").alias("node"),
                                                 (F.col("depth") - (1 << i)).alias("depth"))
        path = path.union(stored(higher, "reply-paths"))  # stored, or the plan would double each time
    return path


def format_reply_trees(nodes: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen path of the trees ``(tree, node, parent, role, text, score)``.

    Returns ``tree, branch, formatted`` and ``loss_mask``, the spans (start from 0,
    length, in characters) of the texts whose role is ``learn_from``. Null texts
    and roles count as empty. ``node`` must be unique within a tree; other columns
    are not read.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    turns = best_paths(nodes, branches).join(nodes.select(*KEY, "role", "text"), KEY).select(
        "tree", "leaf", "branch", "depth", F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>")).alias("mark"),
        text.alias("text"), (role == learn_from).alias("learn"))
    size = F.char_length("mark") + F.char_length("text") + len(END)
    before = Window.partitionBy("tree", "leaf", "branch").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("mark"))
    gathered = turns.groupBy("tree", "leaf", "branch").agg(F.sort_array(F.collect_list(F.struct(
        "depth", "start", F.char_length("text").alias("length"), "learn", "mark", "text"))).alias("turns"))
    return gathered.select(
        "tree", "branch",
        F.array_join(F.transform("turns", lambda t: F.concat(t.mark, t.text, F.lit(END))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learn),
                    lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.regexp_extract(part, r"^<\|([^|]*)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(part, r"^<\|[^|]*\|>", "")).alias("text")))


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, restored and joined."""
    return F.array_join(F.transform(loss_mask, lambda span: unescape(
        F.substring(formatted, span.start.cast("int") + 1, span.length))), "")
