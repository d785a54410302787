"""A Merkle manifest of a table, with a proof for every row.

The rows of each group are the leaves of a binary tree, and the roots of these
trees are the leaves of one more. Every node is labelled with the interval of leaf
ranks that it covers. A node lies above a leaf if its interval holds the leaf's
rank, and what a parent's interval has beyond the node's own is the sibling.

The lowest levels are built in blocks of 1,024 leaves, one block in a task at a
time. The few nodes above are joined to whole blocks, by level and by where the
parent's interval starts; so no shuffle carries a leaf once for every level.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.storage import stored

#: Levels of a tree that one task builds from a block of nodes.
STEP = 10
NODE = "tree string, size long, level int, low long, high long, digest string"
PROOF = "array<struct<before string, after string>>"


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row's values, in lower-case hex.

    Each value is hashed as its length in bytes, a colon and its text; null is a dash.
    """
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))
    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    none = F.lit("")
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(
        F.concat(F.coalesce(step.before, none), digest, F.coalesce(step.after, none)), 256))


def proof_text(proof: Column | str) -> Column:
    """All siblings of a proof from the leaf upwards, joined."""
    return F.array_join(F.flatten(F.transform(proof, lambda step: F.array(step.before, step.after))), "")


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in the given order, as ``low``, and add their count as ``size``.

    Rows are dealt by ranges, so a large tree is spread over many tasks.
    """
    order = ["tree", *order]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    placed = stored(placed, "ranked-rows")
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", F.sum("rows").over(whole).alias("size"),
                         (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("shift"))
    return placed.join(parts, ["tree", "part"]).withColumn("low", F.col("place") - F.col("shift")).drop("part", "place", "shift")


def _levels(digests: list[str], level: int, size: int, step: int) -> list[list[str]]:
    """Digests of a block's nodes of one level and of those above, up to ``step`` levels or the root."""
    levels = [digests]
    while len(levels) <= step and 1 << level + len(levels) - 1 < size:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _grown(nodes: DataFrame, level: int) -> DataFrame:
    """All nodes of the next ``STEP`` levels; above leaves only the highest, or a root."""
    step = STEP

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("low")
        tree, size, first = (table[name][0].as_py() for name in ("tree", "size", "low"))
        levels = _levels(table["digest"].to_pylist(), level, size, step)
        rows = []
        for up in range(1, len(levels)) if level else [len(levels) - 1]:
            width = 1 << level + up
            lows = range(first, first + width * len(levels[up]), width)
            rows += [(tree, size, level + up, low, min(low + width, size), digest) for low, digest in zip(lows, levels[up])]
        columns = zip(*rows)
        types = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                    ["tree", "size", "level", "low", "high", "digest"])

    block = F.shiftright("low", level + STEP).alias("block")
    return nodes.select("tree", "size", "low", "digest", block).groupBy("tree", "block").applyInArrow(run, NODE)


def _proven(leaves: pa.Table, block: pa.Table, step: int) -> pa.Table:
    """Give the leaves of one block their proofs: siblings within it, then those that ``block`` has from above."""
    leaves = leaves.sort_by("low")
    rank, size = leaves["low"].to_numpy(), leaves["size"][0].as_py()
    levels = _levels(leaves["digest"].to_pylist(), 0, size, step)
    above = block["above"][0].as_py() or []
    names, before, after = [], [], []
    for level, digests in enumerate(levels[:-1]):
        width, offset = 1 << level, len(names) - (rank[0] >> level)
        low = rank // width * width
        high = np.minimum(low + width, size)
        parent_low = rank // (2 * width) * (2 * width)
        parent_high = np.minimum(parent_low + 2 * width, size)
        before.append(np.where(parent_low < low, offset + (parent_low >> level), -1))
        after.append(np.where(high < parent_high, offset + (high >> level), -1))
        names += digests
    for siblings in above:
        for side, places in (("before", before), ("after", after)):
            places.append(np.full(len(rank), len(names) if siblings[side] else -1))
            names += [siblings[side]] * bool(siblings[side])
    steps = len(before)
    nodes = pa.array(names, pa.string())

    def chosen(places: list[np.ndarray]) -> pa.Array:
        at = np.stack(places, axis=1).ravel() if places else np.zeros(0, np.int64)
        return nodes.take(pa.array(at, mask=at < 0))

    proofs = pa.ListArray.from_arrays(pa.array(np.arange(len(rank) + 1, dtype=np.int32) * steps),
                                      pa.StructArray.from_arrays([chosen(before), chosen(after)], ["before", "after"]))
    root = pa.array([block["root"][0].as_py()] * len(rank), pa.string())
    return leaves.select(["tree", "row", "digest"]).append_column("root", root).append_column("proof", proofs)


def prove(leaves: DataFrame) -> DataFrame:
    """``tree, row, digest, root, proof`` for leaves ``(tree, row, digest, low, size)``; see ``ranked``."""
    tops = stored(_grown(leaves, 0), "tree-nodes")
    height = int(leaves.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0] - 1).bit_length()
    nodes, highest = tops, tops
    for level in range(STEP, height, STEP):
        highest = stored(_grown(highest.where((F.col("level") == level) & (F.col("size") > 1 << level)), level), "tree-nodes")
        nodes = nodes.union(highest)
    roots = nodes.where("low = 0 and high = size").select("tree", F.col("digest").alias("root"))

    levels = F.expr(f"filter(sequence({STEP}, {max(height - 1, STEP)}), level -> size > shiftleft(1L, level))")
    ways = tops.select("tree", "size", F.col("low").alias("first")).withColumn("level", F.explode(levels)).drop("size")
    ways = ways.withColumn("parent", F.expr("shiftright(first, level + 1)"))
    held = nodes.select("tree", "level", "low", "high", "digest", F.expr("shiftright(low, level + 1)").alias("parent"))
    siblings = ways.join(held, ["tree", "level", "parent"]).groupBy("tree", "first", "level").agg(
        F.max(F.when(F.col("high") <= F.col("first"), F.col("digest"))).alias("before"),
        F.max(F.when(F.col("low") > F.col("first"), F.col("digest"))).alias("after"))
    above = siblings.groupBy("tree", "first").agg(
        F.sort_array(F.collect_list(F.struct("level", "before", "after"))).alias("above"))
    blocks = (tops.select("tree", F.col("low").alias("first")).join(above, ["tree", "first"], "left").join(roots, "tree")
              .select("tree", F.shiftright("first", STEP).alias("block"), "above", "root"))

    row = leaves.schema["row"].dataType.simpleString()
    placed = leaves.select("tree", "row", "digest", "low", "size", F.shiftright("low", STEP).alias("block"))
    step = STEP
    return placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        lambda leaves, block: _proven(leaves, block, step), f"tree string, row {row}, digest string, root string, proof {PROOF}")


def table_manifest(rows: DataFrame, digest_col: str, group_col: str, order_col: str) -> DataFrame:
    """``row, subroot, root, proof`` for every row.

    ``row`` holds the row as it was, ``subroot`` is the root of its group's tree and
    ``root`` that of the whole table. ``proof`` has a step for each level from the
    row up, with the digest ``before`` or ``after``, or neither where a node stands
    alone and is hashed by itself. ``folded`` makes the root from these.

    Leaves follow ``order_col``, ties their digests; groups follow their name in
    binary order, and rows without a group are one group before all others. A group
    of one row has that row's digest as its subroot. An empty table gives no rows.
    Carry few columns: rows are shuffled, and those with the same digest may trade places.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("tree"), F.struct(*rows.columns).alias("row"), F.col(digest_col).alias("digest"),
                         F.col(order_col).alias("order"))
    # Sorting by ranges reads its input twice, and digests may be costly.
    proven = stored(prove(ranked(stored(leaves, "leaves"), ["order", "digest"])), "proofs")
    trees = proven.groupBy("tree").agg(F.first("root").alias("digest"))
    trees = trees.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest")
    above = prove(ranked(trees, ["row"])).select(F.col("row").alias("tree"), F.col("root").alias("whole"), F.col("proof").alias("more"))
    return proven.join(above, "tree").select("row", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                                             F.concat("proof", "more").alias("proof"))
