"""Connected components of a large graph, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of the edges ``(a, b)``.

    ``component`` is the smallest node reachable. Edges may repeat, have either
    direction or join a node to itself; edges with a null end are ignored. No
    edges give no rows.

    In each round every node points to the first of itself and its neighbours in a
    random order, and then to where that one points. Edges are redrawn between the
    nodes pointed to, so those inside a component vanish and long chains shrink as
    fast as dense groups. Each round is written to the shared folder; nothing but
    whether edges are left leaves the executors.
    """
    left = stored(edges.where("a is not null and b is not null").select("a", "b").distinct(), "edges")
    rounds = []
    while not rounds or not left.isEmpty():
        place = F.struct(F.xxhash64("b", F.lit(len(rounds))), "b")
        both = left.union(left.select("b", "a")).union(left.select("a", "a")).union(left.select("b", "b"))
        first = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(place).alias("up")).select("node", "up.b"), "neighbours")
        ahead = first.select(F.col("node").alias("b"), F.col("b").alias("up"))
        rounds.append(stored(first.join(ahead, "b").select("node", "up"), "pointers"))
        redrawn = (left.join(rounds[-1].select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
                   .join(rounds[-1].select(F.col("node").alias("b"), F.col("up").alias("y")), "b"))
        left = stored(redrawn.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .distinct(), "edges")
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("up"), F.col("up").alias("last"))
        found = rounds.pop().join(later, "up", "left").select("node", F.coalesce("last", "up").alias("up"))
    found = stored(found, "last-pointers")
    smallest = found.groupBy("up").agg(F.min("node").alias("component"))
    return found.join(smallest, "up").select("node", "component")
