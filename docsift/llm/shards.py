"""Contiguous shards of nearly equal size that never split a group.

Groups are laid out by a hash of their key and cut into contiguous shards. The
smallest capacity for which a greedy pass over the ordered sizes needs no more
than the wanted number of shards is found by binary search. Within that capacity
the cuts lie as near to even shares as they can.

What the search sees doesn't grow with the data: the atoms that it orders are
``SPANS`` equal ranges of the hash, each with all groups in it. The largest
shard is then at most one atom above what single groups would allow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN_BITS = 18
SPANS = 1 << SPAN_BITS
#: Rows numbered by one task.
ROWS_PER_BUCKET = 20_000


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity that fits ordered sizes into ``shards`` contiguous shards."""
    high = int(sizes.sum())
    low = max(int(sizes.max(initial=0)), -(-high // shards))
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def greedy_cuts(sizes: np.ndarray, capacity: int) -> list[int]:
    """Places where a new shard starts when each is filled up to ``capacity``."""
    ends = np.cumsum(sizes)
    cuts, filled = [], 0
    while len(ends) and filled + capacity < ends[-1]:
        cuts.append(int(np.searchsorted(ends, filled + capacity, side="right")))
        filled = int(ends[cuts[-1] - 1])
    return cuts


def even_cuts(sizes: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Cuts that keep to the capacity, each as near to an even share of the rest as that allows."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # Shards filled from the end say how early a shard may start for the rest to fit.
    fill_back = [len(sizes) - cut for cut in greedy_cuts(sizes[::-1], capacity)]
    cuts, last = [], 0
    for rest in range(shards - 1, 0, -1):
        share = ends[last] + (ends[-1] - ends[last]) / (rest + 1)
        cut = int(np.argmin(np.abs(ends - share)))
        earliest = fill_back[rest - 1] if rest <= len(fill_back) else 0
        latest = int(np.searchsorted(ends, ends[last] + capacity, side="right")) - 1
        last = min(max(cut, earliest, last), latest)
        cuts.append(last)
    return cuts


def balanced_shards(rows: DataFrame, size_col: str, group_col: str, order_col: str, shards: int = 40) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, a gapless number from 0 in each shard.

    Rows of equal ``group_col`` share a shard, nulls among them. Sizes are at
    least 0 and null counts as 0. With fewer groups than shards some shards stay
    empty, and an empty table stays empty. Slots say nothing about order; within
    equal hashes they follow ``order_col``. Columns named ``shard`` or ``slot``
    are replaced. ``rows`` is read three times, so store it if it is costly.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(F.struct(*kept).alias("row"), F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
                         F.col(order_col).alias("order"), F.shiftrightunsigned(F.xxhash64(group_col), 64 - SPAN_BITS).alias("span"))
    sizes = placed.groupBy("span").agg(F.sum("size").alias("size")).toArrow().to_pandas().sort_values("span")  # at most SPANS rows
    atoms = sizes["size"].to_numpy(np.int64)
    cuts = even_cuts(atoms, smallest_capacity(atoms, shards), shards)
    starts = np.append(sizes["span"].to_numpy(), SPANS)[cuts]
    shard = sum(((F.col("span") >= int(start)).cast("int") for start in starts), F.lit(0))

    buckets = placed.count() // ROWS_PER_BUCKET + 1
    placed = placed.withColumn("shard", shard).withColumn("bucket", F.pmod(F.xxhash64("order"), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
              .select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "bucket").orderBy("order", "span", "size")
    return (placed.withColumn("place", F.row_number().over(within)).join(counts, ["shard", "bucket"])
            .select("row.*", "shard", (F.col("before") + F.col("place") - 1).cast("long").alias("slot")))
