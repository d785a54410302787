"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits. Each says whether that bit is set in more than half of
the hashes of a text's word shingles. Texts are linked if their fingerprints differ
in at most ``DISTANCE`` bits.

1. Equal fingerprints are one class; only classes are compared.
2. The bits are cut into bands, two more than may differ. Two near fingerprints
   agree in two whole bands at least, so classes meet under a key for each two
   bands. A key that many classes share is cut again by the bits that it leaves
   free, until so few are free that a key can't hold many.
3. Classes under one key are compared by pivots. A table has their distances to
   reference fingerprints. Distances of a near pair to any reference differ by no
   more than the pair's own, so most pairs are discarded by their largest
   difference. What is left is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.components import connected_components
from docsift.llm.storage import stored

BITS = 64
ALL_BITS = (1 << BITS) - 1
DISTANCE = 2
HASH_SEED = 42
#: Classes under one key that are compared without cutting the key again, and the bands that it is cut into.
SMALL_KEY = 1000
FINE_BANDS = 8
#: Rows that one task compares at a time, with whole keys in it.
ROWS_PER_BUCKET = 50_000
REFERENCES = np.random.default_rng(31).integers(0, 1 << 64, 24, dtype=np.uint64)

#: Row ``b``: the bits of byte ``b``, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
LANES = np.arange(8) * 256


def simhash(text: str | None, words: int = 3) -> int:
    """The fingerprint of one text, as a signed 64-bit number.

    Letters A to Z count as a to z, and words are separated by ASCII white space.
    Repeated shingles count each time. A text with fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + LANES
    counts = (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id, fingerprint`` of each whole text; other columns are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def band_masks(free: int, bands: int, equal: int) -> list[int]:
    """Masks of ``equal`` out of ``bands`` bands of the bits in ``free``, each with all bits outside ``free``."""
    places = [i for i in range(BITS) if free >> i & 1]
    cut = [sum(1 << i for i in part.tolist()) for part in np.array_split(places, bands)]
    return [_signed(~free & ALL_BITS | sum(chosen)) for chosen in combinations(cut, equal)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def near_links(nodes: np.ndarray, groups: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within equal ``groups``, as few as keep all near fingerprints together."""
    table = np.bitwise_count(nodes[:, None] ^ REFERENCES).astype(np.int16)
    order = np.lexsort((table[:, 0], groups))
    nodes, groups, table = nodes[order], groups[order], table[order]
    root = list(range(len(nodes)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    left, ahead = np.arange(len(nodes)), 0
    while len(left):
        ahead += 1
        left = left[left + ahead < len(nodes)]
        # In order of the first pivot, what is too far off now stays so for all that follow.
        left = left[(groups[left] == groups[left + ahead]) & (table[left + ahead, 0] - table[left, 0] <= distance)]
        one = left
        for pivot in range(1, len(REFERENCES)):
            one = one[np.abs(table[one, pivot] - table[one + ahead, pivot]) <= distance]
        one = one[np.bitwise_count(nodes[one] ^ nodes[one + ahead]) <= distance]
        for i in one.tolist():
            root[find(i + ahead)] = find(i)
    found = np.array([find(i) for i in range(len(nodes))], dtype=np.int64)
    linked = found != np.arange(len(nodes))
    return nodes[linked], nodes[found[linked]]


def _links(keyed: DataFrame, distance: int) -> DataFrame:
    """``(a, b)`` for the near classes under each key ``(mask, key)``, with many keys in a task."""
    def run(table: pa.Table) -> pa.Table:
        keys = np.stack([table["mask"].to_numpy(), table["key"].to_numpy()])
        groups = np.unique(keys, axis=1, return_inverse=True)[1].ravel()
        a, b = near_links(table["node"].to_numpy().view(np.uint64), groups, distance)
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    bucket = F.pmod(F.xxhash64("mask", "key"), F.lit(keyed.count() // ROWS_PER_BUCKET + 1)).alias("bucket")
    return keyed.select("node", "mask", "key", bucket).groupBy("bucket").applyInArrow(run, "a long, b long")


def fingerprint_links(classes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``node`` that keep all near ones together."""
    def longs(masks: list[int]) -> Column:
        return F.array(*(F.lit(mask).cast("long") for mask in masks))

    masks = band_masks(ALL_BITS, distance + 2, 2)
    under = F.col("node").bitwiseAND(F.col("mask")).alias("key")
    keyed = classes.select("node", F.explode(longs(masks)).alias("mask")).select("node", "mask", under)
    sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(keyed.join(sizes, ["mask", "key"]), "shared-bands")

    finer = F.coalesce(*(F.when(F.col("mask") == mask, longs(band_masks(~mask & ALL_BITS, FINE_BANDS, FINE_BANDS - distance)))
                         for mask in masks))
    large = shared.where(F.col("size") > SMALL_KEY).select("node", F.explode(finer).alias("mask")).select("node", "mask", under)
    return _links(shared.where(F.col("size") <= SMALL_KEY), distance).union(_links(stored(large, "finer-bands"), distance))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                   distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints differ in ``distance`` bits or fewer, directly or in steps.

    Returns ``id, fingerprint, component_id`` for every row; ``component_id`` is the
    smallest id of the group. Null and empty texts have fingerprint 0 and are linked
    like any other. Rows that repeat get equal results; rows without an id take part,
    and a group of such rows only has a null ``component_id``. An empty table gives
    no rows. Other columns are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = stored(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("first")), "classes")
    groups = connected_components(fingerprint_links(classes.select("node"), distance))
    placed = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = placed.join(firsts, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return prints.join(found, "fingerprint").select("id", "fingerprint", "component_id")
