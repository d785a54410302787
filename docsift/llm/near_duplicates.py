"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, exact confirmation.

1. Documents with equal shingle sets form one class; only classes are compared.
2. A class has a signature of 60 MinHash symbols of 16 bits. It is split into 15
   chunks of 4, and each chunk gives one key per symbol left out, which enumerates
   all chunks with at most one wrong symbol. Two signatures that differ in at most 29
   places have a chunk with at most one of them, so they share a key.
3. Classes that share a key and whose signatures are near are joined into loose
   clusters. Each class is compared with the first and last class of its key, then
   what still lies in different clusters is compared directly, so a key shared by
   a large group doesn't give all pairs of the group.
4. Inside a cluster every pair is confirmed on the full shingle sets, in blocks.

At a similarity of exactly 0.8 the signatures of two classes differ in more than 28
places with a chance of 1e-6, and less above. All others share a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.components import connected_components
from docsift.llm.shingles import mix, shingle_hashes, shingle_sets, text_slices, word_hashes
from docsift.llm.storage import stored
from docsift.llm.workers import release

SYMBOLS = 60
CHUNK = 4
#: Bits of each symbol. A signature is stored as one ``long`` for each of these bits.
BITS = 16
#: Symbols in which the signatures of a pair may differ: at a similarity of 0.8
#: they differ in 12 on average with a deviation of 3.1, so this is 5.2 deviations off.
MAX_DISTANCE = 28
#: Classes of a cluster that one task compares with as many others, and their shingles.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000

FACTORS = np.random.default_rng(7).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)
PLANES = [f"bits{i}" for i in range(BITS)]
FEATURES = ("id long, text_hash long, n_shingles long, node long, "
            + ", ".join(f"{p} long" for p in PLANES) + ", keys array<long>")


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash symbols, ``BITS`` each, of every row that has shingles, (rows, SYMBOLS)."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), SYMBOLS), dtype=np.uint64)
    for i, factor in enumerate(FACTORS):
        out[:, i] = np.minimum.reduceat(hashes * factor, starts)
    return mix(out) >> np.uint64(64 - BITS)


def _chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """One key for each chunk and symbol of it left out, (rows, SYMBOLS)."""
    places = np.random.default_rng(8).integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)
    placed = mix((symbols + np.uint64(1)) * places)
    chunks = placed.reshape(len(symbols), SYMBOLS // CHUNK, CHUNK)
    whole = chunks.sum(axis=2, dtype=np.uint64)
    return mix((whole[:, :, None] - chunks).reshape(len(symbols), SYMBOLS) + places)


def _planes(symbols: np.ndarray) -> np.ndarray:
    """Bit i of all symbols of a row as one 64-bit number, (BITS, rows)."""
    weights = np.uint64(1) << np.arange(SYMBOLS, dtype=np.uint64)
    return np.array([((symbols >> np.uint64(i) & np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)
                     for i in range(BITS)])


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = shingle_hashes(*word_hashes(data, offsets), words)
                n = len(bounds) - 1
                full = np.diff(bounds) > 0
                counts, nodes = np.zeros(n, np.int64), np.zeros(n, np.uint64)
                for i in np.flatnonzero(full):
                    distinct = np.unique(hashes[bounds[i]:bounds[i + 1]])
                    counts[i] = len(distinct)
                    nodes[i] = _node(distinct)
                symbols = _signatures(hashes, bounds)
                planes = np.zeros((BITS, n), np.uint64)
                planes[:, full] = _planes(symbols)
                keys = _chunk_keys(symbols)
                sizes = np.where(full, keys.shape[1], 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                    pa.array(keys.reshape(-1).view(np.int64)))
                part = batch.slice(row, n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(counts),
                     pa.array(nodes.view(np.int64), mask=~full),
                     *(pa.array(p.view(np.int64)) for p in planes), lists],
                    names=["id", "text_hash", "n_shingles", "node", *PLANES, "keys"])
    return run


def _node(shingles: np.ndarray) -> np.uint64:
    """One number for a set of shingles."""
    return mix(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)[None])[0]


def _near(a: str, b: str) -> str:
    differ = " | ".join(f"({a}.{p} ^ {b}.{p})" for p in PLANES)
    return f"bit_count({differ}) <= {MAX_DISTANCE}"


def loose_clusters(classes: DataFrame) -> DataFrame:
    """``(node, component)`` of classes that share a chunk key and have near signatures."""
    keyed = classes.select("node", F.explode("keys").alias("key"))
    ends = (keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"))
            .where("first <> last"))
    shared = stored(keyed.join(ends, "key"), "shared-keys")
    signed = classes.select("node", *PLANES)
    pairs = (shared.select("node", F.explode(F.array("first", "last")).alias("end"))
             .where("node <> end").distinct())
    near = (pairs.join(signed.alias("x"), "node")
            .join(signed.withColumnRenamed("node", "end").alias("y"), "end")
            .where(_near("x", "y")).groupBy("node").agg(F.sort_array(F.collect_set("end")).alias("ends")))
    # A class is linked with one near end, and that end with the class's others, which many classes share.
    sparse = near.select("node", "ends", F.explode("ends").alias("b")).select(
        F.when(F.col("b") == F.col("ends")[0], F.col("node")).otherwise(F.col("ends")[0]).alias("a"), "b")
    clusters = connected_components(sparse)

    # A key whose classes lie in several clusters may still hold a near pair that no end of a key met.
    placed = (shared.select("key", "node").join(clusters, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("size"))
             .where("low <> high and size > 2").select("key"))
    rest = stored(placed.join(mixed, "key").join(signed, "node"), "mixed-keys")
    bridges = (rest.alias("x").join(rest.alias("y"), F.expr(
        f"x.key = y.key and x.component < y.component and {_near('x', 'y')}"))
        .select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).distinct())
    merged = connected_components(bridges).select(F.col("node").alias("component"),
                                                  F.col("component").alias("merged"))
    every = clusters.union(rest.select("node", "component")).distinct()
    return stored(every.join(merged, "component", "left")
                  .select("node", F.coalesce("merged", "component").alias("component")), "clusters")


def _confirm(words: int, percent: int):
    """Links of one pair of blocks, as few as keep what is linked together."""
    def run(table: pa.Table) -> pa.Table:
        found = {}
        for node, block, shingles in zip(table.column("node").to_pylist(), table.column("block").to_pylist(),
                                         shingle_sets(table.column("text").combine_chunks(), words)):
            found[node] = block, shingles
        nodes, blocks = np.array(list(found)), np.array([block for block, _ in found.values()])
        sets = [shingles for _, shingles in found.values()]
        two_blocks = table.column("low")[0] != table.column("high")[0]
        a, b = [], []
        sizes = np.array([len(s) for s in sets])
        values, places = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        root = np.arange(len(sets))
        has = np.zeros(len(values), dtype=np.int32)
        for i in range(len(sets) - 1):
            own, after = places[starts[i]:starts[i] + sizes[i]], starts[i + 1]
            has[own] = 1
            both = np.add.reduceat(has[places[after:]], starts[i + 1:] - after)
            has[own] = 0
            linked = 100 * both >= percent * (sizes[i] + sizes[i + 1:] - both)
            if two_blocks:
                linked &= blocks[i + 1:] != blocks[i]
            others = np.flatnonzero(linked & (root[i + 1:] != root[i])) + i + 1
            for j in others:
                if root[i] != root[j]:
                    a.append(nodes[i])
                    b.append(nodes[j])
                    root[root == root[j]] = root[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets overlap by ``percent`` or more, directly or in steps.

    Returns one row per document: ``id``, ``text_hash`` (xxhash64 of the text),
    ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``,
    true for one document of each group.

    A text with fewer than ``words`` words is one shingle. Null, empty and blank
    texts have none and stand alone. Rows without an id take part in groups; a
    group of such rows only has a null ``component_id``. Rows that repeat both id
    and text get equal results. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    features = stored(rows.mapInArrow(_features(words), FEATURES), "signatures")
    classes = stored(features.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("first"),
        *(F.first(c).alias(c) for c in ("n_shingles", *PLANES, "keys"))), "classes")
    clusters = loose_clusters(classes)

    sizes = clusters.join(classes.select("node", "n_shingles"), "node").groupBy("component").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("shingles")).where("size > 1")
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = (clusters.join(sizes, "component").join(classes.select("node", "first"), "node")
               .select("node", "component", F.col("first.id").alias("id"), F.col("first.text_hash").alias("text_hash"),
                       blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block")))
    texts = (members.join(rows, members.id.eqNullSafe(rows.id) & (members.text_hash == rows.text_hash))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "block", "text"))
    links = texts.groupBy("component", "low", "high").applyInArrow(_confirm(words, percent), "a long, b long")
    groups = connected_components(links)

    placed = (classes.select("node", "first").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    firsts = placed.groupBy("component").agg(F.min("first").alias("keeper"))
    keepers = placed.join(firsts, "component").select("node", "keeper")
    result = features.select("id", "text_hash", "n_shingles", "node").join(keepers, "node", "left")
    alone = F.col("node").isNull()
    return result.select(
        "id", "text_hash", "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("keeper.id")).alias("component_id"),
        (alone | (F.col("id").eqNullSafe(F.col("keeper.id"))
                  & (F.col("text_hash") == F.col("keeper.text_hash")))).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates, with all their columns.

    Of rows that repeat both id and text one stays; of a group, the document with
    the smallest id. Documents without words all stay, once each.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, words, percent)
    gone = (groups.where("not kept").select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    repeated = (groups.where("kept").groupBy("id", "text_hash").count().where("count > 1")
                .select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")))

    def same(other: DataFrame) -> Column:
        return F.col(id_col).cast("long").eqNullSafe(other["_id"]) & (F.xxhash64(text_col) == other["_hash"])

    left = docs.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return left.join(repeated, same(repeated), "left_anti").unionByName(once)
