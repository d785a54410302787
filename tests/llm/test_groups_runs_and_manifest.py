"""SimHash groups, runs of words and table manifests against brute force on small rows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from docsift.llm import similar_fingerprints, table_manifest
from docsift.llm.components import connected_components
from docsift.llm.similar_fingerprints import fingerprint_links, similar_groups, simhash
from docsift.llm.storage import stored
from docsift.llm.table_manifest import folded, proof_text, row_digest
from docsift.llm.word_runs import find_word_runs, word_runs


def grouped(nodes, near):
    """The smallest member of each node's group, by comparing all pairs."""
    group = list(range(len(nodes)))
    for i, one in enumerate(nodes):
        for j in range(i):
            if group[i] != group[j] and near(one, nodes[j]):
                group = [group[i] if g == group[j] else g for g in group]
    return group


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    random.Random(1).shuffle(chain)
    star = [(1000 + i, 999) for i in range(50)] + [(500, 500), (None, 3), (7, None), (1000, 999)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{999 + i: 999 for i in range(51)}, 500: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_small_tables_are_stored_in_few_files(spark):
    changed = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        table = stored(spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count(), "small-table")
        assert len(table.inputFiles()) <= spark.sparkContext.defaultParallelism
        assert sorted(map(tuple, table.collect())) == [(key, 2) for key in range(500)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_similar_groups_equal_brute_force(spark):
    # Made-up texts: copies with more and more words changed, and odd rows.
    rng, rows = random.Random(6), []
    for group in range(10):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 60, 400]))]
        rows += [(len(rows) + i, " ".join(f"x{rng.random()}" if rng.random() < i / 400 else w for w in base)) for i in range(12)]
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (0, rows[0][1]), (None, rows[1][1]),
             (None, "no id here"), (905, "é à ü"), (906, "É à ü")]
    prints = [plain_simhash(text) for _, text in rows]
    assert [simhash(text) & (1 << 64) - 1 for _, text in rows] == prints
    group = grouped(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    first = {g: min((i for (i, _), own in zip(rows, group) if own == g and i is not None), default=None) for g in set(group)}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = [(r.id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in similar_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(((i, p, first[g]) for (i, _), p, g in zip(rows, prints, group)), key=str)
    assert similar_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("small_key", [1000, 3])
def test_links_keep_all_near_fingerprints_together(spark, monkeypatch, small_key):
    monkeypatch.setattr(similar_fingerprints, "SMALL_KEY", small_key)
    rng, nodes = random.Random(8), set()
    for _ in range(15):
        centre = rng.getrandbits(64)
        nodes |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(25)}
    nodes = sorted(n - (1 << 64) if n >> 63 else n for n in nodes)
    group = grouped(nodes, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    links = fingerprint_links(spark.createDataFrame([(n,) for n in nodes], "node long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    first = {g: min(n for n, own in zip(nodes, group) if own == g) for g in set(group)}
    assert {n: found.get(n, n) for n in nodes} == {n: first[g] for n, g in zip(nodes, group)}


def plain_runs(words, least, periods):
    """All runs, by trying every period; a stretch counts for its smallest period only."""
    runs = []
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, periods * period) and not any(
                    all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period)):
                runs.append((start, end - start, period))
            start = end - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least", [3, 9, 24])
def test_runs_equal_brute_force(least):
    # Made-up words: few different ones, with repeats of random stretches in between.
    rng = random.Random(least)
    for _ in range(150):
        words = []
        while len(words) < 90:
            part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 14))]
            words += part * rng.randrange(1, 7) + part[:rng.randrange(len(part))]
        assert word_runs(np.array(words, dtype=np.uint64), least, 3) == plain_runs(words, least, 3)


def test_collapsed_texts(spark):
    song = "la di da " * 20
    rows = [(1, f"we sing\n{song}and\tstop"), (2, None), (3, ""), (4, " \n "), (5, "one two  three"), (5, "one two  three"),
            (6, "na " * 23), (7, "na " * 24), (8, "Na na " * 12), (None, f"{'x y ' * 5000}z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = sorted(((r.id, [tuple(x) for x in r.runs], r.collapsed) for r in find_word_runs(docs).collect()), key=str)
    assert found == sorted([
        (1, [(2, 60, 3)], "we sing la di da and stop"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "one two three"),
        (5, [], "one two three"), (6, [], ("na " * 23).strip()), (7, [(0, 24, 1)], "na"), (8, [(0, 24, 2)], "Na na"),
        (None, [(0, 10000, 2)], "x y z")], key=str)
    assert find_word_runs(docs.limit(0)).count() == 0


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the siblings on its way up."""
    proofs, places = ["" for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(places):
            other = place ^ 1
            proofs[i] += leaves[other] if other < len(leaves) else ""
            places[i] = place // 2
        leaves = [digest("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)]
    return leaves[0], proofs


@pytest.mark.parametrize("step", [2, 10])
def test_manifest_equals_brute_force(spark, monkeypatch, step):
    monkeypatch.setattr(table_manifest, "STEP", step)
    rows = [(i, lang, f"text {i}") for lang, count in (("en", 37), ("de", 1), ("", 2), (None, 5), ("fr", 16), ("é", 3)) for i in range(count)]
    rows += [(3, "fr", "text 3"), (None, "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    docs = docs.withColumn("leaf", row_digest("doc_id", "lang", "text")).withColumn("tree", F.lit("clash"))
    found = table_manifest.table_manifest(docs, "leaf", "lang", "doc_id").select(
        "row.*", "subroot", "root", proof_text("proof").alias("siblings"), folded("row.leaf", "proof").alias("folded")).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append((row, digest("".join(map(field, row)))))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in groups[lang]]) for lang in langs}
    root, above = plain_tree([trees[lang][0] for lang in langs])
    wanted = [(*row, leaf, trees[lang][0], root, proof + more, root) for lang, more in zip(langs, above)
              for (row, leaf), proof in zip(groups[lang], trees[lang][1])]
    assert sorted(((r.doc_id, r.lang, r.text, r.leaf, r.subroot, r.root, r.siblings, r.folded) for r in found), key=str) == sorted(wanted, key=str)
    assert table_manifest.table_manifest(docs.limit(0), "leaf", "lang", "doc_id").count() == 0
