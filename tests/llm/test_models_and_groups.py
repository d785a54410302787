"""Languages, quality, leaks and near duplicates: brute force and held-out accuracy."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docsift.llm import benchmark_leaks
from docsift.llm.benchmark_leaks import find_leaks
from docsift.llm.digests import document_languages, document_quality
from docsift.llm.languages import detect_languages, learn_languages
from docsift.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from docsift.llm.quality_rules import learn_quality, text_statistics
from docsift.tables import read_table


def shingles(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def made_up_copies():
    """Made-up texts: groups of near copies with more and more words changed, and odd rows."""
    rng, rows = random.Random(4), []
    for group in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([5, 40, 200]))]
        for copy in range(12):
            words = [f"x{rng.random()}" if rng.random() < copy / 200 else word for word in base]
            rows.append((len(rows), " ".join(words)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "one two three"),
                   (0, rows[0][1]), (0, rows[0][1]), (None, rows[1][1]), (None, "no id here")]


def test_groups_equal_brute_force(spark):
    rows = made_up_copies()
    sets = [shingles(text, 5) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    wanted = sorted(((rows[i][0] is None, rows[i][0] or 0, len(sets[i]), smallest[group[i]] if sets[i] else rows[i][0]) for i in range(len(rows))), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    got = near_duplicate_groups(docs).collect()
    assert sorted(((r.id is None, r.id or 0, r.n_shingles, r.component_id) for r in got), key=str) == wanted
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + 3
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_languages_and_their_rejection(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder).join(read_table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    right, count = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert count > 100 and right > 0.97
    docs = spark.createDataFrame([(1, "aab baa aab " * 9, "a"), (2, "ccd ddc ccd " * 9, "c"), (3, None, "a"), (4, "12 !", None), (5, "", "c")],
                                 "doc_id long, text string, lang string")
    models = learn_languages(docs)
    got = {r.id: (r.lang, r.rejected) for r in detect_languages(docs, models).collect()}
    assert got == {1: ("a", False), 2: ("c", False), 3: ("und", True), 4: ("und", True), 5: ("und", True)}
    assert {r.lang for r in detect_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_rare_language_beside_a_very_large_one(spark):
    # Made-up letters: more than half a million different sequences of one language, each seen about once.
    made_up = np.random.default_rng(5).integers(ord("a"), ord("z") + 1, 800_000).astype(np.uint8).tobytes().decode()
    rare = "ðæt wæs gód cyning"
    docs = spark.createDataFrame([(1, made_up, "large"), (2, rare, "rare")], "doc_id long, text string, lang string")
    found = {row.id: row.lang for row in detect_languages(docs, learn_languages(docs)).collect()}
    assert found == {1: "large", 2: "rare"}


def test_limits_of_a_rare_language_come_from_all_its_texts(spark):
    # Made-up texts: one of the rare language's forty is far less regular than the others.
    rng = random.Random(3)
    common = [("a", " ".join(rng.choice(["aab", "baa", "abab"]) for _ in range(6))) for _ in range(9000)]
    rare = [("c", " ".join(rng.choice(["ccd", "ddc"]) for _ in range(40))) for _ in range(39)]
    rare.append(("c", "".join(rng.choice("cdefgh") for _ in range(150))))
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(common + rare)], "doc_id long, lang string, text string")
    models = learn_languages(docs)
    found = detect_languages(docs, models).where("id >= 9000").collect()
    assert {(row.lang, row.rejected) for row in found} == {("c", False)}
    alone = learn_languages(docs.where("lang = 'c'"))
    assert models.limits[1] == pytest.approx(alone.limits[0]) and models.usual[1] == pytest.approx(alone.usual[0])


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    rows = spark.createDataFrame([(None, 1), ("", 1), ("a b", None)], "text string, label int")
    rules = learn_quality(rows.select(text_statistics("text").alias("statistics"), "label"))
    assert 0.5 < rows.select(text_statistics("text").alias("s")).select(rules.score("s")).first()[0] < 1


ITEM = "who wrote the very long book about seven grey whales in winter answer nobody ever found that out"


@pytest.mark.parametrize("text, leaks", [
    (f"{'filler word ' * 500} {ITEM.upper()} {'more text ' * 300}", 1), (ITEM.replace("seven", "nine"), 1), (ITEM[:40], 0),
    (" ".join(ITEM.split()[:14]), 1),
    (" ".join(sorted(ITEM.split())), 0), ("the very long winter about that book", 0), (None, 0), ("", 0)])
def test_leaks(spark, text, leaks):
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "the"), (10, "some other item about a red fox and its den")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text, 0)], "doc_id long, text string, score int")
    assert [r.item_id for r in find_leaks(docs, items).collect()] == [7] * leaks
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_equal_scoring_every_item(spark, monkeypatch):
    # Made-up items and documents of few words, so many items come near the least score; many passes and one.
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randrange(3, 40))) for _ in range(150)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = []
    for i in range(60):
        words = rng.choice(texts).split()
        docs.append((i, " ".join(word if rng.random() < 0.8 else f"w{rng.randrange(300)}" for word in words)))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    owned = [text.split() for text in texts]
    spread = Counter(word for words in owned for word in set(words))
    mean = sum(map(len, owned)) / len(owned)

    def score(words, terms):
        return sum(np.log(1 + (len(owned) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
                   for t, n in Counter(words).items() if t in terms)

    wanted = set()
    for i, text in docs:
        for j, words in enumerate(owned):
            own = shingles(texts[j], 3)
            if score(words, set(text.split())) >= 0.5 * score(words, set(words)) and 2 * len(own & shingles(text, 3)) >= len(own):
                wanted.add((i, j))
    assert len(wanted) > 20
    for items_per_pass in (50_000, 40):
        monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_PASS", items_per_pass)
        assert {(r.id, r.item_id) for r in find_leaks(rows, items).collect()} == wanted


def test_probabilities_equal_plain_kneser_ney(spark):
    text = "abracadabra alakazam abba"
    models = learn_languages(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, lang string"))
    padded = "    " + text
    counts = {5: Counter(padded[i:i + 5] for i in range(len(padded) - 4))}
    for order in range(4, 0, -1):
        counts[order] = Counter(longer[1:] for longer in counts[order + 1])

    def probability(sequence):
        order = len(sequence)
        if not order:
            return 0.5 ** 12
        ones, twos = (sum(n == k for n in counts[order].values()) for k in (1, 2))
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        same = [n for other, n in counts[order].items() if other[:-1] == sequence[:-1]]
        lower = probability(sequence[1:])
        if not same:
            return lower
        return max(counts[order][sequence] - discount, 0) / sum(same) + discount * len(same) / sum(same) * lower

    judged = "cabra zaz"
    wanted = -np.mean([np.log2(probability(("    " + judged)[i:i + 5])) for i in range(len(judged))])
    found = detect_languages(spark.createDataFrame([(1, judged)], "doc_id long, text string"), models).first()
    assert found.entropy == pytest.approx(wanted, rel=1e-4)


def test_held_out_texts_are_rarely_rejected(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, folder, "documents").withColumn("learned", F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    found = detect_languages(docs, learn_languages(docs.where("learned"))).join(docs.select(F.col("doc_id").alias("id"), "learned"), "id")
    for row in found.where("lang <> 'und'").groupBy("lang").agg(F.avg(F.when(~F.col("learned"), F.col("rejected").cast("int"))).alias("rejected")).collect():
        assert row.rejected <= 0.05, row


def test_separate_answers_must_leak_too(spark):
    question, answer = ITEM.split(" answer ")
    items = spark.createDataFrame([(7, question, answer), (8, "some other item about a red fox", "and its den")],
                                  "item_id long, question string, answer string")
    docs = spark.createDataFrame([(1, question), (2, ITEM.replace(" answer ", " "))], "doc_id long, text string")
    assert [(r.id, r.item_id) for r in find_leaks(docs, items).collect()] == [(2, 7)]
