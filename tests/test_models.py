"""Jobs with a model inside: embeddings, chat inference, fitting, chat triage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from docsift.models import chat as CH
from docsift.models import embedders as EM
from docsift.operators import prompts as PR
from docsift.plans import text_jobs
from docsift.tables import read_table


def test_hashing_embedder_is_unit_length_and_deterministic(spark):
    # Sentences made up for the test, with a repeat and an empty one.
    rows = [(1, "The lease is signed."), (2, "the LEASE is signed"), (3, ""), (4, "Recipe: flour, sugar")]
    df = spark.createDataFrame(rows, "id long, s string")
    embed = EM.hashing_embedder(64)
    got = {r["id"]: np.array(r["v"]) for r in df.select("id", embed(F.col("s")).alias("v")).collect()}
    assert all(len(v) == 64 for v in got.values())
    assert np.allclose(got[1], got[2])
    assert np.allclose(got[3], 0)
    assert abs(np.linalg.norm(got[4]) - 1) < 1e-5


def test_hashing_embedder_matches_per_row_sums(spark):
    # Sentences made up for the test: repeats, a null, an empty one, digits.
    texts = ["a b a", None, "", "x y z x y z", "12 ab 12", "one"] * 7
    df = spark.createDataFrame(list(enumerate(texts)), "id long, s string")
    dims = 16
    rows = df.select("id", EM.signed_buckets(F.col("s"), dims).alias("b"),
                     EM.hashing_embedder(dims)(F.col("s")).alias("v")).collect()
    for r in rows:
        want = np.zeros(dims)
        for b in r["b"] or []:
            want[abs(b) - 1] += 1 if b > 0 else -1
        if np.linalg.norm(want) > 0:
            want = want / np.linalg.norm(want)
        assert np.allclose(np.array(r["v"]), want, atol=1e-6), r["id"]


def test_prompts_hold_categories_and_capped_text(spark, odd):
    prompts = text_jobs.build_prompts(spark, odd).collect()
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, odd, "documents").collect()}
    taxonomy = read_table(spark, odd, "taxonomy").collect()
    assert len(prompts) == sum(1 for t in docs.values() if t is not None and t.strip())
    for p in prompts[:50]:
        system, user = p["messages"]
        assert (system["role"], user["role"]) == ("system", "user")
        assert all(f"{t['category_id']}. {t['category']}" in system["content"] for t in taxonomy)
        assert user["content"].endswith(docs[p["doc_id"]][:4000])


def test_failing_client_is_recorded_not_raised(spark):
    class Broken:
        name = "broken"

        def complete(self, messages):
            raise TimeoutError("model did not answer")

    texts = spark.createDataFrame([(1, "a contract"), (2, "a recipe")], "doc_id long, text string")
    taxonomy = spark.createDataFrame([(1, "contracts", "c"), (4, "others", "o")],
                                     "category_id long, category string, description string")
    replies = CH.infer_replies(PR.build_prompts(texts, taxonomy), Broken).collect()
    assert sorted(r["doc_id"] for r in replies) == [1, 2]
    assert all(r["reply"] is None and "TimeoutError" in r["error"] for r in replies)


# Vocabularies made up for the test: each category draws from its own words.
WORDS = {1: "lease tenant clause signed party term", 2: "passport birth certificate identity",
         3: "recipe flour sugar oven bake", 4: "misc note memo draft"}


def _labeled_rows(n_per_class):
    rng = np.random.default_rng(5)
    rows, key = [], 0
    for cat, words in WORDS.items():
        vocab = words.split()
        for _ in range(n_per_class):
            key += 1
            rows.append((key, cat, " ".join(rng.choice(vocab, size=12))))
    # Odd rows: no letters at all, and accented capitals.
    rows += [(key + 1, 4, "12 34 56"), (key + 2, 3, "RECETTE Crème brûlée OVEN")]
    return rows


def _suffix(name):
    dot = name.rfind(".")
    return name[dot:].lower() if dot > 0 else None


def test_summary_with_hashed_embeddings_matches_python(spark):
    from docsift.operators import sentences as S
    # Texts made up for the test: long ones, a short one, repeated and empty pieces.
    texts = ["Lease one. Tenant pays rent. Rent is due. Keys. Keys. Deposit held. End",
             "Short text. Two pieces", ". . a. b. c. d. e. f",
             "alpha. beta. gamma. delta. epsilon. zeta. eta. theta"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    embed = EM.hashing_embedder(32)
    k = 3
    got = {r["doc_id"]: (r["text"], r["shortened"])
           for r in S.summarize(df, S.embedding_scorer(embed), k).collect()}
    pieces = S.split_sentences(df)
    vectors = {(r["doc_id"], r["pos"]): (r["sentence"], r["v"]) for r in pieces.select(
        "doc_id", "pos", "sentence", embed(F.col("sentence")).alias("v")).collect()}
    for doc_id, text in enumerate(texts):
        parts = text.split(". ")
        if len(parts) <= k:
            assert got[doc_id] == (text, False)
            continue
        scored = []
        for pos in range(len(parts)):
            sentence, v = vectors[(doc_id, pos)]
            score = round(sum(float(x) for x in v) / len(v), 9) if len(v) else None
            scored.append((score, pos, sentence))
        ranked = sorted(scored, key=lambda t: (t[0] is None, -(t[0] or 0.0), t[1]))
        assert got[doc_id] == (" ".join(s for _, _, s in ranked[:k]), True)
