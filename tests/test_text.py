"""Text rules against Python's own string functions, on generated and odd texts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import pymodels as M
from docsift.functions import text as T
from docsift.operators import sentences as S

ALPHABET = st.sampled_from(list("ab.  ,\n\t") + list(M.PY_WS) + ["é", "字", "​", "."])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=25)

# Odd texts made up for the tests: whitespace of every kind, separators at
# the ends, and long runs.
ODD = ["", " ", ". ", ". . ", "a. b", "a.  b. ", " 　  ", "x" * 5000, " " * 4000 + "x",
       "no separator", "end.\nnext", " word ", "a​b c"]


def _collect(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    return [r[0] for r in df.orderBy("id").select(expr).collect()]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_word_count_and_blank_match_python(spark, texts):
    texts = texts + ODD
    got = _collect(spark, texts, F.struct(T.word_count("text"), T.is_blank("text")))
    assert [(r[0], r[1]) for r in got] == [(len(M.words(t)), M.is_blank(t)) for t in texts]


@settings(max_examples=15, deadline=None)
@given(TEXTS, st.integers(min_value=0, max_value=6))
def test_limit_words_matches_python(spark, texts, n):
    texts = texts + ODD
    capped, shortened = T.limit_words("text", n)
    got = _collect(spark, texts, F.struct(capped, shortened))
    assert [(r[0], r[1]) for r in got] == [M.limit_words(t, n) for t in texts]


@settings(max_examples=10, deadline=None)
@given(TEXTS)
def test_split_sentences_matches_python(spark, texts):
    texts = texts + ODD
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = S.split_sentences(df).collect()
    got = sorted((r["doc_id"], r["pos"], r["sentence"]) for r in rows)
    want = sorted((i, p, s) for i, t in enumerate(texts) for p, s in enumerate(M.sentences(t)))
    assert got == want


def test_limit_chars_counts_code_points(spark):
    texts = ["😀" * 4001, "é" * 3999, "a" * 4000 + "b", ""]
    got = _collect(spark, texts, T.limit_chars("text", 4000))
    assert got == [t[:4000] for t in texts]


def test_null_text_is_blank_and_has_no_words(spark):
    got = _collect(spark, [None], F.struct(T.word_count("text"), T.is_blank("text")))
    assert (got[0][0], got[0][1]) == (None, True)


@pytest.mark.parametrize("text,tokens", [
    ("Le Contrat, signé@ici", ["le", "contrat", "signé", "@", "ici"]),
    ("PASSPORT no. 123 @@", ["passport", "no", "@", "@"]),
])
def test_tokens_are_letter_runs_and_at_signs(spark, text, tokens):
    assert _collect(spark, [text], T.tokens("text"))[0] == tokens


def test_whitespace_table_is_pythons():
    assert set(T.PY_WHITESPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert len(T.PY_WHITESPACE_CHARS) == len(set(T.PY_WHITESPACE_CHARS))
