"""Unit operators against brute-force Python versions, on rows the tests build."""

from __future__ import annotations
from docsift.operators import units as U

SCHEMA = "file_id long, pos int, text string, error string, unit_kind string"


def _budget_python(pages, max_words):
    """Words before each page of each file, over the plain concatenation."""
    out = {}
    by_file = {}
    for fid, pos, text in pages:
        by_file.setdefault(fid, {})[pos] = text or ""
    for fid, ps in by_file.items():
        acc = ""
        for pos in sorted(ps):
            n = len(acc.split())
            if n < max_words:
                out[(fid, pos)] = n
            acc += ps[pos]
    return out


def test_word_budget_matches_concatenation_across_blocks(spark):
    step = 1 << U.BLOCK_BITS
    # Made-up pages: words split across pages, blank and empty pages between
    # them, pages in far-apart blocks, a repeated row and a null text.
    pages = [(1, 0, "alpha be"), (1, 1, "ta gamma "), (1, 2, ""), (1, 3, "delta"),
             (1, step - 1, "eps"), (1, step, "ilon zeta"), (1, 3 * step + 5, "   "),
             (1, 5 * step, "eta"), (1, 5 * step + 1, None), (1, 9 * step, "theta iota"),
             (2, 0, "one"), (2, 1, "two three"), (2, 2, "four"), (3, 7, "x")]
    rows = [(f, p, t, None, "page") for f, p, t in pages] + [(1, 0, "alpha be", None, "page")]
    df = spark.createDataFrame(rows, SCHEMA)
    for max_words in (1, 3, 6, 100):
        got = {(r[0], r[1]): r[2] for r in U.word_budget(df, max_words).collect()}
        assert got == _budget_python(pages, max_words), max_words


def _join_pages_python(texts, max_words):
    acc = ""
    for text in texts:
        if len(acc.split()) >= max_words:
            break
        acc += text
    return acc


def test_join_pages_matches_python_on_random_pages(spark):
    import random

    from pyspark.sql import functions as F
    rng = random.Random(11)
    # Made-up page pieces: words, spaces, Unicode spaces (no-break, ideographic,
    # line separator), line breaks, and empty pages.
    pieces = ["ab", "c", " ", " ", "　", "\n", " ", "", "éé", "x y"]
    files = {}
    for fid in range(60):
        files[fid] = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6)))
                      for _ in range(rng.randint(0, 10))]
    rows = [(fid, pos, text, None, "page") for fid, texts in files.items()
            for pos, text in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    for max_words in (1, 2, 5, 40):
        heads = U.collect_head(df)
        got = {r[0]: r[1] for r in heads.select(
            "file_id", U.join_pages(F.col("head"), max_words)).collect()}
        want = {fid: _join_pages_python(texts, max_words) for fid, texts in files.items() if texts}
        assert got == want, max_words
