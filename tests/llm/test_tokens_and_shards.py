"""Token ids, token files, shards and fingerprints, on small made-up rows."""

import os
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from docsift.llm import fingerprints
from docsift.llm.chunk_tokens import encode_pieces, encoded_batches
from docsift.llm.fingerprints import differing_leaves, fingerprint, fingerprint_likeness, merkle_fingerprint
from docsift.llm.shards import balanced_shards, even_cuts, greedy_cuts, smallest_capacity
from docsift.llm.shingles import BASE, BYTE_VALUES, mix
from docsift.llm.token_files import read_token_files, with_checksum, write_token_files
from docsift.session import run_dir

TEXTS = ["", None, " ", "a", " lead and  runs   of spaces ", "tab\tand\nlines\r\n", "▁ marks ▁▁x", "Ünï ﬁ ① 漢字 😀 é",
         "<s>[INST] </s> <|endoftext|>", "don't, it's. A.B. x's!!", "word " * 30_000, "x" * 50_000, " nbsp　wide\x1c\x00end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, -1) for i, text in enumerate(TEXTS)] + [(None, "no id", -1), (3, "a", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = encode_pieces(docs, path, decode=True).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        ids = library.encode("no id" if row.id is None else TEXTS[row.id] or "")
        assert (row.tokens, row.decoded) == (ids, library.decode(ids) if ids else "")


def test_last_stage_decodes_its_ids(spark):
    docs = spark.createDataFrame([(1, "Some plain words."), (2, None)], "doc_id long, text string")
    found = {row.doc_id: (len(row.tokens) > 0, row.decoded) for row in corpus_pipeline.token_ids(spark, docs, "").collect()}
    assert found == {1: (True, "Some plain words."), 2: (False, "")}


def test_large_batches_are_encoded_in_parts():
    texts = [None, "", *(f"{i} " * 50_000 for i in range(20))]  # made-up texts, 2.5 MB in all
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    parts = list(encoded_batches([batch], lambda text: np.arange(len(text), dtype=np.int32), lambda ids: str(len(ids))))
    assert max(sum(len(texts[i] or "") for i in part["id"].to_pylist()) for part in parts) <= 1 << 20
    rows = [row for part in parts for row in part.to_pylist()]
    assert [row["id"] for row in rows] == list(range(len(texts)))
    assert [len(row["tokens"]) for row in rows] == [len(text or "") for text in texts]
    assert [row["decoded"] for row in rows] == [str(len(text)) if text else "" for text in texts]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path, out = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_dir(spark, "test-tokens")
    library = Tokenizer.from_file(path)
    write_token_files(docs, path, out)
    rows = sorted(read_token_files(spark, out).collect(), key=lambda row: row.start)
    sums = {row.start: row.ids_crc32 for row in with_checksum(read_token_files(spark, out)).collect()}
    assert [row.id for row in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    start = 0
    for row in rows:
        ids = library.encode("no id" if row.id is None else TEXTS[row.id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        assert sums[start] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = run_dir(spark, "test-tokens")
    write_token_files(docs.limit(0), path, empty)
    assert read_token_files(spark, empty).count() == 0


def test_capacity_is_the_smallest():
    rng = np.random.default_rng(3)
    for _ in range(300):
        sizes, shards = rng.integers(0, 20, rng.integers(0, 12)), int(rng.integers(1, 6))
        capacity = smallest_capacity(sizes, shards)
        assert len(greedy_cuts(sizes, capacity)) < shards
        assert not capacity or capacity - 1 < sizes.max() or len(greedy_cuts(sizes, capacity - 1)) >= shards
        bounds = [0, *even_cuts(sizes, capacity, shards), len(sizes)]
        assert bounds == sorted(bounds) and len(bounds) == shards + 1
        assert max(sizes[a:b].sum() for a, b in zip(bounds, bounds[1:])) <= capacity


def test_shards_keep_groups_and_number_rows(spark):
    rows = spark.range(3000).selectExpr("id", "case when id % 3 = 0 then 'hot' when id % 7 = 0 then null else cast(id as string) end as text",
                                        "id % 50 as size", "'old' as slot")
    table = balanced_shards(rows, "size", "text", "id", shards=5).toPandas()
    assert len(table) == 3000
    assert table.groupby("text", dropna=False)["shard"].nunique().max() == 1
    for _, part in table.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert balanced_shards(rows.limit(0), "size", "text", "id").count() == 0


def test_fingerprints_tell_where_texts_differ(spark):
    lines = [f"line {i} has some words of its own, number {i * i}" for i in range(60)]
    whole, edited = "\n".join(lines), "\n".join([*lines[:30], "a new line", *lines[31:]])
    left, right, same = differing_leaves(merkle_fingerprint(whole), merkle_fingerprint(edited))
    assert 0 < left.total() < 10 and 0 < right.total() < 10 and same > 50
    assert fingerprint_likeness(merkle_fingerprint(whole), merkle_fingerprint(whole)) == 1
    assert fingerprint_likeness(merkle_fingerprint(whole), merkle_fingerprint(edited)) > 0.8
    assert merkle_fingerprint("a b") != merkle_fingerprint("a  b") != merkle_fingerprint("A b")
    assert fingerprint_likeness(merkle_fingerprint(""), merkle_fingerprint("x")) == 0
    got = spark.createDataFrame([(None,), ("",), ("x\n" * 9,)], "t string").select(fingerprint("t").alias("f")).collect()
    assert [row.f for row in got] == [merkle_fingerprint(""), merkle_fingerprint(""), merkle_fingerprint("x\n" * 9)]


def plain_fingerprint(text):
    """The fingerprint of one text, made byte by byte."""
    def hashed(numbers, base, size=0):
        total = size + sum(int(number) * pow(base, i, 1 << 64) for i, number in enumerate(numbers))
        return int(mix(np.array([total % (1 << 64)], dtype=np.uint64))[0])

    data = (text or "").encode()
    if not data:
        return "0" * 16
    words = [word for word in re.finditer(rb"[^ \t\n\v\f\r]+", data)
             if hashed(BYTE_VALUES[list(word[0])], BASE) % fingerprints.LEAF_WORDS == 0]
    cuts = {0, len(data), *(line.end() for line in re.finditer(b"\n", data)), *(word.start() for word in words)}
    sections = [[]]
    for a, b in pairwise(sorted(cuts)):
        if sections[-1] and sections[-1][-1] % fingerprints.SECTION_LEAVES == 0:
            sections.append([])
        sections[-1].append(hashed(fingerprints.RAW_BYTES[list(data[a:b])], BASE))
    tops = [hashed(leaves, fingerprints.PLACE, len(leaves)) for leaves in sections]
    return f"{hashed(tops, fingerprints.PLACE, len(tops)):016x}" + "".join(
        f"/{top:016x}:" + "".join(f"{leaf >> 32:08x}" for leaf in leaves) for top, leaves in zip(tops, sections))


def test_texts_are_fingerprinted_together(monkeypatch):
    short = [None, "", *(f"Text {i}\nhas a few words, {i * i} in all\n" * (i % 5) for i in range(200)), "same", "same", None, ""]
    texts = [*TEXTS, "\n", "\n\n a", *short]
    assert fingerprints.merkle_fingerprints(pa.array(texts)) == [plain_fingerprint(text) for text in texts]
    assert fingerprints.merkle_fingerprints(pa.array(texts)[3:9]) == [plain_fingerprint(text) for text in texts[3:9]]
    assert fingerprints.merkle_fingerprints(pa.array([], pa.string())) == []
    calls, find = [], fingerprints.word_spans
    monkeypatch.setattr(fingerprints, "word_spans", lambda *slices: calls.append(slices) or find(*slices))
    fingerprints.merkle_fingerprints(pa.array(short))
    assert len(calls) == 1


def test_repeated_leaves_are_compared_by_their_number():
    rng = np.random.default_rng(5)
    lines = ["a few words\n", "others\n", "words in one more line\n", "a few words\nothers\n" * 8]
    prints = [merkle_fingerprint("".join(rng.choice(lines, rng.integers(0, 30)))) for _ in range(300)]
    for one, other in pairwise(prints):
        a, b = (Counter(leaf for section in found.split("/")[1:] for leaf in re.findall("." * 8, section[17:])) for found in (one, other))
        left, right, same = differing_leaves(one, other)
        assert (dict(left), dict(right), same) == (dict(a - b), dict(b - a), (a & b).total())
        assert fingerprint_likeness(one, other) == (1 if one == other else 2 * same / (a.total() + b.total()))
    assert fingerprint_likeness(None, prints[0]) is fingerprint_likeness(prints[0], None) is None


def test_fingerprints_of_several_columns_share_a_worker(spark):
    rows = spark.createDataFrame([("a", "b")], "x string, y string").select(fingerprint("x").alias("f"), fingerprint("y").alias("g"))
    assert rows._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
