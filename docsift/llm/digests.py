"""Whole jobs over a folder of tables, reduced to ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.benchmark_leaks import find_leaks
from docsift.llm.chunk_tokens import encode_pieces
from docsift.llm.languages import detect_languages, learn_languages
from docsift.llm.main_text import extract_main_text
from docsift.llm.near_duplicates import near_duplicate_groups
from docsift.llm.quality_rules import learn_quality, text_statistics
from docsift.llm.shards import balanced_shards
from docsift.llm.similar_fingerprints import similar_groups
from docsift.llm.storage import stored
from docsift.llm.token_files import read_token_files, with_checksum, write_token_files
from docsift.session import run_dir
from docsift.tables import read_table

#: Documents with this chance of good quality are kept.
GOOD_SCORE = 0.3
#: One document in so many is never learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = read_table(spark, root, "pages")
    texts = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), id_col="page")
    return texts.selectExpr("id.page_id", "id.url", "text", "cast(char_length(text) as long) as n_chars")


def piece_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids and back: counts and digests of both."""
    rows = encode_pieces(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model", tokenizers),
                         decode=True)
    return rows.selectExpr("id as doc_id", "cast(size(tokens) as long) as n_tokens",
                           "sha2(array_join(tokens, ','), 256) as ids_sha256",
                           "sha2(decoded, 256) as decoded_sha256")


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token files and report, from the files, where each document lies."""
    path = run_dir(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json", tokenizers), path)
    return with_checksum(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    rows = read_table(spark, root, "documents").selectExpr(
        "doc_id", "cast(coalesce(octet_length(text), 0) + 16 as long) as size",
        "crc32(coalesce(text, '')) as text_crc32", "xxhash64(coalesce(text, '')) as text_hash")
    placed = balanced_shards(stored(rows, "sizes"), "size", "text_hash", "doc_id", shards=40)
    return placed.selectExpr("doc_id", "size", "text_crc32", "'bytes' as law", "shard", "slot",
                             "cast(null as int) as grown_shard")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles, with the one that stays."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), words=4, percent=80)
    return groups.selectExpr("id as doc_id", "n_shingles", "component_id", "id = component_id as kept")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and groups of those that differ in at most two bits."""
    groups = similar_groups(read_table(spark, root, "documents"), words=3, distance=2)
    return groups.selectExpr("id as doc_id", "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint", "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", text_statistics("text").alias("statistics"))
    docs = stored(docs, "statistics")
    labels = read_table(spark, root, "labels").where(f"not {HELD_OUT}").selectExpr("doc_id", "quality as label")
    scored = docs.select("doc_id", learn_quality(docs.join(labels, "doc_id")).score("statistics").alias("score"))
    return scored.selectExpr("doc_id", f"{HELD_OUT} as held_out", "score", f"cast(score >= {GOOD_SCORE} as int) as predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = detect_languages(docs, learn_languages(docs.where(f"not {HELD_OUT}")))
    return found.withColumnRenamed("id", "doc_id").selectExpr(
        "doc_id", f"{HELD_OUT} as held_out", "lang as lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that stands in a document, with its score and overlaps."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).withColumnRenamed(
        "id", "doc_id")
