"""From raw documents to token ids: five stages, each over all that the one before kept.

The stages that filter return the columns of their input as they were, whatever
their names. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.llm.benchmark_leaks import benchmark_indexes, has_leak
from docsift.llm.chunk_tokens import encode_pieces
from docsift.llm.digests import GOOD_SCORE
from docsift.llm.languages import is_identified, learn_languages
from docsift.llm.near_duplicates import keep_one_of_each_group
from docsift.llm.quality_rules import learn_quality, text_statistics
from docsift.llm.storage import stored
from docsift.tables import read_table


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that no learned language accepts: without letters, or unlike all texts of their language.

    Null, empty and blank texts go. Documents without a language are judged, but teach nothing.
    """
    return docs.where(is_identified("text", learn_languages(docs)))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose statistics resemble those labelled as bad.

    Texts without words are judged like others. Without labels every document stays.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    statistics = docs.select("doc_id", text_statistics("text").alias("statistics"))
    rules = learn_quality(stored(statistics, "statistics").join(labels, "doc_id"))
    judged = docs.select(F.struct(*docs.columns).alias("row"), text_statistics("text").alias("statistics"))
    return judged.where(rules.score("statistics") >= GOOD_SCORE).select("row.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    The smallest id stays. Texts without words all stay; of rows that repeat, one does.
    """
    return keep_one_of_each_group(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null and empty texts hold none."""
    for index in benchmark_indexes(read_table(spark, sf_dir, "benchmark")):
        docs = docs.where(~has_leak("text", index))
    return docs


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of what is left, and the text that they decode to; a null text has no ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model, decode=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", identified_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", free_of_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
