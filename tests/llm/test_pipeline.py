"""Each stage of the corpus pipeline on small made-up rows, and all of them in a row."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docsift.llm.shards import balanced_shards
from docsift.tables import read_table

@pytest.fixture(scope="module")
def root(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def with_odd_rows(spark, root):
    """Real documents and made-up odd ones, with columns whose names the stages might use themselves."""
    docs = read_table(spark, root, "documents").where("doc_id % 4 = 0")
    labels = read_table(spark, root, "labels").where("quality = 1")
    clean = docs.join(labels, "doc_id").where("lang = 'en' and length(text) between 1000 and 3000").orderBy("doc_id").first().text
    good = " ".join(reversed(clean.split()))  # a text of its own in the same language
    odd = [(10_000_001, None, "en", None, None), (10_000_002, "", None, "x", 0), (10_000_003, " \n ", "en", "x", 3),
           (10_000_004, good, None, "x", 1), (10_000_004, good, None, "x", 1), (10_000_005, "12 34 !", "es", "x", 7)]
    rows = docs.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long")).union(
        spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long"))
    return rows.withColumn("statistics", F.lit("clash")).withColumn("row", F.lit(1)).withColumn("component_id", F.lit(2))


def test_filtering_stages_keep_columns_and_defined_rows(spark, root):
    docs = with_odd_rows(spark, root)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root)
        assert left.columns == docs.columns, name
        assert left.where("statistics <> 'clash' or row <> 1").isEmpty(), name
        kept[name] = sorted(row.doc_id for row in left.select("doc_id").where("doc_id > 10000000").collect())
    first, last = 10_000_001, 10_000_005
    assert kept["language identification"] == [10_000_004] * 2
    assert 10_000_004 in kept["quality"]
    assert kept["near duplicates"] == list(range(first, last + 1))
    assert kept["benchmark decontamination"] == sorted([*range(first, last + 1), 10_000_004])


def test_documents_without_a_language_are_kept(spark, root):
    docs = read_table(spark, root, "documents").withColumn("lang", F.when(F.crc32(F.col("doc_id").cast("string")) % 5 != 0, F.col("lang")))
    kept = corpus_pipeline.identified_languages(spark, docs, root).select("doc_id")
    spanish = read_table(spark, root, "documents").where("lang = 'es' and length(text) > 50").select("doc_id")
    assert spanish.join(kept, "doc_id", "left_anti").count() <= 0.03 * spanish.count()


def test_empty_tables_stay_empty(spark, root):
    docs = read_table(spark, root, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).isEmpty(), name


def test_shards_keep_columns_of_any_name(spark):
    rows = spark.range(40).selectExpr("id as _span", "id as _bucket", "id % 7 as span", "id as bucket", "1 as row", "id as place")
    found = balanced_shards(rows, "span", "bucket", "place", shards=4)
    assert found.columns == [*rows.columns, "shard", "slot"]
    assert sorted(map(tuple, found.select(rows.columns).collect())) == sorted(map(tuple, rows.collect()))
