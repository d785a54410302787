"""Reading the triage tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Reads are lazy, so filters
and column selections made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "doc_files", "doc_units", "model_replies", "verdict_log", "file_events",
    "path_requests", "taxonomy", "lexicon", "ocr_results", "documents", "embeddings", "labels",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
