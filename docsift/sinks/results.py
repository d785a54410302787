"""Result tables: accepted verdicts partitioned by category, and quarantine.

Writing is the action of a triage job. Readers of the result table get
partition pruning on ``category``; a rewrite replaces the previous output
(``mode("overwrite")``), so a rerun of a job never leaves rows of an older
run beside the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def with_classification(rows: DataFrame) -> DataFrame:
    """Adds the ``classification`` struct (category_id, confidence, explanation)."""
    return rows.withColumn("classification", F.struct(
        F.col("category_id").cast("long").alias("category_id"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("explanation").cast("string").alias("explanation")))


def write_partitioned(rows: DataFrame, path: str, partition_col: str = "category") -> None:
    """Write rows as Parquet under ``path``, one folder per partition value.

    Rows are dealt by the partition column, so each task writes few files.
    Spark splits a category that is larger than its advisory partition size.
    """
    (rows.hint("rebalance", partition_col)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def write_table(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def store(spark: SparkSession, stage: DataFrame, path: str) -> DataFrame:
    """Write a stage's output to the shared work folder and read it back.

    Later stages then start from the written table: a lost executor costs
    a re-read rather than a recomputation of everything before, and the
    text-heavy stages after it are spread over the cores again.
    """
    write_table(stage, path)
    return read_back(spark, path)
