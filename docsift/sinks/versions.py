"""Versioned tables: each write is a new ``v=<n>`` folder, readers take the last.

A merge that reads the current table and writes its successor never
overwrites what it is reading, and a version counts only once Spark's
commit has written its ``_SUCCESS`` marker, so a write that failed half way
is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsift.sinks.results import write_partitioned

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished and committed."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/{MARKER}")
    return bool(fs.exists(hpath))


def versions(spark: SparkSession, path: str) -> list[int]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if committed(spark, f"{path.rstrip('/')}/{name}"):
                found.append(int(name[2:]))
    return sorted(found)


def latest(spark: SparkSession, path: str, below: int | None = None) -> str | None:
    """The folder of the last committed version, or of the last before ``below``; None if there is none."""
    found = [v for v in versions(spark, path) if below is None or v < below]
    return f"{path.rstrip('/')}/v={found[-1]}" if found else None


def write_next(spark: SparkSession, rows: DataFrame, path: str, partition_col: str | None = None,
               version: int | None = None) -> str:
    """Write ``rows`` as the next version, or the given one, and return its folder.

    With ``partition_col`` there is one folder for each of its values.
    """
    found = versions(spark, path)
    target = f"{path.rstrip('/')}/v={version if version is not None else (found[-1] + 1 if found else 1)}"
    if partition_col:
        write_partitioned(rows, target, partition_col)
    else:
        rows.write.mode("overwrite").parquet(target)
    return target
