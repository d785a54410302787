"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from docsift.session import SHUFFLES, SMALL_BYTES, run_dir

#: Joins and aggregates that read no table larger than this are written in few files.
SMALL_INPUT = 64 << 20


def packed(df: DataFrame) -> DataFrame:
    """Deal the rows of a small join or aggregate to few partitions, one core each at most.

    Its own partitions may be many and almost empty. Each would become a file, and
    many small files take executors longer to write than to compute: for a local
    folder, Hadoop starts a process for each file to set its permissions.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if not SHUFFLES.search(plan.toString()):
        return df
    leaves = plan.collectLeaves()
    largest = max(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    if largest > SMALL_INPUT:
        return df
    return df.repartition(min(df.sparkSession.sparkContext.defaultParallelism, 1 + largest // SMALL_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later stages then start from files that every executor can read, so a
    lost executor costs no more than its own tasks.
    """
    path = run_dir(df.sparkSession, name)
    packed(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
