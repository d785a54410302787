"""Spark session defaults and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or outputs of a
run use a folder under the cluster's ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes written work with
it. Only a local session without that setting gets a folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLES = re.compile(r"\b(Join|Aggregate|Window|Sort|Distinct|Repartition\w*|Rebalance\w*)\b")
#: Results of joins and aggregates below this estimate are spread over all cores.
SMALL_BYTES = 1 << 20

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Decoder stages ship whole payloads through Arrow; keep batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "docsift", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for this application's written state.

    The folder comes from ``spark.checkpoint.dir``. A local session without
    it gets a fresh temporary folder, registered as its checkpoint folder;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docsift-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame that arrives in fewer partitions than cores.

    A table stored as one row group is read by one task; text-heavy stages
    after it would then run on one core. Inputs that already have enough
    partitions are returned unchanged, so large scans pay no extra shuffle. So
    is a large join or aggregate, whose partitions Spark sizes by their bytes;
    a small one may come packed into few.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    # Counting the partitions of a join or an aggregate would run its shuffles.
    plan = df._jdf.queryExecution().optimizedPlan()
    if SHUFFLES.search(plan.toString()):
        enough = int(str(plan.stats().sizeInBytes())) >= SMALL_BYTES
    else:
        enough = df.rdd.getNumPartitions() >= target
    if enough:
        return df
    return df.repartition(target)
