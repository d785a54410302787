"""Structured Streaming jobs over the inbox change feed and the model-call log.

Each job reads its table as a stream, keeps its state in the query's
checkpoint (so a restart resumes from the last committed micro-batch,
neither losing nor repeating input) and emits updated aggregate rows in
``update`` mode. A ``foreachBatch`` writer stores each micro-batch's
updates in its own ``batch_id=N`` folder, overwriting that folder if the
batch is replayed after a failure; the current result is, per key, the row
of the latest batch. Every few batches the log is folded into a snapshot,
so reading the current result costs one snapshot and the batches after it.
No watermark is set: late rows are never dropped.

Dropping repeated deliveries by event_id keeps every seen id in the state
store; the RocksDB provider keeps that state on local disk of the
executors, spread over the shuffle partitions, and backs it up to the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import events as E
from docsift.operators import replies as R
from docsift.session import run_dir
from docsift.sinks import versions as VS
from docsift.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Micro-batches between two snapshots of the update log.
COMPACT_EVERY = 50


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the folder read as a stream of its Parquet files."""
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, table_path(root, name)):
        return reader.parquet(table_path(root, name))
    # A table stored as one file: stream the folder, keeping only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def _update_writer(out: str, keys: list[str], compact_every: int | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_updates(batch.sparkSession, out, keys, upto=batch_id)
    return write


def run_updates(updates: DataFrame, out: str, checkpoint: str, keys: list[str],
                available_now: bool = True, compact_every: int | None = COMPACT_EVERY):
    """Start the query writing update rows per micro-batch under ``out``.

    Every ``compact_every`` batches, the current rows are folded into a
    snapshot, so readers never scan more than that many batch folders plus
    one snapshot, however long the query has run.
    """
    spark = updates.sparkSession
    if spark.conf.get(STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_update_writer(out, keys, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _snapshots(out: str) -> str:
    # A folder name starting with "_" is skipped when Spark lists the batches.
    return f"{out.rstrip('/')}/_snapshots"


def _batch_ids(spark: SparkSession, out: str) -> list[int]:
    fs, hpath = VS._fs(spark, out)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id=") and name[9:].isdigit():
            if VS.committed(spark, f"{out.rstrip('/')}/{name}"):
                ids.append(int(name[9:]))
    return sorted(ids)


def _stored_updates(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame | None:
    """Update rows with their batch_id: the last snapshot, then later batches."""
    snaps = [v for v in VS.versions(spark, _snapshots(out)) if upto is None or v <= upto]
    batches = [b for b in _batch_ids(spark, out) if upto is None or b <= upto]
    base = None
    if snaps:
        base = spark.read.parquet(f"{_snapshots(out)}/v={snaps[-1]}").withColumn(
            "batch_id", F.lit(snaps[-1]))
        batches = [b for b in batches if b > snaps[-1]]
    if not batches:
        return base
    # Batch folders past the snapshot only; partition pruning skips the rest.
    later = spark.read.parquet(out).where(F.col("batch_id").isin(*batches))
    return later if base is None else base.unionByName(later)


def _latest_per_key(stored: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, out: str, keys: list[str],
                    upto: int | None = None, keep: str = "true") -> str | None:
    """Fold the update log up to batch ``upto`` (default: the last) into a snapshot.

    The snapshot is a new committed version named after that batch; batch
    folders stay in place, and readers use the snapshot instead of them.
    Keys whose current row doesn't meet ``keep`` leave the table.
    Rerunning it for the same batch rewrites the same snapshot.
    """
    ids = [b for b in _batch_ids(spark, out) if upto is None or b <= upto]
    stored = _stored_updates(spark, out, upto)
    if not ids or stored is None:
        return None
    target = f"{_snapshots(out)}/v={ids[-1]}"
    _latest_per_key(stored, keys).where(keep).write.mode("overwrite").parquet(target)
    return target


def current_rows(spark: SparkSession, out: str, keys: list[str], schema) -> DataFrame:
    """Per key, the row of the latest micro-batch that updated it."""
    stored = _stored_updates(spark, out)
    if stored is None:
        return spark.createDataFrame([], schema)
    return _latest_per_key(stored, keys)


def _run(spark: SparkSession, updates: DataFrame, name: str, keys: list[str],
         out: str | None, checkpoint: str | None) -> DataFrame:
    folder = run_dir(spark, name)
    out = out or f"{folder}/updates"
    checkpoint = checkpoint or f"{folder}/checkpoint"
    query = run_updates(updates, out, checkpoint, keys)
    query.awaitTermination()
    return current_rows(spark, out, keys, updates.schema)


def path_state_updates(events: DataFrame) -> DataFrame:
    """Streaming per-path state: last event and number of distinct events."""
    return E.current_paths(E.dedup_events(events))


def watch_inbox_stream(spark: SparkSession, root: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Paths that currently exist, from the change feed read as a stream."""
    updates = path_state_updates(read_stream(spark, root, "file_events"))
    current = _run(spark, updates, "inbox-paths", ["path"], out, checkpoint)
    return E.live_paths(current).select("path", "last_event_type", "last_event_time", "size",
                                        F.col("events").cast("long"))


WATCH_INBOX_STREAM_SQL = """
WITH ev AS (SELECT DISTINCT * FROM file_events),
last AS (
  SELECT path, event_type AS last_event_type, event_time AS last_event_time, size,
         CAST(count(*) OVER (PARTITION BY path) AS BIGINT) AS events
  FROM ev
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1)
SELECT * FROM last WHERE last_event_type IN ('created', 'modified')
"""


def daily_arrival_updates(events: DataFrame) -> DataFrame:
    deduped = E.dedup_events(events)
    return (deduped.groupBy(F.window("event_time", "1 day").start.alias("window_start"),
                            "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(E.is_late(), 1)).alias("late_events")))


def daily_arrivals_windowed(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Events per UTC day and type by event time, late arrivals included."""
    updates = daily_arrival_updates(read_stream(spark, root, "file_events"))
    return _run(spark, updates, "daily-arrivals", ["window_start", "event_type"], out, checkpoint)


DAILY_ARRIVALS_WINDOWED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM file_events)
SELECT date_trunc('day', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) AS BIGINT) AS late_events
FROM ev GROUP BY 1, 2
"""


def call_health_updates(replies: DataFrame) -> DataFrame:
    flags = R.call_health(replies)
    return (flags.groupBy(F.window("replied_at", "1 hour").start.alias("window_start"), "model")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("call_error"), 1)).alias("call_errors"),
                 F.count(F.when(F.col("parse_error"), 1)).alias("parse_errors")))


def model_error_rate_hourly(spark: SparkSession, root: str, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Per UTC hour and model: attempts, failed calls, unparseable replies."""
    updates = call_health_updates(read_stream(spark, root, "model_replies"))
    return _run(spark, updates, "call-health", ["window_start", "model"], out, checkpoint)


def _parse_sql() -> str:
    from docsift.plans.reply_reports import _PARSED_CTE
    return _PARSED_CTE


MODEL_ERROR_RATE_HOURLY_SQL = f"""
WITH {_parse_sql()}
SELECT date_trunc('hour', replied_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, model,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE reply IS NULL) AS BIGINT) AS call_errors,
       CAST(count(*) FILTER (WHERE reply IS NOT NULL AND NOT parsed) AS BIGINT) AS parse_errors
FROM coerced GROUP BY 1, 2
"""
