"""A standing triage of the inbox: each change of a file is triaged as it arrives.

The change feed is read as a stream whose state holds one row per path, its current
event. Each micro-batch triages only the paths whose state it touched and writes
their outcomes to the update log of ``docsift.streaming.inbox``. A deleted path is
marked there and leaves the stored results when the log is folded into a snapshot,
which happens every few batches and at the end of a run. Files that were not
triaged stand in a quarantine table beside the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import events as E
from docsift.operators import extract as X
from docsift.operators import triage as TR
from docsift.plans.decode import ALL_SUFFIXES
from docsift.plans.triage import _BOUNDED, _EXT, _LEXICON
from docsift.functions import text as T
from docsift.session import run_dir
from docsift.sinks import results as RS
from docsift.sinks import versions as VS
from docsift.streaming import inbox
from docsift.tables import read_table

KEYS = ["path"]
OUTCOME = "path string, live boolean, file_id long, category_id long, category string, confidence double, status string"
QUARANTINED = ("missing", "unsupported", "unreadable")
#: Micro-batches between two snapshots.
COMPACT_EVERY = 10


def current_events(events: DataFrame) -> DataFrame:
    """``path, live``: whether the path's last event, by event time and then id, left a file.

    Repeated and late deliveries don't change a maximum, so the state of a stream is
    one row per path and needs no list of event ids.
    """
    last = F.max(F.struct("event_time", "event_id", "event_type"))
    return events.groupBy("path").agg(last.alias("last")).select(
        "path", F.col("last.event_type").isin(*E.LIVE_TYPES).alias("live"))


def triage_paths_now(spark: SparkSession, root: str, paths: DataFrame, out: str) -> DataFrame:
    """The outcome of every path of ``paths``, scans and images read from the recorded OCR answers.

    Only the units and answers of these files are read past the join.
    """
    listed = read_table(spark, root, "doc_files").select("file_id", "path").join(paths, "path", "left_semi")
    files = RS.store(spark, listed.groupBy("path").agg(F.max("file_id").alias("file_id")), f"{out}/files")

    def of_files(name: str) -> DataFrame:
        return read_table(spark, root, name).join(files.select("file_id"), "file_id", "left_semi")

    extracted = X.extraction(files, of_files("doc_units"), suffixes=ALL_SUFFIXES)
    texts = RS.store(spark, X.merge_ocr(extracted, X.recorded_ocr(of_files("ocr_results"))), f"{out}/texts")
    outcomes = TR.lexicon_outcomes(texts, read_table(spark, root, "lexicon"), read_table(spark, root, "taxonomy"))
    found = paths.join(files, "path", "left").join(outcomes, "file_id", "left")
    status = F.when(F.col("file_id").isNull(), "missing").otherwise(F.coalesce("status", F.lit("unsupported")))
    return found.select("path", F.lit(True).alias("live"), "file_id", "category_id", "category", "confidence", status.alias("status"))


def _writer(spark: SparkSession, root: str, out: str, compact_every: int):
    def fold(upto: int) -> None:
        snapshot = inbox.compact_updates(spark, out, KEYS, upto, keep="live")
        if snapshot:
            rejected = spark.read.parquet(snapshot).where(F.col("status").isin(*QUARANTINED))
            VS.write_next(spark, rejected, f"{out}/_quarantine", version=upto)

    def write(batch: DataFrame, batch_id: int) -> None:
        work = run_dir(spark, f"inbox-batch-{batch_id}")
        changed = RS.store(spark, batch, f"{work}/changed")
        outcomes = triage_paths_now(spark, root, changed.where("live").select("path"), work)
        gone = changed.where("not live").select("path", "live", *(
            F.lit(None).cast(kind).alias(name) for name, kind in (field.split() for field in OUTCOME.split(", ")[2:])))
        outcomes.union(gone).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if batch_id % compact_every == 0:
            fold(batch_id)
    return write, fold


def triage_inbox_stream(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                        compact_every: int = COMPACT_EVERY, max_files_per_trigger: int | None = None) -> DataFrame:
    """One outcome per file that exists in the inbox, kept up to date from the change feed.

    Reads what has arrived since the last run with the same ``checkpoint`` and ends.
    A batch that is run again after a stop replaces its own outcomes.
    """
    folder = run_dir(spark, "inbox-triage")
    out = out or f"{folder}/results"
    if spark.conf.get(inbox.STATE_PROVIDER, None) in (None, ""):
        spark.conf.set(inbox.STATE_PROVIDER, inbox.ROCKSDB)
    write, fold = _writer(spark, root, out, compact_every)
    changes = current_events(inbox.read_stream(spark, root, "file_events", max_files_per_trigger))
    query = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint or f"{folder}/checkpoint")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    batches = inbox._batch_ids(spark, out)
    if batches and batches[-1] % compact_every:
        fold(batches[-1])
    snapshot = VS.latest(spark, inbox._snapshots(out))
    results = spark.read.parquet(snapshot) if snapshot else spark.createDataFrame([], OUTCOME)
    return results.select("path", "file_id", "category_id", "category", "confidence", "status")


TRIAGE_INBOX_STREAM_SQL = f"""
WITH {_BOUNDED},
current AS (
  SELECT path FROM (SELECT DISTINCT * FROM file_events)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1
          AND event_type IN ('created', 'modified')),
held AS (SELECT path, max(file_id) AS file_id FROM doc_files GROUP BY path),
facts AS (
  SELECT file_id, bool_or(pos IS NULL) AS err,
         bool_or(pos IS NOT NULL AND coalesce(regexp_matches(text, '{T.NON_WS}'), false)) AS has_text
  FROM doc_units GROUP BY file_id),
files AS (
  SELECT path, file_id, {_EXT} AS ext FROM current LEFT JOIN held USING (path)),
read AS (
  SELECT f.*,
         CASE WHEN f.file_id IS NULL THEN 'missing'
              WHEN ext NOT IN ('.pdf', '.docx', '.doc', '.png', '.jpg') THEN 'unsupported'
              WHEN coalesce(err, false) OR (ext = '.pdf' AND u.file_id IS NULL) THEN 'unreadable'
              WHEN (ext IN ('.png', '.jpg') OR (ext = '.pdf' AND NOT has_text)) AND NOT coalesce(rendered, false) THEN 'unreadable'
              END AS reject,
         CASE WHEN ext IN ('.png', '.jpg') OR (ext = '.pdf' AND NOT has_text) THEN coalesce(o.text, '')
              WHEN ext = '.pdf' THEN coalesce(p.text, '') ELSE coalesce(w.text, '') END AS text
  FROM files f LEFT JOIN facts u USING (file_id) LEFT JOIN ocr_results o USING (file_id)
  LEFT JOIN pdf_text p USING (file_id) LEFT JOIN word_text w USING (file_id)),
texts AS (SELECT DISTINCT file_id AS doc_id, text FROM read WHERE reject IS NULL),
{_LEXICON}
SELECT r.path, r.file_id, v.category_id, t.category, v.confidence, coalesce(r.reject, v.status) AS status
FROM read r LEFT JOIN verdicts v ON v.doc_id = r.file_id AND r.reject IS NULL LEFT JOIN taxonomy t USING (category_id)
"""
