"""Reports and bookkeeping jobs over the log of earlier triage runs.

Each job reads the tables it needs from a folder of Parquet tables and
returns a DataFrame. The latest verdict of a file is the row of its highest
run_id; copies of a (file, run) row are identical. The SQL constants state
the same results for DuckDB over the same tables, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.functions import paths as P
from docsift.operators import events as E
from docsift.operators import verdicts as V
from docsift.session import run_dir
from docsift.sinks import results as RS
from docsift.sinks import versions as VS
from docsift.tables import read_table

SORTED_BASE = "/sorted"
REVIEW_SIZE = 20


def _latest(spark: SparkSession, root: str,
            columns=("run_id", "category_id", "confidence", "status")) -> DataFrame:
    """Latest verdict per file, carrying only the columns a report needs.

    The reduction is a max over a struct, which Parquet pruning cannot see
    into, so the struct is kept to the needed columns.
    """
    log = read_table(spark, root, "verdict_log").select("file_id", *columns)
    return V.latest_verdicts(log, columns)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files per category in the latest verdicts, fallbacks apart, mean confidence of ok files."""
    latest = _latest(spark, root)
    counts = latest.groupBy("category_id").agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("files"),
        F.count(F.when(F.col("status").isin(*V.FALLBACKS), 1)).alias("fallbacks"),
        F.avg(F.when(F.col("status") == "ok", F.col("confidence"))).alias("mean_confidence"))
    taxonomy = read_table(spark, root, "taxonomy").select("category_id", "category")
    return (taxonomy.join(counts, "category_id", "left")
            .select("category_id", "category",
                    F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                    F.coalesce("fallbacks", F.lit(0)).cast("long").alias("fallbacks"),
                    "mean_confidence"))


CATEGORY_COUNTS_SQL = """
WITH latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1)
SELECT t.category_id, t.category,
       CAST(count(*) FILTER (WHERE l.status = 'ok') AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE l.status IN ('empty', 'model_error')) AS BIGINT) AS fallbacks,
       avg(l.confidence) FILTER (WHERE l.status = 'ok') AS mean_confidence
FROM taxonomy t LEFT JOIN latest l ON l.category_id = t.category_id
GROUP BY t.category_id, t.category
"""


def confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Latest ok verdicts per category and confidence tenth (0..10)."""
    latest = _latest(spark, root).where(
        (F.col("status") == "ok") & F.col("confidence").isNotNull())
    return (latest.select("category_id", V.confidence_bucket(F.col("confidence")).alias("bucket"))
            .groupBy("category_id", "bucket").agg(F.count(F.lit(1)).alias("files")))


CONFIDENCE_HISTOGRAM_SQL = """
WITH latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1)
SELECT category_id,
       CAST(greatest(0, least(10, floor(confidence * 10))) AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS files
FROM latest WHERE status = 'ok' AND confidence IS NOT NULL
GROUP BY 1, 2
"""


def _accepted_files(spark: SparkSession, root: str) -> DataFrame:
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    return V.accepted(_latest(spark, root), read_table(spark, root, "taxonomy")).join(files, "file_id")


def destination_path(spark: SparkSession, root: str, base: str = SORTED_BASE) -> DataFrame:
    """Where each accepted file is copied: base/category/file name."""
    return V.with_destination(_accepted_files(spark, root), base).select("file_id", "destination")


DESTINATION_PATH_SQL = """
WITH latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1)
SELECT l.file_id,
       '/sorted/' || t.category || '/' || regexp_extract(f.path, '[^/]*$', 0) AS destination
FROM latest l JOIN doc_files f USING (file_id) JOIN taxonomy t USING (category_id)
WHERE l.status IN ('ok', 'empty', 'model_error') AND l.category_id BETWEEN 1 AND 4
"""


def destination_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Destinations shared by several accepted files, and the winning path."""
    rows = V.with_destination(_accepted_files(spark, root))
    return V.destination_winners(rows).where(F.col("files") > 1).select(
        "destination", F.col("files").cast("long"), "winner")


DESTINATION_COLLISIONS_SQL = """
WITH latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
dest AS (
  SELECT t.category || '/' || regexp_extract(f.path, '[^/]*$', 0) AS destination, f.path
  FROM latest l JOIN doc_files f USING (file_id) JOIN taxonomy t USING (category_id)
  WHERE l.status IN ('ok', 'empty', 'model_error') AND l.category_id BETWEEN 1 AND 4)
SELECT destination, CAST(count(*) AS BIGINT) AS files, max(path COLLATE "C") AS winner
FROM dest GROUP BY destination HAVING count(*) > 1
"""


def low_confidence_review(spark: SparkSession, root: str, k: int = REVIEW_SIZE) -> DataFrame:
    """Per category, the k accepted files with the lowest confidence."""
    latest = _latest(spark, root).where(
        (F.col("status") == "ok") & F.col("confidence").isNotNull())
    return V.lowest_confidence(latest, k).select(
        "category_id", F.col("rank").cast("int"), "file_id", "confidence")


LOW_CONFIDENCE_REVIEW_SQL = """
WITH latest AS (
  SELECT * FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
ranked AS (
  SELECT category_id, file_id, confidence,
         row_number() OVER (PARTITION BY category_id ORDER BY confidence, file_id) AS rank
  FROM latest WHERE status = 'ok' AND confidence IS NOT NULL)
SELECT category_id, CAST(rank AS INTEGER) AS rank, file_id, confidence
FROM ranked WHERE rank <= 20
"""


def split_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each file's latest verdict on the accepted or the rejected side.

    The two sides are written as separate tables, ``out/accepted`` and
    ``out/rejected``, from one stored split, so every file lands in exactly
    one of them.
    """
    out = out or run_dir(spark, "split")
    sides = RS.store(spark, V.split_sides(_latest(spark, root, ("run_id", "status"))).select(
        "file_id", "status", "side"), f"{out}/sides")
    for side in ("accepted", "rejected"):
        RS.write_table(sides.where(F.col("side") == side), f"{out}/{side}")
    return sides


SPLIT_REJECTS_SQL = """
SELECT file_id, status,
       CASE WHEN status IN ('ok', 'empty', 'model_error') THEN 'accepted' ELSE 'rejected' END AS side
FROM verdict_log
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1
"""


def stale_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies from earlier runs in a folder other than the file's current category."""
    files = read_table(spark, root, "doc_files").select(
        "file_id", P.base_name("path").alias("file"))
    stale = V.stale_pairs(read_table(spark, root, "verdict_log"))
    return stale.join(files, "file_id").select(
        "file_id", "file", "category_id", F.col("last_run").cast("int"))


STALE_COPIES_SQL = """
WITH copied AS (
  SELECT file_id, category_id, max(run_id) AS last_run FROM verdict_log
  WHERE status IN ('ok', 'empty', 'model_error') AND category_id BETWEEN 1 AND 4
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY last_run DESC) AS r FROM copied)
SELECT r.file_id, regexp_extract(f.path, '[^/]*$', 0) AS file, r.category_id,
       CAST(r.last_run AS INTEGER) AS last_run
FROM ranked r JOIN doc_files f USING (file_id) WHERE r.r > 1
"""


def status_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Counts of latest outcome per file suffix; files never run are not_run."""
    files = read_table(spark, root, "doc_files").select(
        "file_id", F.coalesce(P.suffix("path"), F.lit("none")).alias("ext"))
    latest = _latest(spark, root, ("run_id", "status")).select("file_id", "status")
    return (files.join(latest, "file_id", "left")
            .select("ext", F.coalesce("status", F.lit("not_run")).alias("status"))
            .groupBy("ext", "status").agg(F.count(F.lit(1)).alias("files")))


STATUS_BY_FORMAT_SQL = """
WITH latest AS (
  SELECT file_id, status FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
named AS (
  SELECT file_id, regexp_extract(path, '[^/]*$', 0) AS file FROM doc_files)
SELECT coalesce(CASE WHEN regexp_matches(file, '^(?s).+\\.[^.]*$')
                     THEN lower(regexp_extract(file, '^(?s).+(\\.[^.]*)$', 1)) END, 'none') AS ext,
       coalesce(l.status, 'not_run') AS status, CAST(count(*) AS BIGINT) AS files
FROM named n LEFT JOIN latest l USING (file_id)
GROUP BY 1, 2
"""


def upsert_latest_verdicts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the run log into the current-verdict table at ``table``.

    The table is versioned: the merge reads the last committed version and
    writes the next one. Merging the same log again, or logs in any order,
    gives the same rows. Without ``table`` the log is merged into a new,
    empty table.
    """
    table = table or run_dir(spark, "current-verdicts")
    previous = VS.latest(spark, table)
    current = spark.read.parquet(previous) if previous else None
    merged = V.upsert_latest(current, read_table(spark, root, "verdict_log"))
    written = VS.write_next(spark, merged, table)
    return spark.read.parquet(written).drop("run_ids")


UPSERT_LATEST_VERDICTS_SQL = """
WITH runs AS (SELECT file_id, CAST(count(DISTINCT run_id) AS BIGINT) AS runs
              FROM verdict_log GROUP BY file_id)
SELECT v.file_id, v.run_id, v.category_id, v.confidence, v.explanation, v.status,
       v.logged_at, r.runs
FROM verdict_log v JOIN runs r USING (file_id)
QUALIFY row_number() OVER (PARTITION BY v.file_id ORDER BY v.run_id DESC) = 1
"""


def verdict_flips(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive accepted runs of a file that disagree on its category."""
    return V.category_flips(read_table(spark, root, "verdict_log"))


VERDICT_FLIPS_SQL = """
WITH runs AS (
  SELECT DISTINCT file_id, run_id, category_id FROM verdict_log
  WHERE status IN ('ok', 'empty', 'model_error') AND category_id BETWEEN 1 AND 4),
paired AS (
  SELECT file_id, lag(run_id) OVER w AS from_run, run_id AS to_run,
         lag(category_id) OVER w AS from_category_id, category_id AS to_category_id
  FROM runs WINDOW w AS (PARTITION BY file_id ORDER BY run_id))
SELECT file_id, CAST(from_run AS INTEGER) AS from_run, CAST(to_run AS INTEGER) AS to_run,
       from_category_id, to_category_id
FROM paired WHERE from_run IS NOT NULL AND from_category_id <> to_category_id
"""


def lookup_category(spark: SparkSession, root: str) -> DataFrame:
    """Every logged verdict with its category name; unknown ids are rejected."""
    log = read_table(spark, root, "verdict_log").select(
        "file_id", "run_id", "category_id", "status")
    return V.lookup_category(log, read_table(spark, root, "taxonomy")).select(
        "file_id", "run_id", "category_id", "category", "status")


LOOKUP_CATEGORY_SQL = """
SELECT v.file_id, v.run_id, v.category_id, t.category,
       CASE WHEN t.category IS NULL THEN 'invalid_category' ELSE v.status END AS status
FROM verdict_log v LEFT JOIN taxonomy t USING (category_id)
"""


def resume_unfinished_triage(spark: SparkSession, root: str,
                             committed: DataFrame | None = None) -> DataFrame:
    """Listed PDF and Word files never logged, or whose latest run should be retried.

    ``committed`` holds (file_id, status) outcomes that a run after the log
    has already committed (see ``docsift.plans.triage.triage_in_batches``);
    they count as the newest run, so finished files are never redone.
    """
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    listed = files.where(P.suffix("path").isin(*P.FOLDER_SUFFIXES))
    latest = _latest(spark, root, ("run_id", "status")).select("file_id", "status")
    if committed is not None:
        newer = committed.select("file_id", "status")
        latest = latest.join(newer, "file_id", "left_anti").unionByName(newer)
    return V.unfinished(listed, latest).select("file_id", "path", "reason")


RESUME_UNFINISHED_TRIAGE_SQL = """
WITH latest AS (
  SELECT file_id, status FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
listed AS (
  SELECT file_id, path FROM doc_files
  WHERE lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '^(?s).+(\\.[^.]*)$', 1))
        IN ('.pdf', '.docx', '.doc'))
SELECT f.file_id, f.path,
       CASE WHEN l.file_id IS NULL THEN 'never_run' ELSE 'retry' END AS reason
FROM listed f LEFT JOIN latest l USING (file_id)
WHERE l.file_id IS NULL OR l.status IN ('model_error', 'missing')
"""


def retriage_modified_files(spark: SparkSession, root: str) -> DataFrame:
    """Files changed in the inbox after their latest logged verdict."""
    latest = _latest(spark, root, ("run_id", "logged_at")).select("file_id", "logged_at")
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    changes = E.latest_change(E.dedup_events(read_table(spark, root, "file_events")))
    return (latest.join(files, "file_id").join(changes, "path")
            .where(F.col("changed_at") > F.col("logged_at"))
            .select("file_id", "path", "logged_at", "changed_at"))


RETRIAGE_MODIFIED_FILES_SQL = """
WITH latest AS (
  SELECT file_id, logged_at FROM verdict_log
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY run_id DESC) = 1),
changes AS (
  SELECT path, max(event_time) AS changed_at FROM file_events
  WHERE event_type IN ('created', 'modified') GROUP BY path)
SELECT l.file_id, f.path, l.logged_at, c.changed_at
FROM latest l JOIN doc_files f USING (file_id) JOIN changes c ON c.path = f.path
WHERE c.changed_at > l.logged_at
"""


def calibrate_confidence(spark: SparkSession, root: str) -> DataFrame:
    """For each confidence that the model reports, the fitted chance that the file's next verdict agrees.

    The fit is an isotonic regression over one weighted point per confidence.
    """
    from pyspark.ml.regression import IsotonicRegression

    log = read_table(spark, root, "verdict_log").where("status = 'ok' and category_id is not null")
    later = Window.partitionBy("file_id").orderBy("run_id")
    judged = (log.select("file_id", "run_id", "category_id", "confidence").distinct()
              .withColumn("next", F.lead("category_id").over(later))
              .where("next is not null and confidence is not null and not isnan(confidence)"))
    points = judged.groupBy("confidence").agg(
        F.count("*").alias("verdicts"), F.count_if(F.col("next") == F.col("category_id")).alias("confirmed"))
    points = RS.store(spark, points.withColumn("share", F.col("confirmed") / F.col("verdicts"))
                      .withColumn("weight", F.col("verdicts").cast("double")), run_dir(spark, "confidences"))
    if points.isEmpty():
        return points.select("confidence", "verdicts", "confirmed", F.col("share").alias("calibrated"))
    fitted = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="weight", predictionCol="calibrated").fit(points)
    return fitted.transform(points).select("confidence", "verdicts", "confirmed", "calibrated")
