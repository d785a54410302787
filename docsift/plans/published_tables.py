"""Jobs that publish what was sorted: the copied files, the result table of each run, a catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.operators import classify as C
from docsift.operators import verdicts as V
from docsift.plans.corpus_reports import document_keywords
from docsift.plans.triage import copy_accepted, write_results
from docsift.session import run_dir
from docsift.sinks import csv as CSV
from docsift.sinks import results as RS
from docsift.sinks import versions as VS
from docsift.sinks.copies import read_store
from docsift.tables import read_table


def sorted_store_index(spark: SparkSession, root: str, base: str | None = None, out: str | None = None) -> DataFrame:
    """Copy the accepted files into a new store, then index what lies there.

    Names, sizes, digests and times are read back from the store; only where a copy
    came from is looked up in the manifest. A file time that the original lacks is
    null. The index is written to ``out`` as CSV with a header.
    """
    base, out = base or run_dir(spark, "sorted"), out or run_dir(spark, "store-index")
    manifest = copy_accepted(spark, root, base)
    names = sorted(C.taxonomy_names(read_table(spark, root, "taxonomy")).values())
    found = RS.store(spark, read_store(spark, base, names), f"{out}/files")
    origins = manifest.select("category", F.substring_index("destination", "/", -1).alias("file"), F.col("path").alias("source"),
                              F.col("modification_time").isNotNull().alias("timed"))
    index = found.join(origins, ["category", "file"], "left").select(
        "category", "file", "source", "length", "sha256",
        F.when(F.col("timed"), F.date_trunc("second", "modified")).alias("modified"))
    CSV.write_csv(index, f"{out}/csv")
    return index


def publish_run(spark: SparkSession, run: DataFrame, path: str, version: int) -> dict[str, int]:
    """Publish the result table after one more run, and count what changed.

    ``run`` holds one row ``(file_id, category_id, accepted)`` for each file of the
    run. Its accepted files replace their earlier rows, the others leave the table,
    and files that the run doesn't name stay. The new version is complete before readers see it,
    and earlier ones stay readable.
    """
    before = VS.latest(spark, path, below=version)
    old = spark.read.parquet(before) if before else spark.createDataFrame([], "file_id long, category_id long")
    kept = old.join(run.select("file_id"), "file_id", "left_anti")
    VS.write_next(spark, kept.union(run.where("accepted").select("file_id", "category_id")), path, version=version)
    met = run.join(old.withColumnRenamed("category_id", "earlier"), "file_id", "left")
    added, removed, moved = met.selectExpr(
        "count_if(accepted and earlier is null)", "count_if(not accepted and earlier is not null)",
        "count_if(accepted and category_id <> earlier)").first()
    same = old.count() - removed - moved
    return {"run_id": version, "files": added + moved + same, "added": added, "removed": removed, "moved": moved, "same": same}


def publish_run_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the result table anew for every run of the log, and report what each run changed.

    Runs that ``path`` already has as versions are written again with the same rows.
    """
    path = path or run_dir(spark, "published-results")
    log = read_table(spark, root, "verdict_log").select("file_id", "run_id", "category_id", "status").distinct()
    accepted = F.col("status").isin(*V.ACCEPTED) & F.coalesce(F.col("category_id").between(1, 4), F.lit(False))
    log = RS.store(spark, log.select("file_id", "run_id", "category_id", accepted.alias("accepted")), run_dir(spark, "runs"))
    runs = sorted(row.run_id for row in log.select("run_id").distinct().collect())
    changes = [publish_run(spark, log.where(F.col("run_id") == run), path, run) for run in runs]
    columns = "run_id int, files long, added long, removed long, moved long, same long"
    return spark.createDataFrame([tuple(change.values()) for change in changes], columns)


PUBLISH_RUN_VERSIONS_SQL = """
WITH log AS (
  SELECT DISTINCT file_id, run_id,
         CASE WHEN status IN ('ok', 'empty', 'model_error') AND category_id BETWEEN 1 AND 4 THEN category_id END AS category_id
  FROM verdict_log),
runs AS (SELECT DISTINCT run_id FROM log),
held AS (
  SELECT r.run_id, l.file_id, l.category_id FROM runs r JOIN log l ON l.run_id <= r.run_id
  QUALIFY row_number() OVER (PARTITION BY r.run_id, l.file_id ORDER BY l.run_id DESC) = 1),
steps AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS earlier FROM runs)
SELECT s.run_id, CAST(count(n.category_id) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE n.category_id IS NOT NULL AND o.category_id IS NULL) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE n.category_id IS NULL AND o.category_id IS NOT NULL) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE n.category_id <> o.category_id) AS BIGINT) AS moved,
       CAST(count(*) FILTER (WHERE n.category_id = o.category_id) AS BIGINT) AS same
FROM steps s JOIN held n ON n.run_id = s.run_id
LEFT JOIN held o ON o.run_id = s.earlier AND o.file_id = n.file_id
GROUP BY s.run_id
"""


def export_catalogue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the accepted files with their verdicts and keywords as CSV, and return what a reader gets.

    A rerun with the same ``out`` replaces the catalogue. Empty texts come back as null.
    """
    out = out or run_dir(spark, "catalogue")
    words = document_keywords(spark, root).groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("terms"))
    rows = write_results(spark, root).join(words, "file_id", "left").select(
        "file_id", "file", "category", "classification.confidence", "classification.explanation",
        F.array_join("terms.term", " ").alias("keywords"))
    CSV.write_csv(rows, out)
    return CSV.read_csv(spark, out, rows.schema)
