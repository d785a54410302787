"""Bookkeeping over logged verdicts: latest run, accepted files, destinations.

A verdict log holds one row per (file, run), sometimes logged twice. Every
per-file reduction here is an aggregate that Spark combines map-side
(``max`` of a struct ordered by run), so a file with many rows never lands
whole in one task. Windows are used only over rows already reduced to a
bounded number per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions import paths as P

# Statuses whose file is copied into a category folder. The two fallbacks
# (empty, model_error) claim the catch-all category at confidence 1.0.
ACCEPTED = ("ok", "empty", "model_error")
FALLBACKS = ("empty", "model_error")
REJECTED = ("invalid_category", "unreadable", "unsupported", "missing")
# Statuses worth another attempt after a stop.
RETRYABLE = ("model_error", "missing")

VERDICT_COLUMNS = ("run_id", "category_id", "confidence", "explanation", "status", "logged_at")


def latest_verdicts(log: DataFrame, columns=VERDICT_COLUMNS) -> DataFrame:
    """One row per file: the row of its highest run_id.

    Rows sharing (file_id, run_id) are copies, so the maximum of a struct
    led by run_id picks the latest run and is computed with map-side
    partial aggregation.
    """
    cols = [c for c in columns if c != "run_id"]
    picked = log.groupBy("file_id").agg(
        F.max(F.struct("run_id", *cols)).alias("_v"))
    return picked.select("file_id", *[F.col(f"_v.{c}").alias(c) for c in ("run_id", *cols)])


def upsert_latest(current: DataFrame | None, log: DataFrame) -> DataFrame:
    """Merge log rows into a current-verdict table keyed by file_id.

    The stored table keeps the set of run ids seen per file, so merging the
    same log twice, or logs in any order, gives the same table; ``runs`` is
    the size of that set. Run-id sets are built from distinct (file, run)
    pairs, so they hold one entry per run, never one per logged copy.
    """
    runs = (log.select("file_id", "run_id").distinct()
            .groupBy("file_id").agg(F.collect_set("run_id").alias("run_ids")))
    fresh = latest_verdicts(log).join(runs, "file_id")
    if current is not None:
        fresh = fresh.unionByName(current.select(fresh.columns))
    cols = [c for c in VERDICT_COLUMNS if c != "run_id"]
    merged = fresh.groupBy("file_id").agg(
        F.max(F.struct("run_id", *cols)).alias("_v"),
        F.array_distinct(F.flatten(F.collect_list("run_ids"))).alias("run_ids"))
    return merged.select(
        "file_id", *[F.col(f"_v.{c}").alias(c) for c in VERDICT_COLUMNS],
        F.array_sort("run_ids").alias("run_ids"),
        F.size("run_ids").cast("long").alias("runs"))


def accepted(latest: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Latest verdicts that put a file into a folder, with the ``category`` of the taxonomy."""
    return latest.where(F.col("status").isin(*ACCEPTED)).join(category_names(taxonomy), "category_id")


def split_sides(latest: DataFrame) -> DataFrame:
    """Adds ``side``: accepted when the status copies the file, else rejected."""
    return latest.withColumn(
        "side", F.when(F.col("status").isin(*ACCEPTED), "accepted").otherwise("rejected"))


def lookup_category(verdicts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Adds the taxonomy name; an unknown or null id sets invalid_category.

    Spark broadcasts the taxonomy if its size allows.
    """
    names = taxonomy.select("category_id", F.col("category").alias("_name"))
    joined = verdicts.join(names, "category_id", "left")
    return (joined
            .withColumn("category", F.col("_name"))
            .withColumn("status", F.when(F.col("_name").isNull(), "invalid_category")
                        .otherwise(F.col("status")))
            .drop("_name"))


def with_destination(rows: DataFrame, base: str | None = None,
                     category_col: str = "category", path_col: str = "path") -> DataFrame:
    """Adds ``destination``: [base/]category/base name of the path."""
    parts = [F.col(category_col), P.base_name(path_col)]
    if base is not None:
        parts.insert(0, F.lit(base.rstrip("/")))
    return rows.withColumn("destination", F.concat_ws("/", *parts))


def destination_winners(rows: DataFrame) -> DataFrame:
    """One row per destination: the greatest path wins a shared destination."""
    return (rows.groupBy("destination")
            .agg(F.count(F.lit(1)).alias("files"), F.max("path").alias("winner")))


def category_pairs(log: DataFrame) -> DataFrame:
    """(file, category) pairs ever copied, with the last run that copied them."""
    copied = log.where(F.col("status").isin(*ACCEPTED) & F.col("category_id").between(1, 4))
    return copied.groupBy("file_id", "category_id").agg(F.max("run_id").alias("last_run"))


def stale_pairs(log: DataFrame) -> DataFrame:
    """Copied (file, category) pairs that are not the file's current category.

    The current category is the one copied by the latest accepted run. The
    window runs over pairs, at most one per category for each file.
    """
    pairs = category_pairs(log)
    w = Window.partitionBy("file_id").orderBy(F.desc("last_run"))
    return (pairs.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") > 1).drop("_rank"))


def category_flips(log: DataFrame) -> DataFrame:
    """Consecutive accepted runs of a file whose category differs.

    Copies are removed first, so the window holds one row per distinct run
    of a file.
    """
    runs = (log.where(F.col("status").isin(*ACCEPTED) & F.col("category_id").between(1, 4))
            .groupBy("file_id", "run_id").agg(F.max("category_id").alias("category_id")))
    w = Window.partitionBy("file_id").orderBy("run_id")
    return (runs
            .withColumn("from_run", F.lag("run_id").over(w))
            .withColumn("from_category_id", F.lag("category_id").over(w))
            .where(F.col("from_run").isNotNull()
                   & (F.col("from_category_id") != F.col("category_id")))
            .select("file_id", "from_run", F.col("run_id").alias("to_run"),
                    "from_category_id", F.col("category_id").alias("to_category_id")))


def confidence_bucket(confidence) -> F.Column:
    """Tenths of confidence, clamped to 0..10 (1.0 falls in 10)."""
    return F.floor(F.greatest(F.lit(0.0), F.least(F.lit(10.0), confidence * 10))).cast("int")


def lowest_confidence(latest_ok: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the k lowest-confidence files, ties by lower file_id.

    A rank filter over a window lets Spark insert a per-partition group
    limit before the shuffle, so each category sends at most k rows per
    map task however many files it holds.
    """
    w = Window.partitionBy("category_id").orderBy("confidence", "file_id")
    return (latest_ok.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def category_names(taxonomy: DataFrame) -> DataFrame:
    """(category_id, category) of a taxonomy table."""
    return taxonomy.select("category_id", "category")


def unfinished(listed: DataFrame, latest: DataFrame) -> DataFrame:
    """Listed files still to triage: never logged, or last run retryable.

    Adds ``reason``: ``never_run`` or ``retry``. Files whose latest status is
    final (ok, empty or a non-retryable reject) are done and left out.
    """
    joined = listed.join(latest.select("file_id", F.col("status").alias("_last")), "file_id", "left")
    return (joined.where(F.col("_last").isNull() | F.col("_last").isin(*RETRYABLE))
            .withColumn("reason", F.when(F.col("_last").isNull(), "never_run").otherwise("retry"))
            .drop("_last"))
