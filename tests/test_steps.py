"""Side tables and state the jobs keep: quarantines, versions, resumable runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docsift.operators import verdicts as V
from docsift.plans import text_jobs, unit_reports, verdict_reports
from docsift.tables import read_table


def test_validate_units_writes_dedup_and_quarantine(spark, odd, scratch):
    unit_reports.validate_units(spark, odd, out=scratch).count()
    units = spark.read.parquet(os.path.join(scratch, "units"))
    raw = read_table(spark, odd, "doc_units")
    assert units.count() == raw.distinct().count()
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert quarantine.count() == units.where(F.col("pos").isNull() | F.col("error").isNotNull()).count()


def test_normalize_lexicon_quarantines_every_dropped_row(spark, odd, scratch):
    clean = text_jobs.normalize_lexicon(spark, odd, out=scratch)
    dropped = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert dropped.where(F.col("reason").isNull()).count() == 0
    raw = read_table(spark, odd, "lexicon").count()
    kept_rows = raw - dropped.count()
    assert clean.count() <= kept_rows
    assert {r["reason"] for r in dropped.collect()} <= {
        "null_term", "empty_term", "null_weight", "unknown_category"}


def test_split_rejects_writes_two_disjoint_tables(spark, odd, scratch):
    sides = verdict_reports.split_rejects(spark, odd, out=scratch)
    acc = spark.read.parquet(os.path.join(scratch, "accepted"))
    rej = spark.read.parquet(os.path.join(scratch, "rejected"))
    files = read_table(spark, odd, "verdict_log").select("file_id").distinct().count()
    assert acc.count() + rej.count() == files == sides.count()
    assert acc.join(rej, "file_id").count() == 0


def test_upsert_is_idempotent_and_order_free(spark, odd, scratch):
    log = read_table(spark, odd, "verdict_log")
    early, late = log.where(F.col("run_id") <= 6), log.where(F.col("run_id") > 6)
    once = V.upsert_latest(None, log).drop("run_ids")
    twice = verdict_reports.upsert_latest_verdicts(spark, odd, table=scratch)
    twice = verdict_reports.upsert_latest_verdicts(spark, odd, table=scratch)
    forward = V.upsert_latest(V.upsert_latest(None, early), late).drop("run_ids")
    backward = V.upsert_latest(V.upsert_latest(None, late), early).drop("run_ids")
    rows = [sorted(map(tuple, d.collect())) for d in (once, twice, forward, backward)]
    assert rows[0] == rows[1] == rows[2] == rows[3]
    assert sorted(os.listdir(scratch))[:2] == ["v=1", "v=2"]
