"""One JSON object per reply, raw ids as written, histogram bounds, instants and input folders."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docsift.operators.events import snapshot_asof
from docsift.operators.verdicts import confidence_bucket
from docsift.plans import corpus_reports, verdict_reports
from docsift.plans.feed_reports import folder_snapshot_asof
from docsift.plans.folder_triage import sort_folder
from docsift.session import run_dir, spread
from docsift.sinks.results import write_partitioned

VERDICT = '{"category_id": %s, "confidence": 0.5, "explanation": "x"}'


def test_confidence_beyond_integers(spark):
    rows = spark.createDataFrame([(3e9,), (-3e9,), (0.35,)], "c double")
    assert [r[0] for r in rows.select(confidence_bucket(F.col("c"))).collect()] == [10, 0, 3]


def test_snapshot_does_not_depend_on_the_session_zone(spark, tmp_path):
    at = dt.datetime(2026, 4, 1, 2, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame([(1, "p", "created", at, at, 1)], "event_id long, path string, event_type string, "
                                   "event_time timestamp, ingest_time timestamp, size long")
    events.write.parquet(str(tmp_path / "file_events.parquet"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert folder_snapshot_asof(spark, str(tmp_path)).count() == 0
        assert snapshot_asof(events, "2026-04-01 02:00:00+00:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("base", ["", "/sorted", "/a/b"])
def test_copies_never_go_into_the_input_folder(spark, tmp_path, base):
    for scheme in ("", "file:"):
        with pytest.raises(ValueError, match="input folder"):
            sort_folder(spark, str(tmp_path), f"{scheme}{tmp_path}{base}", None)
    assert not list(tmp_path.iterdir())


def test_a_dominant_category_gets_several_files(spark):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit("hot").alias("category"))
    out = run_dir(spark, "dominant")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, out)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(spark.read.parquet(out).inputFiles()) > 1


def test_spreading_a_join_starts_no_job(spark):
    joined = spark.range(100).join(spark.range(100).hint("merge"), "id")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("spread", "")
    try:
        assert "Repartition" in spread(joined)._jdf.queryExecution().optimizedPlan().toString()
        assert not tracker.getJobIdsForGroup("spread")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_calibrated_confidence_is_the_best_rising_function(spark, sf001):
    rows = sorted(map(tuple, verdict_reports.calibrate_confidence(spark, sf001).collect()))
    # Merge neighbours until the shares rise.
    blocks = []
    for _, verdicts, confirmed, _ in rows:
        blocks.append([verdicts, confirmed, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    wanted = [confirmed / verdicts for verdicts, confirmed, size in blocks for _ in range(size)]
    assert len(rows) > 5
    assert all(abs(row[3] - value) < 1e-9 for row, value in zip(rows, wanted))


def test_proposed_categories_cover_the_catch_all(spark, sf001):
    rows = corpus_reports.propose_categories(spark, sf001).collect()
    assert rows and all(r.documents > 1 and r.name == "_".join(r.terms[:3]) for r in rows)
    assert len({r.name for r in rows}) == len(rows)
