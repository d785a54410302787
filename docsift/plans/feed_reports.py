"""Batch jobs over the inbox change feed.

The streaming versions of the feed jobs are in ``docsift.streaming``; these
read the feed as a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from docsift.operators import events as E
from docsift.tables import read_table

SNAPSHOT_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_events")


def dedup_file_events(spark: SparkSession, root: str) -> DataFrame:
    """The feed with each event once."""
    return E.dedup_events(_events(spark, root)).select(
        "event_id", "path", "event_type", "event_time", "ingest_time", "size")


DEDUP_FILE_EVENTS_SQL = """
SELECT DISTINCT event_id, path, event_type, event_time, ingest_time, size FROM file_events
"""


def folder_snapshot_asof(spark: SparkSession, root: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Inbox paths that existed at ``at``, by event time."""
    return E.snapshot_asof(_events(spark, root), at.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S+00:00"))


FOLDER_SNAPSHOT_ASOF_SQL = """
WITH ev AS (SELECT DISTINCT * FROM file_events
            WHERE event_time <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
SELECT path, event_time, size FROM ev
QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1
    AND event_type IN ('created', 'modified')
"""


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95, p99 delivery lag per event type, in seconds."""
    return E.lag_quantiles(_events(spark, root))


def distinct_paths_per_folder_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paths and exact distinct events per top folder."""
    return E.distinct_paths_per_folder(_events(spark, root))
