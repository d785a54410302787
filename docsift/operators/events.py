"""Operators over the inbox change feed.

A feed row is one event of one path: ``event_id, path, event_type,
event_time, ingest_time, size``. Deliveries repeat (same event_id, same
row), arrive late, and a deleted path can be created again. The state of a
path is decided by its last event in event time (ties: greatest event_id),
so every per-path reduction is a ``max`` over a struct led by those two
fields and is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.functions import paths as P

LIVE_TYPES = ("created", "modified")
LATE_AFTER_SECONDS = 3600


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id; copies of a delivery are identical.

    A stream keeps only event ids in its deduplication state. A table uses a
    plain ``distinct``, a hash aggregate with no per-key buffer.
    """
    if events.isStreaming:
        return events.dropDuplicates(["event_id"])
    return events.distinct()


def _last_event() -> Column:
    return F.max(F.struct("event_time", "event_id", "event_type", "size"))


def current_paths(events: DataFrame) -> DataFrame:
    """Per path: its last event and the number of distinct events.

    Input must already be free of repeated deliveries.
    """
    return (events.groupBy("path")
            .agg(_last_event().alias("_last"), F.count(F.lit(1)).alias("events"))
            .select("path", F.col("_last.event_type").alias("last_event_type"),
                    F.col("_last.event_time").alias("last_event_time"),
                    F.col("_last.size").alias("size"), "events"))


def live_paths(current: DataFrame) -> DataFrame:
    """Paths whose last event created or modified them."""
    return current.where(F.col("last_event_type").isin(*LIVE_TYPES))


def snapshot_asof(events: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Paths that existed at instant ``at``, judged by event time.

    The filter on event_time reaches the Parquet scan as a pushed predicate.
    """
    upto = dedup_events(events.where(F.col("event_time") <= F.lit(at).cast("timestamp")))
    current = upto.groupBy("path").agg(_last_event().alias("_last"))
    return (current.where(F.col("_last.event_type").isin(*LIVE_TYPES))
            .select("path", F.col("_last.event_time").alias("event_time"),
                    F.col("_last.size").alias("size")))


def lag_seconds() -> Column:
    """Delivery lag in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(F.col("ingest_time")) - F.unix_micros(F.col("event_time"))) / 1e6


def lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of delivery lag per event type.

    ``percentile_approx`` returns observed values whose rank error is at
    most 1/accuracy of the group size, from mergeable per-partition
    sketches; ``events`` is exact.
    """
    lags = dedup_events(events).select("event_type", lag_seconds().alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("event_type", "events", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def distinct_paths_per_folder(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct paths per top folder; exact distinct events.

    HyperLogLog++ sketches merge across partitions, so a folder holding most
    of the feed never gathers its paths in one task. ``rsd`` 0.01 keeps the
    estimate within 2% about 95% of the time. Repeated deliveries are
    dropped first (a shuffle on event_id), so the per-folder aggregate has no
    distinct aggregate: each map task sends one sketch per folder.
    """
    with_folder = dedup_events(events.select("event_id", "path")).select(
        P.top_folder("path").alias("folder"), "path")
    return with_folder.groupBy("folder").agg(
        F.approx_count_distinct("path", rsd).alias("paths"),
        F.count(F.lit(1)).alias("events"))


def latest_change(events: DataFrame) -> DataFrame:
    """Per path, the greatest event_time among created or modified events."""
    return (events.where(F.col("event_type").isin(*LIVE_TYPES))
            .groupBy("path").agg(F.max("event_time").alias("changed_at")))


def is_late(threshold_seconds: int = LATE_AFTER_SECONDS) -> Column:
    return F.col("ingest_time") > F.col("event_time") + F.make_dt_interval(
        secs=F.lit(threshold_seconds))
