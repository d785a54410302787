"""Approximate feed statistics against exact values computed in Python."""

from __future__ import annotations

import math

from docsift.plans import feed_reports
from docsift.tables import read_table


def _events(spark, root):
    rows = read_table(spark, root, "file_events").collect()
    return list({r["event_id"]: r for r in rows}.values())


def test_lag_quantiles_are_observed_values_of_the_right_rank(spark, sf001):
    events = _events(spark, sf001)
    lags = {}
    for r in events:
        lag = (r["ingest_time"] - r["event_time"]).total_seconds()
        lags.setdefault(r["event_type"], []).append(lag)
    got = {r["event_type"]: r for r in feed_reports.ingest_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for kind, values in lags.items():
        values.sort()
        n = len(values)
        assert got[kind]["events"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = got[kind][col]
            assert any(abs(value - v) < 1e-6 for v in values)
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_paths_within_two_percent(spark, sf001):
    events = _events(spark, sf001)
    paths, ids = {}, {}
    for r in events:
        parts = r["path"].split("/")
        folder = parts[3] if len(parts) >= 5 else None
        paths.setdefault(folder, set()).add(r["path"])
        ids.setdefault(folder, set()).add(r["event_id"])
    got = {r["folder"]: r for r in feed_reports.distinct_paths_per_folder_approx(spark, sf001).collect()}
    assert set(got) == set(paths)
    for folder, exact in paths.items():
        assert got[folder]["events"] == len(ids[folder])
        assert abs(got[folder]["paths"] - len(exact)) <= max(1, 0.02 * len(exact))
