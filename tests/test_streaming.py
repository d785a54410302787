"""Streaming jobs: restarts from the checkpoint neither lose nor repeat input."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from compare import diff
from docsift.streaming import inbox


def test_restart_after_new_files_gives_the_whole_feed(spark, odd, scratch):
    # Split the feed into two files and stream them as two arrivals.
    feed = pq.read_table(os.path.join(odd, "file_events.parquet"))
    half = feed.num_rows // 2
    src = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(src, "file_events.parquet"))
    pq.write_table(feed.slice(0, half), os.path.join(src, "file_events.parquet", "part-0.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    inbox.watch_inbox_stream(spark, src, out=out, checkpoint=ckpt)
    pq.write_table(feed.slice(half), os.path.join(src, "file_events.parquet", "part-1.parquet"))
    result = inbox.watch_inbox_stream(spark, src, out=out, checkpoint=ckpt)
    # A third run with nothing new must not change anything.
    again = inbox.watch_inbox_stream(spark, src, out=out, checkpoint=ckpt)
    assert diff(result, odd, inbox.WATCH_INBOX_STREAM_SQL) is None
    assert diff(again, odd, inbox.WATCH_INBOX_STREAM_SQL) is None


def test_compacted_log_reads_as_the_whole_log(spark, scratch):
    from pyspark.sql import functions as F
    out = os.path.join(scratch, "updates")
    # Made-up update rows: key k with a value per batch; some keys skip batches.
    batches = {0: [("a", 1), ("b", 1)], 1: [("a", 2)], 2: [("c", 3), ("b", 3)],
               3: [("a", 4)], 4: [("d", 5)]}
    for batch_id, rows in batches.items():
        spark.createDataFrame(rows, "k string, v long").write.parquet(f"{out}/batch_id={batch_id}")
        if batch_id in (1, 3):
            assert inbox.compact_updates(spark, out, ["k"]).endswith(f"v={batch_id}")
    want = {}
    for batch_id in sorted(batches):
        want.update(dict(batches[batch_id]))
    got = {r["k"]: r["v"] for r in inbox.current_rows(spark, out, ["k"], None).collect()}
    assert got == want
    # Only the batch after the last snapshot is read from the log.
    assert spark.read.parquet(out).where(F.col("batch_id") > 3).count() == 1


def test_stream_compacting_every_batch_gives_the_whole_feed(spark, odd, scratch):
    feed = pq.read_table(os.path.join(odd, "file_events.parquet"))
    src = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(src, "file_events.parquet"))
    step = feed.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(feed.slice(i * step, step),
                       os.path.join(src, "file_events.parquet", f"part-{i}.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    events = inbox.read_stream(spark, src, "file_events", max_files_per_trigger=1)
    updates = inbox.path_state_updates(events)
    inbox.run_updates(updates, out, ckpt, ["path"], compact_every=1).awaitTermination()
    assert os.path.isdir(os.path.join(out, "_snapshots"))
    current = inbox.current_rows(spark, out, ["path"], updates.schema)
    from docsift.operators import events as E
    from pyspark.sql import functions as F
    result = E.live_paths(current).select("path", "last_event_type", "last_event_time", "size",
                                          F.col("events").cast("long"))
    assert diff(result, odd, inbox.WATCH_INBOX_STREAM_SQL) is None
