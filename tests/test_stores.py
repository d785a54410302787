"""Real folders, copies, published tables, reply stores and the standing triage, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest

from docsift.models import chat as CH
from docsift.operators import prompts as PR
from docsift.plans import corpus_reports, folder_triage, published_tables
from docsift.sinks import versions
from docsift.sinks.csv import read_csv, write_csv
from docsift.streaming import triage as inbox_triage
from docsift.tables import read_table

TAXONOMY = [(1, "contracts", "lease contract"), (2, "personal_documents", "passport"), (3, "Food", "recipe"), (4, "others", "rest")]


def _taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, "category_id long, category string, description string")


def _lexicon(spark):
    return spark.createDataFrame([(1, "lease", 3), (3, "recipe", 2)], "category_id long, term string, weight int")


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_named_files_are_never_sorted_into_their_own_folder(spark, scratch):
    _write(os.path.join(scratch, "inbox", "lease.pdf"), b"%PDF-stub\nlease")
    requests = spark.createDataFrame([(1, os.path.join(scratch, "inbox", "lease.pdf"))], "request_id long, path string")
    with pytest.raises(ValueError):
        folder_triage.sort_paths(spark, requests, os.path.join(scratch, "inbox", "sorted"), _taxonomy(spark), lexicon=_lexicon(spark))
    assert os.listdir(os.path.join(scratch, "inbox")) == ["lease.pdf"]


def test_csv_comes_back_unchanged(spark, scratch):
    texts = ['a,b', 'say "hi"', 'back\\slash\\', 'two\nlines\r\nthree', ' spaces ', '"', '\\"', 'é#', '#x', ',', 'NULL', "'"]
    rows = spark.createDataFrame([(i, t, i / 7) for i, t in enumerate(texts)] + [(99, None, None), (100, "", 1e-9)],
                                 "id long, text string, number double")
    write_csv(rows, scratch + "/csv")
    found = sorted(map(tuple, read_csv(spark, scratch + "/csv", rows.schema).collect()))
    assert found == [(i, t, i / 7) for i, t in enumerate(texts)] + [(99, None, None), (100, None, 1e-9)]


def test_a_stopped_rewrite_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    versions.write_next(spark, spark.range(3), path)
    # A made-up stop: the next version has files but was never completed.
    spark.range(9).write.parquet(f"{path}/v=2")
    os.remove(f"{path}/v=2/_SUCCESS")
    assert spark.read.parquet(versions.latest(spark, path)).count() == 3
    assert versions.write_next(spark, spark.range(5), path).endswith("v=2")
    assert spark.read.parquet(versions.latest(spark, path)).count() == 5


def test_no_finished_call_is_made_twice(spark, scratch):
    notes, store = os.path.join(scratch, "notes"), os.path.join(scratch, "replies")
    os.makedirs(notes)
    texts = spark.createDataFrame([(i, str(i)) for i in range(5)], "doc_id long, text string").coalesce(1)
    prompts = PR.build_prompts(texts, _taxonomy(spark))

    def ask(stop):
        class StoppingModel:
            """A made-up client that notes each call and ends the process after some."""

            name = "stopping"

            def complete(self, messages):
                if len(os.listdir(notes)) == stop:
                    os._exit(1)
                with open(os.path.join(notes, hashlib.md5(messages[1]["content"].encode()).hexdigest()), "x"):
                    return f"re: {messages[1]['content'][-1]}"

        return CH.infer_replies(prompts, StoppingModel, partitions=1, store=store).collect()

    with pytest.raises(Exception):
        ask(3)
    assert len(os.listdir(notes)) == 3
    # Each note can be made only once, so a repeated call would fail and have no reply.
    assert {r.doc_id: r.reply for r in ask(None)} == {i: f"re: {i}" for i in range(5)}
    assert len(os.listdir(notes)) == 5


def _tables(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


FILES = "file_id long, path string"
UNITS = "file_id long, pos int, text string, unit_kind string"
LEXICON = ([(1, "lease", 3), (3, "recipe", 2)], "category_id long, term string, weight int")
TAXONOMY_TABLE = (TAXONOMY, "category_id long, category string, description string")


def test_page_limits(spark, scratch):
    units = [(1, 0, "recipe ", "page"), (1, 1, "lease", "page"), (1, 1, "lease", "page"), (2, 0, " ", "page"), (2, 7, "lease", "page"),
             (3, 3, "recipe", "paragraph"), (4, None, None, "page"), (5, 0, " ", "page"), (6, 0, "x" * 5000, "page")]
    _tables(spark, scratch, doc_files=([(i, f"s3://b/{i}.{'docx' if i == 3 else 'pdf'}") for i in range(1, 8)], FILES),
            doc_units=(units, UNITS), lexicon=LEXICON, taxonomy=TAXONOMY_TABLE)
    found = {r.max_pages: tuple(r)[1:] for r in corpus_reports.page_limit_sweep(spark, scratch).collect()}
    # At one page file 1 is a recipe, and 2 and 3 are blank; page 8 of file 2 comes with the limit of ten.
    assert found == {1: (4, 2, 4007, 3), 2: (4, 3, 4018, 1), 5: (4, 3, 4018, 1), 10: (4, 4, 4024, 0), 20: (4, 4, 4024, 0)}


EVENTS = "event_id long, path string, event_type string, event_time timestamp, ingest_time timestamp, size long"


def _event(number, path, kind, hour):
    return number, path, kind, dt.datetime(2026, 1, 5, hour), dt.datetime(2026, 1, 6), None


def test_standing_triage_follows_late_events_and_deletions(spark, scratch):
    root, out, checkpoint = (os.path.join(scratch, name) for name in ("tables", "out", "checkpoint"))
    _tables(spark, root, doc_files=([(1, "a.pdf"), (2, "b.pdf"), (3, "c.png"), (4, "d.txt"), (5, "b.pdf")], FILES), lexicon=LEXICON,
            taxonomy=TAXONOMY_TABLE, doc_units=([(1, 0, "lease", "page"), (2, 0, "lease", "page"), (5, 0, "recipe", "page")], UNITS),
            ocr_results=([(3, True, None, "failed")], "file_id long, rendered boolean, text string, error string"),
            file_events=([_event(1, "a.pdf", "created", 1), _event(2, "b.pdf", "created", 1), _event(3, "c.png", "deleted", 5),
                          _event(4, "d.txt", "created", 1), _event(5, "gone.pdf", "created", 1)], EVENTS))

    def run():
        rows = inbox_triage.triage_inbox_stream(spark, root, out, checkpoint).collect()
        return {r.path: (r.file_id, r.category, r.status) for r in rows}

    first = {"a.pdf": (1, "contracts", "ok"), "b.pdf": (5, "Food", "ok"), "d.txt": (4, None, "unsupported"), "gone.pdf": (None, None, "missing")}
    assert run() == first
    # Later arrivals: a deletion, an event older than the deletion of c.png, a repeat, and then its return.
    _tables(spark, root, file_events=([_event(6, "a.pdf", "deleted", 9), _event(7, "c.png", "created", 2), _event(2, "b.pdf", "created", 1)], EVENTS))
    del first["a.pdf"]
    assert run() == first
    stored = spark.read.parquet(versions.latest(spark, f"{out}/_snapshots"))
    assert {r.path for r in stored.collect()} == set(first)
    assert {r.path for r in spark.read.parquet(versions.latest(spark, f"{out}/_quarantine")).collect()} == {"d.txt", "gone.pdf"}
    _tables(spark, root, file_events=([_event(8, "c.png", "created", 7)], EVENTS))
    assert run() == first | {"c.png": (3, "others", "empty")}
    assert run() == first | {"c.png": (3, "others", "empty")}


#: The longest name that a local file may have.
LONG_NAME = "x" * 251 + ".pdf"


@pytest.fixture()
def long_named(spark, scratch):
    """Tables about one lease with the longest possible name; the model's reply is made up."""
    path = f"s3://triage-inbox/{LONG_NAME}"
    _tables(spark, scratch, taxonomy=TAXONOMY_TABLE,
            doc_files=([(1, path, None, 4, bytearray(b"data"))],
                       "file_id long, path string, modification_time timestamp, length long, content binary"),
            doc_units=([(1, 0, "lease contract", "page")], UNITS),
            verdict_log=([(1, 1, 1, 0.9, "", "ok", None)], "file_id long, run_id int, category_id long, confidence double, "
                         "explanation string, status string, logged_at timestamp"),
            model_replies=([(1, 1, 1, '{"category_id": 1, "confidence": 0.9, "explanation": ""}')],
                           "file_id long, attempt int, reply_id long, reply string"),
            path_requests=([(7, path)], "request_id long, path string"))
    return scratch


def _copied(base):
    return os.listdir(os.path.join(base, "contracts"))


def test_a_folder_is_sorted_with_the_longest_names(spark, scratch):
    _write(os.path.join(scratch, "inbox", LONG_NAME), b"%PDF-stub\nlease")
    base = os.path.join(scratch, "sorted")
    folder_triage.sort_tree(spark, os.path.join(scratch, "inbox"), base, _taxonomy(spark), _lexicon(spark))
    assert _copied(base) == [LONG_NAME]


def test_the_store_index_has_the_longest_names(spark, long_named):
    assert [(r.category, r.file, r.length) for r in published_tables.sorted_store_index(spark, long_named).collect()] == [
        ("contracts", LONG_NAME, 4)]
