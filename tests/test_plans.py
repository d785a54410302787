"""Physical plans: payloads left unread, filters pushed to Parquet, work kept in the JVM."""

from __future__ import annotations

import contextlib
import io
import re

from docsift.operators import classify, keywords
from docsift.plans import text_jobs, unit_reports, verdict_reports
from docsift.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str, table: str) -> list[str]:
    schemas = []
    for block in plan.split("\n\n"):
        if f"/{table}.parquet]" in block:
            schemas += re.findall(r"ReadSchema: (struct<.*>)", block)
    return schemas


def test_extraction_reads_no_payloads(spark, sf001):
    schemas = _read_schemas(_plan(unit_reports.extract_text(spark, sf001)), "doc_files")
    assert schemas and all("content" not in s for s in schemas)


def test_only_one_payload_scan_for_the_ocr_backlog(spark, sf001):
    schemas = _read_schemas(_plan(unit_reports.ocr_backlog(spark, sf001)), "doc_files")
    assert sum("content" in s for s in schemas) == 1


def test_lexicon_is_probed_by_broadcast_without_python(spark, sf001):
    plan = _plan(text_jobs.classify_texts(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_large_lexicon_is_broadcast_too(spark, odd, scratch):
    path = f"{scratch}/lexicon"
    spark.range(300_000).selectExpr("id % 4 + 1 as category_id", "concat('term', id) as term", "1 as weight").write.parquet(path)
    texts, taxonomy = read_table(spark, odd, "documents").select("doc_id", "text"), read_table(spark, odd, "taxonomy")
    plan = _plan(classify.classify_texts(texts, spark.read.parquet(path), taxonomy))
    assert "SortMergeJoin" not in plan


def test_review_queue_limits_each_category_before_the_shuffle(spark, sf001):
    plan = _plan(verdict_reports.low_confidence_review(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_keywords_of_more_text_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keywords, "TASK_BYTES", 10)
    monkeypatch.setattr(keywords, "TASK_TERMS", 2)
    units = spark.createDataFrame([(i, 0, f"lease rent {'a' * i}") for i in range(1, 41)], "file_id long, pos int, text string")
    counts = keywords.term_counts(units)
    assert f"hashpartitioning(file_id, pos, text, {sum(11 + i for i in range(1, 41)) // 10})" in re.sub(r"#\d+L?", "", _plan(counts))
    best = keywords.keywords(counts, 1)
    assert "hashpartitioning(file_id, 60)" in re.sub(r"#\d+L?", "", _plan(best))
    assert {r.file_id: r.term for r in best.collect()} == {i: "a" * i for i in range(1, 41)}
