"""Decoders: round trips against the stored decoder output and built payloads."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from docsift.functions import paths as P
from docsift.sources import decoders as D
from docsift.tables import read_table

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _docx(body_xml: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml",
                   f'<?xml version="1.0"?><w:document xmlns:w="{W}"><w:body>{body_xml}</w:body></w:document>')
    return buf.getvalue()


def _stored_units(spark, root, kind):
    units = read_table(spark, root, "doc_units").where(
        (F.col("unit_kind") == kind) & F.col("pos").isNotNull() & F.col("error").isNull())
    return {(r[0], r[1], r[2]) for r in units.select("file_id", "pos", "text").distinct().collect()}


def _files(spark, root, suffixes):
    files = read_table(spark, root, "doc_files")
    return files.where(P.suffix("path").isin(*suffixes) & F.col("content").isNotNull())


def test_pdf_pages_reproduce_stored_pages(spark, sf001):
    decoded = D.pdf_pages(_files(spark, sf001, P.PDF_SUFFIXES))
    good = {(r[0], r[1], r[2]) for r in decoded.where(F.col("pos").isNotNull())
            .select("file_id", "pos", "text").collect()}
    fetched = {r[0] for r in _files(spark, sf001, P.PDF_SUFFIXES).select("file_id").collect()}
    stored = {u for u in _stored_units(spark, sf001, "page") if u[0] in fetched}
    assert stored <= good
    bad = {r[0] for r in decoded.where(F.col("pos").isNull()).collect()}
    stored_bad = {r[0] for r in read_table(spark, sf001, "doc_units")
                  .where((F.col("unit_kind") == "page") & F.col("pos").isNull()).collect()}
    assert bad <= stored_bad


def test_docx_paragraphs_reproduce_stored_paragraphs(spark, sf001):
    decoded = D.docx_paragraphs(_files(spark, sf001, P.WORD_SUFFIXES))
    good = {(r[0], r[1], r[2]) for r in decoded.where(F.col("pos").isNotNull())
            .select("file_id", "pos", "text").collect()}
    fetched = {r[0] for r in _files(spark, sf001, P.WORD_SUFFIXES).select("file_id").collect()}
    assert good == {u for u in _stored_units(spark, sf001, "paragraph") if u[0] in fetched}


def test_pdf_payload_rules(spark):
    # Payloads made up for the test: good, header only, no header, empty, bad UTF-8.
    rows = [(1, b"%PDF-stub\nfirst\fsecond\f"), (2, b"%PDF-stub"), (3, b"%PDF-stub\n"),
            (4, b"hello"), (5, b""), (6, b"%PDF-stub\n\xff\xfe")]
    df = spark.createDataFrame(rows, "file_id long, content binary")
    got = sorted((r["file_id"], r["pos"], r["text"], r["error"] is None)
                 for r in D.pdf_pages(df).collect())
    assert got == [(1, 0, "first", True), (1, 1, "second", True), (1, 2, "", True),
                   (2, 0, "", True), (3, 0, "", True), (4, None, None, False),
                   (5, None, None, False), (6, None, None, False)]


def test_docx_rules(spark):
    # A made-up Word body: a paragraph of two runs with an entity, an empty
    # paragraph, a table whose paragraph is skipped, then a last paragraph.
    body = ('<w:p><w:r><w:t>Fish &amp; </w:t></w:r><w:r><w:t>chips</w:t></w:r></w:p><w:p/>'
            '<w:tbl><w:tr><w:tc><w:p><w:r><w:t>cell</w:t></w:r></w:p></w:tc></w:tr></w:tbl>'
            '<w:p><w:r><w:t>end</w:t></w:r></w:p>')
    rows = [(1, _docx(body)), (2, b"\xd0\xcf\x11\xe0 legacy doc"), (3, b"")]
    df = spark.createDataFrame(rows, "file_id long, content binary")
    got = sorted((r["file_id"], r["pos"], r["text"], r["error"] is None)
                 for r in D.docx_paragraphs(df).collect())
    assert got == [(1, 0, "Fish & chips", True), (1, 1, "", True), (1, 2, "end", True),
                   (2, None, None, False), (3, None, None, False)]


def test_ocr_strips_text_and_rejects_unrenderable(spark):
    rows = [(1, b"%IMG-stub\n  Invoice 42 \n"), (2, b"JFIF raw")]
    images = {r["file_id"]: (r["text"], r["error"] is None)
              for r in D.ocr_images(spark.createDataFrame(rows, "file_id long, content binary")).collect()}
    assert images == {1: ("Invoice 42", True), 2: (None, False)}
    pdfs = [(1, b"%PDF-stub\n \n\fpage two"), (2, b"not a pdf")]
    scans = {r["file_id"]: (r["text"], r["error"] is None)
             for r in D.ocr_first_pages(spark.createDataFrame(pdfs, "file_id long, content binary")).collect()}
    assert scans == {1: ("", True), 2: (None, False)}


def test_renderer_gets_the_resolution(spark):
    # A made-up payload and a renderer that only reports its resolution.
    files = spark.createDataFrame([(1, bytearray(b"x"))], "file_id long, content binary")
    read = D.ocr_first_pages(files, lambda: bytes.decode, lambda payload, dpi: str(dpi).encode(), dpi=300)
    assert read.first()["text"] == "300"
