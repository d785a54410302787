"""Decoding jobs: payloads of the listing into page, paragraph and OCR tables.

Rows are selected by suffix and content presence first, so only the
payloads a decoder needs leave the Parquet scan; the listing is spread over
the cores before the Python stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import paths as P
from docsift.operators import extract as X
from docsift.operators import units as U
from docsift.session import run_dir, spread
from docsift.sinks import results as RS
from docsift.sources import decoders as D
from docsift.sources.folders import with_content
from docsift.tables import read_table


def _payloads(spark: SparkSession, root: str, suffixes) -> DataFrame:
    files = read_table(spark, root, "doc_files").select("file_id", "path", "content")
    chosen = files.where(P.suffix("path").isin(*suffixes) & F.col("content").isNotNull())
    return chosen.select("file_id", "content")


def pdf_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page table of every fetched PDF."""
    return D.pdf_pages(_payloads(spark, root, P.PDF_SUFFIXES))


def docx_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Paragraph table of every fetched Word file."""
    return D.docx_paragraphs(spread(_payloads(spark, root, P.WORD_SUFFIXES)))


def ocr_images(spark: SparkSession, root: str, backend_factory=lambda: D.stub_ocr) -> DataFrame:
    """OCR text of every fetched PNG and JPG file."""
    return D.ocr_images(spread(_payloads(spark, root, P.IMAGE_SUFFIXES)), backend_factory)


def ocr_scanned_pdfs(spark: SparkSession, root: str, backend_factory=lambda: D.stub_ocr,
                     render=D.stub_render_first_page, dpi: int = D.DEFAULT_DPI) -> DataFrame:
    """OCR of page one of every scanned PDF; unrenderable files are rejected.

    Scans are chosen from the unit table (no page with text); the listing is
    semi-joined to them by file_id before any payload is read into Python.
    """
    units = read_table(spark, root, "doc_units").select("file_id", "pos", "text", "unit_kind")
    scans = U.scanned_pdfs(units).select("file_id")
    payloads = _payloads(spark, root, P.PDF_SUFFIXES).join(scans, "file_id", "left_semi")
    read = D.ocr_first_pages(spread(payloads), backend_factory, render, dpi)
    return read.select("file_id", "text", "error",
                       F.when(F.col("error").isNull(), "ok").otherwise("unreadable").alias("status"))


# Every suffix the extraction stage can read: PDF and Word from units, images by OCR.
ALL_SUFFIXES = P.FOLDER_SUFFIXES + P.IMAGE_SUFFIXES


def ocr_waiting(files: DataFrame, extracted: DataFrame, backend_factory=lambda: D.stub_ocr,
                render=D.stub_render_first_page, dpi: int = D.DEFAULT_DPI) -> DataFrame:
    """OCR of the extraction rows waiting for it: page one of scans, whole images.

    Only the payloads of those files leave the scan (a semi-join on
    file_id), or are read from their paths; files without a payload get no OCR row.
    """
    waiting = extracted.where(F.col("status") == "needs_ocr").select("file_id", "route")
    def payloads(route: str) -> DataFrame:
        chosen = files.join(waiting.where(F.col("route") == route), "file_id", "left_semi")
        return spread(with_content(chosen).where(F.col("content").isNotNull()))

    scans = D.ocr_first_pages(payloads("pdf"), backend_factory, render, dpi)
    images = D.ocr_images(payloads("image"), backend_factory)
    return scans.unionByName(images)


def extract_text_with_ocr(spark: SparkSession, root: str, backend_factory=lambda: D.stub_ocr,
                          render=D.stub_render_first_page, dpi: int = D.DEFAULT_DPI) -> DataFrame:
    """One bounded text or one reject per PDF, Word or image file, OCR included.

    The extraction stage of ``extract_text``, widened to PNG and JPG files,
    with the OCR text of scans (page one) and images merged back in, so no
    row is left waiting for OCR; ``ocr_error`` keeps the message of a failed
    OCR. Extraction and OCR output are written to
    the run folder before they are joined, so OCR runs once.
    """
    files = read_table(spark, root, "doc_files").select("file_id", "path", "content")
    units = read_table(spark, root, "doc_units").select("file_id", "pos", "text", "unit_kind")
    out = run_dir(spark, "extraction-ocr")
    extracted = RS.store(spark, X.extraction(files.select("file_id", "path"), units,
                                             suffixes=ALL_SUFFIXES), f"{out}/extracted")
    ocr = RS.store(spark, ocr_waiting(files, extracted, backend_factory, render, dpi), f"{out}/ocr")
    merged = X.merge_ocr(extracted, ocr)
    return merged.select("file_id", "route",
                         F.when(F.col("status") == "ok", F.col("head_text")).alias("text"),
                         "status", "ocr_error")
