"""Decoding payloads into unit tables: PDF pages, Word paragraphs, OCR text.

Input rows carry ``file_id`` and ``content`` (the bytes). Output unit rows
are ``file_id, pos, text, error``; a payload that cannot be opened yields one
row with null ``pos`` and ``text`` and a non-null ``error``.

- PDF: the built-in decoder reads the plain page format (a ``%PDF-stub``
  first line, then UTF-8 pages separated by form feeds) entirely with JVM
  expressions. Other decoders are Python callables ``bytes -> list[str]``,
  run once per task through ``mapInPandas``.
- Word: the standard-library ZIP and XML readers, per Arrow batch.
- OCR: a backend callable ``bytes -> str``; the built-in one reads the
  plain image format (``%IMG-stub`` then the text).

Callers select and filter rows *before* a decoder: filters and column
pruning do not pass through a Python stage, and each payload should be
read once.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT_SCHEMA = "file_id long, pos int, text string, error string"
OCR_SCHEMA = "file_id long, text string, error string"

PDF_HEADER = b"%PDF-stub"
IMAGE_HEADER = b"%IMG-stub"
PAGE_BREAK = "\f"

_W = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


#: Dots per inch at which scanned pages are rendered.
DEFAULT_DPI = 200


def _after_header(content: Column, header: bytes) -> tuple[Column, Column]:
    """(has header line, bytes after it) for a binary column."""
    n = len(header)
    first = F.substring(content, 1, n + 1)
    exact = content == F.lit(header)
    with_newline = first == F.lit(header + b"\n")
    rest = F.when(exact, F.lit(b"")).when(with_newline, F.substring(content, n + 2, 2147483647))
    return exact | with_newline, rest


def stub_pdf_pages(files: DataFrame) -> DataFrame:
    """Pages of plain-format PDFs, decoded without leaving the JVM."""
    ok_header, rest = _after_header(F.col("content"), PDF_HEADER)
    body = rest.cast("string")
    valid = ok_header & F.coalesce(F.is_valid_utf8(body), F.lit(False))
    flagged = files.select("file_id", valid.alias("_ok"), body.alias("_body"),
                           F.length("content").alias("_n"))
    pages = F.when(F.col("_ok"), F.split(F.col("_body"), PAGE_BREAK, -1))
    error = F.when(~F.col("_ok"), F.when(F.col("_n") == 0, "empty payload").otherwise("not a readable PDF"))
    # An unreadable payload has no pages and keeps one row, for its error.
    return flagged.where(F.col("_ok").isNotNull()).select(
        "file_id", F.posexplode_outer(pages).alias("pos", "text"), error.alias("error"))


def _decode_with(decoder: Callable[[bytes], list[str]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                try:
                    texts = decoder(bytes(content))
                    rows.extend((file_id, i, t, None) for i, t in enumerate(texts))
                except Exception as exc:  # a bad file becomes an error row
                    rows.append((file_id, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["file_id", "pos", "text", "error"]).astype(
                {"pos": "Int32"})
    return run


def pdf_pages(files: DataFrame, decoder: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """Page table of a PDF corpus; ``decoder`` maps bytes to page texts."""
    rows = files.select("file_id", "content")
    if decoder is None:
        return stub_pdf_pages(rows)
    return rows.mapInPandas(_decode_with(decoder), UNIT_SCHEMA)


def docx_body_paragraphs(payload: bytes) -> list[str]:
    """Texts of the body paragraphs of a Word (OOXML) file, in order.

    Only ``w:p`` elements directly under ``w:body`` count, so tables,
    headers and footers are skipped; empty paragraphs are kept.
    """
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        xml = archive.read("word/document.xml")
    root = ElementTree.fromstring(xml)
    body = root.find(f"{_W}body")
    if body is None:
        raise ValueError("word/document.xml has no body")
    return ["".join(t.text or "" for t in p.iter(f"{_W}t")) for p in body.findall(f"{_W}p")]


def docx_paragraphs(files: DataFrame) -> DataFrame:
    """Paragraph table of a Word corpus; a non-OOXML payload is one error row."""
    return files.select("file_id", "content").mapInPandas(
        _decode_with(docx_body_paragraphs), UNIT_SCHEMA)


def stub_ocr(payload: bytes) -> str:
    """Text of a plain-format image: the bytes after the ``%IMG-stub`` line."""
    if payload == IMAGE_HEADER:
        return ""
    if not payload.startswith(IMAGE_HEADER + b"\n"):
        raise ValueError("not a readable image")
    return payload[len(IMAGE_HEADER) + 1:].decode("utf-8")


def stub_render_first_page(payload: bytes, dpi: int = DEFAULT_DPI) -> bytes:
    """Page one of a plain-format PDF as a plain-format image."""
    if payload != PDF_HEADER and not payload.startswith(PDF_HEADER + b"\n"):
        raise ValueError("not a renderable PDF")
    pages = payload[len(PDF_HEADER) + 1:].decode("utf-8").split(PAGE_BREAK)
    return IMAGE_HEADER + b"\n" + pages[0].encode("utf-8")


def _ocr_with(backend_factory: Callable[[], Callable[[bytes], str]],
              render: Callable[[bytes], bytes] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = backend_factory()
        for batch in batches:
            rows = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                try:
                    image = render(bytes(content)) if render else bytes(content)
                    rows.append((file_id, backend(image).strip(), None))
                except Exception as exc:  # an unreadable file becomes an error row
                    rows.append((file_id, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["file_id", "text", "error"])
    return run


def ocr_images(files: DataFrame, backend_factory: Callable[[], Callable[[bytes], str]] = lambda: stub_ocr
               ) -> DataFrame:
    """OCR text of image payloads, stripped of surrounding whitespace.

    ``backend_factory`` is called once per task, so a client or a loaded
    model is reused across the task's rows.
    """
    return files.select("file_id", "content").mapInPandas(_ocr_with(backend_factory, None),
                                                          OCR_SCHEMA)


def ocr_first_pages(files: DataFrame,
                    backend_factory: Callable[[], Callable[[bytes], str]] = lambda: stub_ocr,
                    render: Callable[[bytes, int], bytes] = stub_render_first_page,
                    dpi: int = DEFAULT_DPI) -> DataFrame:
    """OCR text of page one of each PDF payload; unrenderable ones get an error.

    ``render`` turns a payload and a resolution into the image of page one.
    """
    return files.select("file_id", "content").mapInPandas(
        _ocr_with(backend_factory, lambda payload: render(payload, dpi)), OCR_SCHEMA)
