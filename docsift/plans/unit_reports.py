"""Jobs over the decoder output: checks, text-layer facts, bounded texts.

Units are the rows of ``doc_units``: one per PDF page or Word paragraph,
with copies, file-level error rows (null pos) and one very large file. See
``docsift.operators.units`` for how each job stays bounded per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import paths as P
from docsift.functions.text import NON_WS
from docsift.operators import extract as X
from docsift.operators import units as U
from docsift.session import run_dir
from docsift.sinks import results as RS
from docsift.tables import read_table

MAX_PAGES = U.DEFAULT_MAX_PAGES
MAX_WORDS = U.DEFAULT_MAX_WORDS

_HAS_TEXT = f"coalesce(regexp_matches(text, '{NON_WS}'), false)"
_EXT = ("lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '^(?s).+(\\.[^.]*)$', 1))")


def _units(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_units")


def text_layer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per readable PDF: pages, pages with text, first text page, late-text flag."""
    stats = U.page_stats(_units(spark, root).select("file_id", "pos", "text", "unit_kind"))
    return stats.select(
        "file_id", F.col("pages").cast("long"), F.col("text_pages").cast("long"),
        F.col("first_text_pos").cast("int"),
        F.coalesce(F.col("first_text_pos") >= 10, F.lit(False)).alias("late_text"))


TEXT_LAYER_AUDIT_SQL = f"""
WITH pages AS (
  SELECT file_id, pos, bool_or({_HAS_TEXT}) AS t FROM doc_units
  WHERE unit_kind = 'page' AND pos IS NOT NULL GROUP BY file_id, pos),
errs AS (SELECT DISTINCT file_id FROM doc_units WHERE unit_kind = 'page' AND pos IS NULL)
SELECT file_id, CAST(count(*) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE t) AS BIGINT) AS text_pages,
       CAST(min(pos) FILTER (WHERE t) AS INTEGER) AS first_text_pos,
       coalesce(min(pos) FILTER (WHERE t) >= 10, false) AS late_text
FROM pages WHERE file_id NOT IN (SELECT file_id FROM errs)
GROUP BY file_id
"""


def validate_units(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per file: distinct units, error rows, pos range and numbering gaps.

    Writes the deduplicated unit table (``units``) and its error rows
    (``quarantine``) under ``out``, then reports from the written table.
    """
    out = out or run_dir(spark, "validated-units")
    deduped = RS.store(spark, read_table(spark, root, "doc_units").distinct(), f"{out}/units")
    RS.write_table(U.error_units(deduped), f"{out}/quarantine")
    return U.validate_units(deduped.drop("decoded_at")).select(
        "file_id", "unit_kind", F.col("units").cast("long"), F.col("error_rows").cast("long"),
        "first_pos", "last_pos", F.col("gaps").cast("long"))


VALIDATE_UNITS_SQL = """
WITH u AS (SELECT DISTINCT file_id, pos, text, error, unit_kind FROM doc_units)
SELECT file_id, max(unit_kind) AS unit_kind, CAST(count(DISTINCT pos) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE pos IS NULL OR error IS NOT NULL) AS BIGINT) AS error_rows,
       min(pos) AS first_pos, max(pos) AS last_pos,
       CAST(CASE WHEN count(DISTINCT pos) > 0
                 THEN max(pos)::BIGINT - min(pos) + 1 - count(DISTINCT pos) ELSE 0 END AS BIGINT) AS gaps
FROM u GROUP BY file_id
"""


def decode_errors_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source system and unit kind: files, unreadable files, failed units."""
    return U.decode_errors_by_source(
        _units(spark, root).select("file_id", "pos", "error", "unit_kind"),
        read_table(spark, root, "doc_files").select("file_id", "source_system"))


DECODE_ERRORS_BY_SOURCE_SQL = """
WITH j AS (
  SELECT coalesce(f.source_system, 'unknown') AS source, u.unit_kind, u.file_id, u.pos, u.error
  FROM doc_units u JOIN doc_files f USING (file_id))
SELECT source, unit_kind, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       CAST(count(DISTINCT file_id) FILTER (WHERE pos IS NULL) AS BIGINT) AS unreadable_files,
       CAST(count(DISTINCT (file_id, pos)) FILTER (WHERE pos IS NOT NULL AND error IS NOT NULL)
            AS BIGINT) AS failed_units
FROM j GROUP BY source, unit_kind
"""


def has_text_layer(spark: SparkSession, root: str) -> DataFrame:
    """Per PDF: whether any page carries text (false on a read error)."""
    return U.has_text_layer(_units(spark, root).select("file_id", "pos", "text", "unit_kind"))


HAS_TEXT_LAYER_SQL = f"""
SELECT file_id,
       coalesce(bool_or(pos IS NOT NULL AND {_HAS_TEXT}), false)
       AND NOT coalesce(bool_or(pos IS NULL), false) AS has_text
FROM doc_units WHERE unit_kind = 'page' GROUP BY file_id
"""


def head_pages(spark: SparkSession, root: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """The first ``max_pages`` pages of each PDF."""
    return U.head_units(U.pages(_units(spark, root)), max_pages).select("file_id", "pos", "text")


HEAD_PAGES_SQL = """
SELECT DISTINCT file_id, pos, text FROM doc_units
WHERE unit_kind = 'page' AND pos IS NOT NULL AND pos < 10
"""


def head_paragraphs(spark: SparkSession, root: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """The first ``3 * max_pages`` paragraphs of each Word file."""
    limit = U.PARAGRAPHS_PER_PAGE * max_pages
    return U.head_units(U.paragraphs(_units(spark, root)), limit).select("file_id", "pos", "text")


HEAD_PARAGRAPHS_SQL = """
SELECT DISTINCT file_id, pos, text FROM doc_units
WHERE unit_kind = 'paragraph' AND pos IS NOT NULL AND pos < 30
"""


def word_budget(spark: SparkSession, root: str, max_words: int = MAX_WORDS) -> DataFrame:
    """PDF pages kept under the soft word budget, with the words before each."""
    return U.word_budget(_units(spark, root).select("file_id", "pos", "text", "unit_kind"),
                         max_words)


WORD_BUDGET_SQL = f"""
WITH p AS (
  SELECT DISTINCT file_id, pos, coalesce(text, '') AS text FROM doc_units
  WHERE unit_kind = 'page' AND pos IS NOT NULL),
c AS (
  SELECT file_id, pos,
         coalesce(string_agg(text, '' ORDER BY pos) OVER (
           PARTITION BY file_id ORDER BY pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS before
  FROM p)
SELECT file_id, pos, CAST(len(regexp_extract_all(before, '{NON_WS}+')) AS BIGINT) AS words_before
FROM c WHERE len(regexp_extract_all(before, '{NON_WS}+')) < 10000
"""


def assemble_pages(spark: SparkSession, root: str, max_pages: int = MAX_PAGES,
                   max_words: int = MAX_WORDS) -> DataFrame:
    """Each readable PDF's first pages joined with no separator, under the word budget."""
    return U.assemble_pages(_units(spark, root).select("file_id", "pos", "text", "unit_kind"),
                            max_pages, max_words)


_BOUNDED_PAGES_CTE = f"""
pg AS (
  SELECT DISTINCT file_id, pos, coalesce(text, '') AS text FROM doc_units
  WHERE unit_kind = 'page' AND pos IS NOT NULL AND pos < 10
    AND file_id NOT IN (SELECT file_id FROM doc_units WHERE pos IS NULL)),
pgc AS (
  SELECT *, coalesce(string_agg(text, '' ORDER BY pos) OVER (
              PARTITION BY file_id ORDER BY pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS before
  FROM pg),
pdf_text AS (
  SELECT file_id, string_agg(text, '' ORDER BY pos) AS text FROM pgc
  WHERE len(regexp_extract_all(before, '{NON_WS}+')) < 10000 GROUP BY file_id),
pa AS (
  SELECT DISTINCT file_id, pos, coalesce(text, '') AS text FROM doc_units
  WHERE unit_kind = 'paragraph' AND pos IS NOT NULL AND pos < 30
    AND file_id NOT IN (SELECT file_id FROM doc_units WHERE pos IS NULL)),
word_text AS (
  SELECT file_id, string_agg(text, chr(10) ORDER BY pos) AS text FROM pa GROUP BY file_id)
"""

ASSEMBLE_PAGES_SQL = f"""
WITH {_BOUNDED_PAGES_CTE},
files AS (SELECT DISTINCT file_id FROM doc_units WHERE unit_kind = 'page'
          AND file_id NOT IN (SELECT file_id FROM doc_units WHERE pos IS NULL))
SELECT f.file_id, coalesce(t.text, '') AS text FROM files f LEFT JOIN pdf_text t USING (file_id)
"""


def assemble_paragraphs(spark: SparkSession, root: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Each readable Word file's first paragraphs joined by newlines."""
    return U.assemble_paragraphs(
        _units(spark, root).select("file_id", "pos", "text", "unit_kind"), max_pages)


ASSEMBLE_PARAGRAPHS_SQL = f"""
WITH {_BOUNDED_PAGES_CTE},
files AS (SELECT DISTINCT file_id FROM doc_units WHERE unit_kind = 'paragraph'
          AND file_id NOT IN (SELECT file_id FROM doc_units WHERE pos IS NULL))
SELECT f.file_id, coalesce(t.text, '') AS text FROM files f LEFT JOIN word_text t USING (file_id)
"""


def select_scans_for_ocr(spark: SparkSession, root: str) -> DataFrame:
    """Listed PDFs with pages but no text layer: the files sent to OCR."""
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    pdfs = files.where(P.suffix("path") == ".pdf")
    scans = U.scanned_pdfs(_units(spark, root).select("file_id", "pos", "text", "unit_kind"))
    return pdfs.join(scans, "file_id").select("file_id", "path", F.col("pages").cast("long"))


_SCANS_CTE = f"""
facts AS (
  SELECT file_id, bool_or(pos IS NULL) AS err, bool_or(pos IS NOT NULL AND {_HAS_TEXT}) AS txt,
         count(DISTINCT pos) AS pages
  FROM doc_units WHERE unit_kind = 'page' GROUP BY file_id),
scans AS (SELECT f.file_id, f.path, f.length, f.content, f.source_system, s.pages
          FROM doc_files f JOIN facts s USING (file_id)
          WHERE {_EXT} = '.pdf' AND NOT s.err AND NOT s.txt)
"""

SELECT_SCANS_FOR_OCR_SQL = f"""
WITH {_SCANS_CTE}
SELECT file_id, path, CAST(pages AS BIGINT) AS pages FROM scans
"""


def ocr_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Images and scanned PDFs waiting for OCR, with bytes to send, per source.

    Only files with a payload count, and a payload's nullness can only be
    read from the payload column, so the listing is scanned once, for both
    kinds: candidates are flagged as scans by a left join to the per-file
    scan facts rather than read again in a second branch.
    """
    files = read_table(spark, root, "doc_files").select(
        "file_id", "path", "length", "source_system", F.col("content").isNotNull().alias("_has"))
    files = files.where(F.col("_has")).withColumn("ext", P.suffix("path"))
    cands = files.where(F.col("ext").isin(*P.IMAGE_SUFFIXES, *P.PDF_SUFFIXES))
    scans = U.scanned_pdfs(_units(spark, root).select("file_id", "pos", "text", "unit_kind"))
    flagged = cands.join(scans.select("file_id", F.lit(True).alias("_scan")), "file_id", "left")
    kind = (F.when(F.col("ext").isin(*P.IMAGE_SUFFIXES), "image")
            .when(F.col("_scan") & (F.col("ext") == ".pdf"), "scan"))
    return (flagged.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .groupBy(F.coalesce("source_system", F.lit("unknown")).alias("source"), "kind")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes")))


OCR_BACKLOG_SQL = f"""
WITH {_SCANS_CTE},
cands AS (
  SELECT source_system, length, 'image' AS kind FROM doc_files
  WHERE {_EXT} IN ('.png', '.jpg') AND content IS NOT NULL
  UNION ALL
  SELECT source_system, length, 'scan' AS kind FROM scans WHERE content IS NOT NULL)
SELECT coalesce(source_system, 'unknown') AS source, kind, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(length) AS BIGINT) AS bytes
FROM cands GROUP BY 1, 2
"""


def extract_text(spark: SparkSession, root: str, max_pages: int = MAX_PAGES,
                 max_words: int = MAX_WORDS) -> DataFrame:
    """One bounded text or one reject per listed PDF or Word file."""
    files = read_table(spark, root, "doc_files").select("file_id", "path")
    units = _units(spark, root).select("file_id", "pos", "text", "unit_kind")
    return X.extract_text(files, units, max_pages, max_words)


EXTRACT_TEXT_SQL = f"""
WITH {_BOUNDED_PAGES_CTE},
listed AS (SELECT file_id, {_EXT} AS ext FROM doc_files),
facts AS (
  SELECT file_id, bool_or(pos IS NULL) AS err, bool_or(pos IS NOT NULL AND {_HAS_TEXT}) AS txt
  FROM doc_units GROUP BY file_id)
SELECT l.file_id, CASE WHEN l.ext = '.pdf' THEN 'pdf' ELSE 'word' END AS route,
       CASE WHEN coalesce(f.err, false) OR (l.ext = '.pdf' AND f.file_id IS NULL) THEN NULL
            WHEN l.ext = '.pdf' AND NOT f.txt THEN NULL
            WHEN l.ext = '.pdf' THEN coalesce(p.text, '')
            ELSE coalesce(w.text, '') END AS text,
       CASE WHEN coalesce(f.err, false) OR (l.ext = '.pdf' AND f.file_id IS NULL) THEN 'unreadable'
            WHEN l.ext = '.pdf' AND NOT f.txt THEN 'needs_ocr'
            ELSE 'ok' END AS status
FROM listed l LEFT JOIN facts f USING (file_id)
LEFT JOIN pdf_text p USING (file_id) LEFT JOIN word_text w USING (file_id)
WHERE l.ext IN ('.pdf', '.docx', '.doc')
"""
