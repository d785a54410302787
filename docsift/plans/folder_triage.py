"""Sorting a real folder of documents, or named files, as the jobs over tables do.

``sort_folder`` lists the folder's direct PDF and Word children;
``sort_paths`` reads explicitly named files instead (PNG and JPG included,
missing paths rejected). Both decode the files into pages and paragraphs,
extract a bounded text (OCR for scans and images), classify each text and
copy every accepted file into ``<base>/<category>/``. The classifier is the
offline lexicon or a chat model. The unit table, OCR output and outcomes
are written to the run folder as they are made, so no payload is decoded
twice and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsift.functions import paths as P
from docsift.operators import extract as X
from docsift.operators import files as FL
from docsift.operators import triage as TR
from docsift.operators import units as U
from docsift.plans import decode as DC
from docsift.plans import model_jobs as MJ
from docsift.plans.triage import refuse_input_folder, route_accepted, write_outcomes
from docsift.session import run_dir
from docsift.sinks import results as RS
from docsift.sources import decoders as D
from docsift.sources.folders import list_folder, list_tree, qualified, read_named_files, resolve_named, with_content


def decode_units(files: DataFrame, pdf_decoder=None) -> DataFrame:
    """Pages of the PDFs and paragraphs of the Word files of a listing, with unit_kind."""
    route = P.route(P.suffix("path"))
    pdfs = files.where(route == "pdf")
    words = files.where(route == "word")
    pages = D.pdf_pages(with_content(pdfs), pdf_decoder).withColumn("unit_kind", F.lit("page"))
    paragraphs = D.docx_paragraphs(with_content(words)).withColumn("unit_kind", F.lit("paragraph"))
    return pages.unionByName(paragraphs)


def sort_files(spark: SparkSession, files: DataFrame, base: str, taxonomy: DataFrame,
               lexicon: DataFrame | None = None, client_factory=None, pdf_decoder=None,
               ocr_backend=lambda: D.stub_ocr, out: str | None = None,
               suffixes: tuple[str, ...] = P.FOLDER_SUFFIXES, max_pages: int = U.DEFAULT_MAX_PAGES,
               max_words: int = U.DEFAULT_MAX_WORDS, dpi: int = D.DEFAULT_DPI) -> DataFrame:
    """Sort a listing (file_id, path, modification_time, length) into ``base``.

    Payloads are in a column ``content`` or, without it, are read from their paths.
    Files with one of ``suffixes`` are triaged; one outcome row per such
    file. Give either ``lexicon`` (offline classifier) or ``client_factory``
    (a chat model, one client per task). ``pdf_decoder`` maps PDF bytes to
    page texts (default: the plain page format); ``ocr_backend`` is a
    factory of the OCR callable, used for scans and images. ``max_pages`` and
    ``max_words`` bound the text that is classified; scans are rendered at ``dpi``. Results and
    rejects are written under the run folder; copies go to ``base``.
    """
    if (lexicon is None) == (client_factory is None):
        raise ValueError("give exactly one of lexicon and client_factory")
    refuse_input_folder(spark, files, base)
    out = out or run_dir(spark, "file-triage")
    files = files.where(P.suffix("path").isin(*suffixes))
    units = RS.store(spark, decode_units(files, pdf_decoder),
                     f"{out}/units").select("file_id", "pos", "text", "unit_kind")
    taxonomy = FL.require_valid_taxonomy(taxonomy)
    if client_factory is not None:
        outcomes = MJ.chat_triage(spark, files, units, taxonomy, client_factory, out=out,
                                  suffixes=suffixes, base=base, ocr_backend=ocr_backend,
                                  max_pages=max_pages, max_words=max_words, dpi=dpi)
    else:
        extracted = RS.store(spark, X.extraction(files.select("file_id", "path"), units, max_pages, max_words,
                                                 suffixes=suffixes), f"{out}/extracted")
        ocr = RS.store(spark, DC.ocr_waiting(files, extracted, ocr_backend, dpi=dpi), f"{out}/ocr")
        texts = X.merge_ocr(extracted, ocr)
        outcomes = RS.store(spark, TR.lexicon_outcomes(texts, lexicon, taxonomy),
                            f"{out}/outcomes")
        write_outcomes(spark, outcomes, files, out)
        route_accepted(spark, TR.accepted_outcomes(outcomes).select("file_id", "category"),
                       files, taxonomy, base)
    return outcomes.join(files.select("file_id", "path"), "file_id").select(
        "file_id", "path", "category_id", "category", "confidence", "explanation", "status")


def sort_folder(spark: SparkSession, folder: str, base: str, taxonomy: DataFrame,
                **options) -> DataFrame:
    """Sort the PDF and Word files of ``folder`` into ``base``; one outcome per file.

    ``options`` are those of ``sort_files``. ``base`` must lie outside
    ``folder`` and not be that folder.
    """
    if f"{qualified(spark, base)}/".startswith(f"{qualified(spark, folder)}/"):
        raise ValueError(f"{base} lies inside the input folder; copies never go there")
    listing = RS.store(spark, list_folder(spark, folder), run_dir(spark, "listing"))
    return sort_files(spark, listing, base, taxonomy, **options)


def sort_tree(spark: SparkSession, folder: str, base: str, taxonomy: DataFrame, lexicon: DataFrame,
              out: str | None = None) -> DataFrame:
    """Sort all PDF and Word files below ``folder`` into ``base`` with the offline lexicon, without OCR.

    Hidden and empty files are sorted too. Returns ``path`` relative to the folder,
    ``length, category, confidence, status`` for each. Scans (``needs_ocr``) and
    unreadable PDFs are not copied and stand in the table ``rejects`` of the run
    folder. A Word file that can't be read counts as blank.
    """
    root = qualified(spark, folder)
    if f"{qualified(spark, base)}/".startswith(f"{root}/"):
        raise ValueError(f"{base} lies inside the input folder; copies never go there")
    out = out or run_dir(spark, "tree-triage")
    listing = RS.store(spark, list_tree(spark, folder).where(P.suffix("path").isin(*P.FOLDER_SUFFIXES)), f"{out}/listing")
    refuse_input_folder(spark, listing, base)
    taxonomy = FL.require_valid_taxonomy(taxonomy)
    units = RS.store(spark, decode_units(listing), f"{out}/units").where("pos is not null or unit_kind = 'page'")
    extracted = RS.store(spark, X.extraction(listing, units), f"{out}/extracted")
    scans = extracted.where("status = 'needs_ocr'").select("file_id", *(
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("category_id", "long"), ("category", "string"), ("confidence", "double"), ("explanation", "string"))), "status")
    readable = TR.lexicon_outcomes(extracted.where("status <> 'needs_ocr'"), lexicon, taxonomy)
    outcomes = RS.store(spark, readable.unionByName(scans), f"{out}/outcomes")
    write_outcomes(spark, outcomes, listing, out)
    route_accepted(spark, TR.accepted_outcomes(outcomes).select("file_id", "category"), listing, taxonomy, base)
    return outcomes.join(listing, "file_id").select(
        F.substring("path", len(root) + 2, 1 << 30).alias("path"), "length", "category", "confidence", "status")


def sort_paths(spark: SparkSession, requests: DataFrame, base: str, taxonomy: DataFrame,
               **options) -> DataFrame:
    """Sort explicitly named files (request_id, path) into ``base``; one row per request.

    PDF, Word, PNG and JPG files are triaged, each once however often it is
    named; a missing path is rejected as ``missing`` and another suffix as
    ``unsupported``, and the run goes on. ``options`` are those of
    ``sort_files``.
    """
    out = options.pop("out", None) or run_dir(spark, "path-triage")
    requests = requests.select("request_id", "path")
    # The payloads are read once and stored, so later stages never re-read
    # a file that may have changed in between.
    files = RS.store(spark, read_named_files(requests), f"{out}/files")
    resolved = resolve_named(requests, files)
    outcomes = sort_files(spark, files, base, taxonomy, out=out, suffixes=DC.ALL_SUFFIXES,
                          **options)
    joined = resolved.select("request_id", "path", "file_id", F.col("status").alias("_found")).join(
        outcomes.drop("path"), "file_id", "left")
    status = (F.when(F.col("_found") == "missing", "missing")
              .when(F.col("status").isNull(), "unsupported").otherwise(F.col("status")))
    return joined.select("request_id", "path", "file_id", "category_id", "category",
                         "confidence", "explanation", status.alias("status"))
