"""Operators over the file listing: names, suffixes, routes, requests.

A listing row is ``file_id, path, modification_time, length, content,
source_system``. Name parsing is pure Column work, so filters on the
suffix run where the listing is read; ``content`` is selected only by the
operators that need the bytes, so the other jobs never read payloads from
Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsift.functions import paths as P
from docsift.functions.text import WS


def file_name_parts(files: DataFrame) -> DataFrame:
    """Adds ``file`` (base name, unchanged) and ``ext`` (lower-cased suffix)."""
    return files.withColumn("file", P.base_name("path")).withColumn("ext", P.suffix("path"))


def filter_extensions(files: DataFrame, suffixes=P.FOLDER_SUFFIXES) -> DataFrame:
    """Files whose lower-cased last suffix is one of ``suffixes``."""
    return files.withColumn("ext", P.suffix("path")).where(F.col("ext").isin(*suffixes))


def dispatch_format(files: DataFrame) -> DataFrame:
    """Adds ``ext`` and the extraction ``route``: pdf, word, image, unsupported."""
    with_ext = files.withColumn("ext", P.suffix("path"))
    return with_ext.withColumn("route", P.route(F.col("ext")))


def direct_children(files: DataFrame, folder: str) -> DataFrame:
    """Rows whose path is ``folder/<name>``, the name having a dot and no slash.

    Hidden names (leading ``_`` or ``.``), zero-byte and unfetched payloads
    are kept. The prefix test is a ``startswith`` that Parquet can push down.
    """
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return files.where(F.col("path").startswith(prefix)).where(
        ~name.contains("/") & name.contains("."))


def resolve_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """One row per request: found with file_id and length, or missing.

    Paths match exactly: no trimming, case-sensitive, no URL decoding. The
    listing side is reduced to (path, file_id, length) before the join, and
    a path requested many times is joined once per request row.
    """
    listing = files.select(F.col("path").alias("_path"), "file_id", "length")
    joined = requests.join(listing, requests["path"] == listing["_path"], "left")
    return joined.select(
        "request_id", "path", "file_id", "length",
        F.when(F.col("_path").isNotNull(), "found").otherwise("missing").alias("status"),
        *[c for c in requests.columns if c not in ("request_id", "path")])


def request_outcomes(resolved: DataFrame) -> DataFrame:
    """Per batch: requests, found, missing and distinct requested paths."""
    return resolved.groupBy("batch").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == "found", 1)).alias("found"),
        F.count(F.when(F.col("status") == "missing", 1)).alias("missing"),
        F.count_distinct("path").alias("distinct_paths"))


def validate_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Per category row: whether it is usable for routing.

    Ids must be present and unique; names must be non-empty, unique (exact
    comparison), hold no slash and no whitespace at either end, since each
    name becomes a folder.
    """
    name = F.col("category")
    ids = F.count(F.lit(1)).over(Window.partitionBy("category_id"))
    names = F.count(F.lit(1)).over(Window.partitionBy("category"))
    valid = (F.col("category_id").isNotNull() & (ids == 1)
             & name.isNotNull() & (F.length(name) > 0) & (names == 1)
             & ~name.contains("/") & ~name.rlike(f"^{WS}|{WS}\\z"))
    return taxonomy.select("category_id", "category",
                           F.coalesce(valid, F.lit(False)).alias("valid"))


class InvalidTaxonomy(ValueError):
    """Raised when a taxonomy cannot be used to route files."""


def require_valid_taxonomy(taxonomy: DataFrame, named: int = 20) -> DataFrame:
    """Stop the run when any category row is invalid; else return the taxonomy.

    The error names the first ``named`` invalid rows.
    """
    bad = validate_taxonomy(taxonomy).where(~F.col("valid")).take(named)
    if bad:
        names = ", ".join(f"{r['category_id']}:{r['category']!r}" for r in bad)
        raise InvalidTaxonomy(f"invalid taxonomy rows: {names}")
    return taxonomy
