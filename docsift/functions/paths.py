"""File-name expressions: base name, last suffix, extraction route, folder.

A suffix is the text from the last dot of the base name to its end, and
exists only when some character precedes that dot: ``.pdf`` alone has none,
``lease.pdf.bak`` has ``.bak`` and ``scan.jpg `` keeps its trailing space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PDF_SUFFIXES = (".pdf",)
WORD_SUFFIXES = (".docx", ".doc")
IMAGE_SUFFIXES = (".png", ".jpg")
# Folder mode lists PDF and Word files only.
FOLDER_SUFFIXES = PDF_SUFFIXES + WORD_SUFFIXES

_SUFFIX = r"(?s)^.+(\.[^.]*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last slash, unchanged (no URL decoding)."""
    return F.substring_index(_col(path), "/", -1)


def suffix(path: Column | str) -> Column:
    """Lower-cased last suffix of the base name, or null."""
    name = base_name(path)
    return F.when(name.rlike(_SUFFIX), F.lower(F.regexp_extract(name, _SUFFIX, 1)))


def route(ext: Column | str) -> Column:
    """Extraction route from a lower-cased suffix."""
    e = _col(ext)
    return (F.when(e.isin(*PDF_SUFFIXES), "pdf")
            .when(e.isin(*WORD_SUFFIXES), "word")
            .when(e.isin(*IMAGE_SUFFIXES), "image")
            .otherwise("unsupported"))


def top_folder(path: Column | str) -> Column:
    """The segment after the bucket: text between the third and fourth slash."""
    p = _col(path)
    parts = F.split(p, "/", -1)
    return F.when(F.size(parts) >= 5, F.element_at(parts, 4))
