"""Text expressions that follow Python's notion of whitespace.

Extraction and classification decide on blank texts and count words the way
Python's ``str.split()`` and ``str.strip()`` do. Java's ``\\s`` and Spark's
``trim`` know fewer whitespace characters, so the class is spelled out.
Every function returns a Column and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: tab to carriage return,
# file/group/record/unit separators and space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
PY_WHITESPACE = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# The same characters one by one, for translate(), which maps each to a space.
PY_WHITESPACE_CHARS = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WS = f"[{PY_WHITESPACE}]"
NON_WS = f"[^{PY_WHITESPACE}]"
WORD = f"{NON_WS}+"
# A classifier token: a run of Unicode letters, or a single at sign.
TOKEN = r"\p{L}+|@"
SENTENCE_BREAK = r"\. "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(text: Column | str) -> Column:
    """True when the text holds a non-whitespace character; null text is false."""
    return F.coalesce(_col(text).rlike(NON_WS), F.lit(False))


def is_blank(text: Column | str) -> Column:
    """Null, empty or whitespace-only text."""
    return ~has_text(text)


def plain_spaces(text: Column | str) -> Column:
    """Every whitespace character replaced by a plain space.

    A per-character table lookup; the word patterns that follow then test
    one character instead of the whole class, which is several times faster
    than matching the spelled-out class on long texts.
    """
    return F.translate(_col(text), PY_WHITESPACE_CHARS, " " * len(PY_WHITESPACE_CHARS))


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of non-whitespace characters; null stays null."""
    return F.regexp_count(plain_spaces(text), F.lit("[^ ]+")).cast("long")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(plain_spaces(text), F.lit("[^ ]+"), 0)


def limit_words(text: Column | str, max_words: int) -> tuple[Column, Column]:
    """(capped text, shortened flag).

    Over the cap, the first ``max_words`` words are joined by single spaces;
    otherwise the text is returned untouched, spacing included.
    """
    t = _col(text)
    if max_words <= 0:
        shortened = F.coalesce(t.rlike(NON_WS), F.lit(False))
        return F.when(shortened, F.lit("")).otherwise(t), shortened
    # The first max_words words and the start of one more: the regex stops
    # there. It runs on the text with plain spaces, so each step tests one
    # character rather than the whole whitespace class.
    head = f"^ *((?:[^ ]+ +){{{max_words - 1}}}[^ ]+) +[^ ]"
    spaced = plain_spaces(t)
    shortened = F.coalesce(spaced.rlike(head), F.lit(False))
    capped = F.when(shortened, F.regexp_replace(F.regexp_extract(spaced, head, 1), " +", " "))
    return capped.otherwise(t), shortened


def limit_chars(text: Column | str, max_chars: int) -> Column:
    """First ``max_chars`` code points; Spark strings count code points."""
    return F.substring(_col(text), 1, max_chars)


def strip_ws(text: Column | str) -> Column:
    """Python's ``str.strip()``: whitespace removed at both ends."""
    return F.regexp_replace(_col(text), f"^{WS}+|{WS}+\\z", "")


def sentences(text: Column | str) -> Column:
    """Pieces between literal ". " separators, empty pieces kept."""
    return F.split(_col(text), SENTENCE_BREAK, -1)


def tokens(text: Column | str) -> Column:
    """Lower-cased letter runs and at signs, in text order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN), 0)


def starts_with_word(text: Column | str) -> Column:
    """True when the first code point is not whitespace; looks at that one only."""
    return F.coalesce(F.substring(_col(text), 1, 1).rlike(NON_WS), F.lit(False))


def ends_with_word(text: Column | str) -> Column:
    """True when the last code point is not whitespace; looks at that one only."""
    return F.coalesce(F.substring(_col(text), -1, 1).rlike(NON_WS), F.lit(False))
