"""Small Python statements of the text and reply rules, for brute-force checks."""

from __future__ import annotations

import json
import re

PY_WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B))
         + "    　")


def words(text):
    return text.split()


def is_blank(text):
    return text is None or text.strip() == ""


def limit_words(text, n):
    w = text.split()
    return (" ".join(w[:n]), True) if len(w) > n else (text, False)


def sentences(text):
    return text.split(". ")


def candidate(reply):
    if reply is None:
        return None
    i, j = reply.find("{"), reply.rfind("}")
    return reply[i:j + 1] if i >= 0 and j > i else None


def parse(reply):
    """(parsed, value dict or None) under strict JSON with double quotes."""
    c = candidate(reply)
    if c is None:
        return False, None
    try:
        v = json.loads(c)
    except ValueError:
        return False, None
    if not isinstance(v, dict) or not all(k in v for k in ("category_id", "confidence", "explanation")):
        return False, None
    return True, v


def coerce_id(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value == value and abs(value) != float("inf") else None
    if isinstance(value, str) and re.fullmatch(r"[%s]*[+-]?[0-9]+[%s]*" % (re.escape(PY_WS), re.escape(PY_WS)), value):
        return int(value)
    return None


def confidence(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and re.fullmatch(
            r"[%s]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[%s]*" % (re.escape(PY_WS), re.escape(PY_WS)),
            value):
        return float(value)
    return None
