"""Merkle fingerprints of whole texts: root, sections, paragraphs.

A text's leaves are its paragraphs (lines). Long ones are cut before words chosen
by their own hash, about every eighth, so a cut depends only on the text around
it. A section is a run of leaves that ends after a leaf chosen in the same way.
The root hashes the sections, a section its leaves, a leaf its bytes.

The fingerprint is a string: 16 hex digits of the root, then for each section
``/``, 16 digits of the section, ``:`` and 8 digits for each leaf. Equal roots
mean equal texts; sections found in both texts need no look at their leaves, and
what is left shows where the texts differ.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from docsift.llm.shingles import BYTE_VALUES, mix, powers, span_hashes, text_slices, word_spans

#: One word in so many starts a new leaf inside a paragraph.
LEAF_WORDS = 8
#: One leaf in so many ends a section.
SECTION_LEAVES = 8
#: Bytes of text hashed at once: few, so that their hashes stay in a core's cache.
SLICE_BYTES = 1 << 16
RAW_BYTES = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE = 0xD6E8FEB86659FD93


def _together(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One hash of each run of hashes; ``firsts`` has the place where each run starts."""
    sizes = np.diff(firsts, append=len(hashes))
    places = np.arange(len(hashes)) - np.repeat(firsts, sizes)
    factors = powers(PLACE, max(len(hashes), SLICE_BYTES))  # one table for all slices, so it is not made again
    sums = np.add.reduceat(hashes * factors[places], firsts)
    return mix(sums + sizes.astype(np.uint64))


def _slice_fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprints of texts that lie one after another in ``data``."""
    filled = np.diff(offsets) > 0
    if not filled.any():
        return ["0" * 16] * len(filled)
    # A leaf starts with a text, after a line break and at a chosen word.
    starts, ends = word_spans(data, offsets)
    chosen = span_hashes(data, starts, ends, BYTE_VALUES) % np.uint64(LEAF_WORDS) == 0
    is_cut = np.concatenate([[False], data == ord("\n")])
    is_cut[offsets] = is_cut[starts[chosen]] = True
    cuts = np.flatnonzero(is_cut)
    leaves = span_hashes(data, cuts[:-1], cuts[1:], RAW_BYTES)
    # A section starts with a text and after a chosen leaf.
    text_leaves = np.searchsorted(cuts, offsets)
    is_bound = np.concatenate([[False], leaves % np.uint64(SECTION_LEAVES) == 0])
    is_bound[text_leaves] = True
    bounds = np.flatnonzero(is_bound)
    sections = _together(leaves, bounds[:-1])
    text_sections = np.searchsorted(bounds, text_leaves)
    roots = np.zeros(len(filled), dtype=np.uint64)
    roots[filled] = _together(sections, text_sections[:-1][filled])

    digits = (leaves >> np.uint64(32)).astype(">u4").tobytes().hex()
    branches = [f"/{section:016x}:{digits[8 * a:8 * b]}" for section, (a, b) in zip(sections.tolist(), pairwise(bounds.tolist()))]
    return [f"{root:016x}" + "".join(branches[a:b]) for root, (a, b) in zip(roots.tolist(), pairwise(text_sections.tolist()))]


def merkle_fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; null counts as empty, whose fingerprint is a root alone."""
    return [found for _, data, offsets in text_slices(texts, SLICE_BYTES) for found in _slice_fingerprints(data, offsets)]


def merkle_fingerprint(text: str | None) -> str:
    """The fingerprint of one text."""
    return merkle_fingerprints(pa.array([text], pa.string()))[0]


def _take_shared(one: Counter, other: Counter) -> dict[str, int]:
    """Take what two counts have in common out of both."""
    shared = {item: min(one[item], other[item]) for item in one.keys() & other.keys()}
    for item, n in shared.items():
        for counts in (one, other):
            if counts[item] == n:
                counts.pop(item)
            else:
                counts[item] -= n
    return shared


def _section_leaves(sections: Counter) -> Counter:
    return Counter([section[i:i + 8] for section in sections.elements() for i in range(17, len(section), 8)])


def differing_leaves(one: str, other: str) -> tuple[Counter, Counter, int]:
    """Leaves only in the one fingerprint, those only in the other, and how many are in both."""
    a, b = Counter(one.split("/")[1:]), Counter(other.split("/")[1:])
    same = sum((len(section) - 17) // 8 * n for section, n in _take_shared(a, b).items())
    left, right = _section_leaves(a), _section_leaves(b)
    same += sum(_take_shared(left, right).values())
    return left, right, same


def fingerprint_likeness(one: str | None, other: str | None) -> float | None:
    """Share of leaves that two fingerprints have in common, 0 to 1; null if one is missing."""
    if one is None or other is None:
        return None
    if one[:16] == other[:16]:
        return 1.0
    left, right, same = differing_leaves(one, other)
    return 2 * same / (2 * same + left.total() + right.total())


# Functions of one batch, not of an iterator: Spark runs those of several columns in one Python worker.
@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(merkle_fingerprints(texts), pa.string())


@F.arrow_udf(DoubleType())
def _likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([fingerprint_likeness(one.as_py(), other.as_py()) for one, other in zip(ones, others)], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The Merkle fingerprint of a text column."""
    return _fingerprints(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two fingerprints are, from 0 (no leaf in common) to 1 (equal texts)."""
    return _likeness(one, other)
