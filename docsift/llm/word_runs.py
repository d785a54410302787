"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of words with a smallest period, long enough and holding enough
periods, that no neighbouring word extends. Runs are found with a suffix automaton.
Words are appended one by one. Each append gives the suffixes that end there, a path
of the automaton's links, a new last place. Where a stretch of that path had an
earlier last place, the distance between the two is the period of a square if it is
no more than the stretch's longest suffix. A square is extended to its run.

The path is kept in pieces of equal last place, one stack for each heavy path of the
links, so that an append costs a logarithm of the length on average.

Every run repeats some words in a row after one period. Only stretches that do so
are given to the automaton, so ordinary text costs a sort of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.shingles import mix, powers, span_hashes, text_slices, word_spans

#: Words that a run has at least, and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
RAW_BYTES = np.random.default_rng(41).integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE = 0xA0761D6478BD642F
PLACE_INVERSE = pow(PLACE, -1, 1 << 64)

RUNS = "array<struct<start long, length long, period long>>"


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, longest lengths and the state of each prefix."""
    steps, links, lengths, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = links[state]
        if state >= 0:
            target = steps[state][word]
            if lengths[target] != lengths[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = copy
                    state = links[state]
                links[target] = target = copy
            links[new] = target
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """``(place, period)`` of squares that end at each place in turn, at least one for each run of three periods."""
    links, lengths, prefixes = suffix_links(words)
    by_length = np.argsort(lengths, kind="stable").tolist()
    sizes, heavy, top = [1] * len(links), [-1] * len(links), list(range(len(links)))
    for state in reversed(by_length[1:]):
        up = links[state]
        sizes[up] += sizes[state]
        if heavy[up] < 0 or sizes[heavy[up]] < sizes[state]:
            heavy[up] = state
    for state in by_length:
        if heavy[state] >= 0:
            top[heavy[state]] = top[state]
    pieces: dict[int, list[tuple[int, int]]] = {}
    for place, state in enumerate(prefixes):
        while state > 0:
            length, head = lengths[state], top[state]
            stack, passed = pieces.setdefault(head, []), 0
            while stack and passed < length:
                longest, before = stack[-1]
                if place - before <= min(longest, length):
                    yield place, place - before
                if longest <= length:
                    stack.pop()
                passed = longest
            stack.append((length, place))
            state = links[head]


def _repeated(words: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches covered by sequences of ``least`` words that stand more than once."""
    if len(words) <= least:
        return []
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(PLACE, len(words)), out=sums[1:])
    sequences = mix((sums[least:] - sums[:-least]) * powers(PLACE_INVERSE, len(words))[:len(words) - least + 1])
    ordered = np.sort(sequences)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    at = np.flatnonzero(np.isin(sequences, twice))
    cut = np.flatnonzero(np.diff(at) > least)
    return list(zip(at[np.append(0, cut + 1)].tolist(), (at[np.append(cut, len(at) - 1)] + least).tolist()))


def word_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word hashes, by start and period."""
    runs = []
    for first, end in _repeated(words, max(least_words * (least_periods - 1) // least_periods, 1)):
        own = np.unique(words[first:end], return_inverse=True)[1].tolist()
        known: dict[int, int] = {}
        for place, period in squares(own):
            if known.get(period, 0) > place:
                continue
            start, stop = place - period + 1, place + 1
            while start > 0 and own[start - 1] == own[start - 1 + period]:
                start -= 1
            while stop < len(own) and own[stop] == own[stop - period]:
                stop += 1
            known[period] = stop
            if stop - start >= max(least_words, least_periods * period):
                runs.append((first + start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``id, runs, collapsed`` for every row.

    Words are separated by ASCII white space and compared as they are, upper and
    lower case apart. ``runs`` lists start (word number from 0), length and period, by
    start and then period. ``collapsed`` has the words joined by single spaces,
    without those that some run holds after its first period. ``least_periods`` is 3 or more. Null, empty and
    blank texts have no runs and an empty ``collapsed``. Rows that repeat stay;
    other columns are not read.
    """
    if least_periods < 3:
        raise ValueError("a run has at least three periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            texts = iter(batch.column("text"))
            for _, data, offsets in text_slices(batch.column("text")):
                starts, ends = word_spans(data, offsets)
                hashes = span_hashes(data, starts, ends, RAW_BYTES) if len(data) else np.zeros(0, np.uint64)
                bounds = np.searchsorted(starts, offsets)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    words = (next(texts).as_py() or "").encode().split()
                    runs = word_runs(hashes[a:b], least_words, least_periods)
                    if runs:
                        kept = np.ones(len(words), dtype=bool)
                        for start, length, period in runs:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    found.append([dict(zip(("start", "length", "period"), one)) for one in runs])
                    collapsed.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind), pa.array(collapsed, pa.string())],
                                             names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id long, runs {RUNS}, collapsed string")
