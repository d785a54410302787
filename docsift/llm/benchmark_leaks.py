"""Benchmark items that stand in training documents.

The items are indexed for BM25. Every passage of every document is a query, and
block-max WAND finds all items whose score reaches a share of the score that an
item has for itself, without scoring the others. A hit counts as a leak if enough
word sequences of the item stand in the passage; of an item with a separate answer,
enough of both the question and the answer.

Passages overlap by half and are twice as long as the longest item, so each copy of
an item lies in one passage as a whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.shingles import shingle_hashes, text_slices, word_hashes
from docsift.llm.storage import stored

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score that a passage needs.
LEAST_SCORE = 0.5
#: Share of the word sequences of an item, or of its question and answer each, that must stand in the passage.
LEAST_OVERLAP = 0.5
SEQUENCE = 3
#: What common terms may add to an item's score in the first look at a passage.
COMMON_SHARE = 0.25
#: Postings under one maximum.
BLOCK = 64
#: Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000


class Postings(NamedTuple):
    items: list[int]
    scores: list[float]
    most: float
    block_most: list[float]


class Hit(NamedTuple):
    item: int
    score: float
    question: float
    answer: float


class ItemStatistics(NamedTuple):
    """Number and mean length of all items, and how many of them hold each term, terms ascending."""

    items: int
    mean_words: float
    terms: np.ndarray
    spread: np.ndarray


class BenchmarkIndex:
    """An inverted index of items ``(item_id, question, answer)`` with scores relative to each item's own.

    ``corpus`` describes all items of the benchmark, of which these may be a part.
    """

    def __init__(self, items: pd.DataFrame, corpus: ItemStatistics):
        texts = pa.array(items["question"] + "\n" + items["answer"], pa.string())
        words, parts = [], []
        answers = [len(w) for w in _words(pa.array(items["answer"], pa.string()))]
        for own, answer in zip(_words(texts), answers):
            cut = None
            if 0 < answer < len(own) and len(own) >= 2 * SEQUENCE:
                cut = min(max(len(own) - answer, SEQUENCE), len(own) - SEQUENCE)
            words.append(own)
            parts.append([_sequences(own)] * 2 if cut is None else [_sequences(own[:cut]), _sequences(own[cut:])])
        # Items of fewer words than a sequence can't be told from ordinary text.
        usable = [i for i, own in enumerate(words) if len(own) >= SEQUENCE]
        self.ids = items["item_id"].to_numpy()[usable]
        self.parts = [parts[i] for i in usable]
        words = [words[i] for i in usable]
        self.half = max(64, *map(len, words)) if words else 64
        self.terms, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pairs, counts = np.unique(places * max(len(words), 1) + owner, return_counts=True)
        term, item = np.divmod(pairs, max(len(words), 1))
        sizes = np.bincount(owner, minlength=len(words))
        spread = corpus.spread[np.searchsorted(corpus.terms, self.terms)]
        rarity = np.log(1 + (corpus.items - spread + 0.5) / (spread + 0.5))
        scores = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[item] / max(corpus.mean_words, 1)))
        scores = scores / np.bincount(item, scores, minlength=len(words))[item]
        bounds = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.postings = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = scores[a:b].tolist()
            self.postings.append(Postings(item[a:b].tolist(), own, max(own), [max(own[i:i + BLOCK]) for i in range(0, b - a, BLOCK)]))
        self.item, self.scores, self.bounds = item, scores, bounds
        # Common terms add little to any item. Together they may add up to ``COMMON_SHARE`` to each;
        # only items that rarer terms bring near enough to the least score are looked at.
        self.common = np.zeros(len(words))
        self.rare = np.ones(len(self.terms), dtype=bool)
        for one in np.argsort(-spread, kind="stable"):
            own = slice(bounds[one], bounds[one + 1])
            more = self.common[item[own]] + scores[own]
            if more.max() <= COMMON_SHARE:
                self.common[item[own]] = more
                self.rare[one] = False

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items whose score for distinct terms reaches ``LEAST_SCORE`` (block-max WAND)."""
        found = []
        cursors = [[p.items[0], 0, p] for p in map(self.postings.__getitem__, terms)]
        while True:
            cursors.sort(key=lambda cursor: cursor[0])
            bound, pivot = 0.0, None
            for i, (item, _, postings) in enumerate(cursors):
                bound += postings.most
                if bound >= LEAST_SCORE:
                    pivot = item
                    break
            if pivot is None:
                return found
            last = i
            while last + 1 < len(cursors) and cursors[last + 1][0] == pivot:
                last += 1
            bound, skip_to = 0.0, cursors[last + 1][0] if last + 1 < len(cursors) else len(self.ids)
            for cursor in cursors[:last + 1]:
                postings = cursor[2]
                cursor[1] = bisect_left(postings.items, pivot, cursor[1])
                if cursor[1] < len(postings.items):
                    block = cursor[1] // BLOCK
                    bound += postings.block_most[block]
                    skip_to = min(skip_to, postings.items[min((block + 1) * BLOCK, len(postings.items)) - 1] + 1)
            if bound >= LEAST_SCORE:
                score = sum(c[2].scores[c[1]] for c in cursors[:last + 1]
                            if c[1] < len(c[2].items) and c[2].items[c[1]] == pivot)
                if score >= LEAST_SCORE:
                    found.append((pivot, score))
                skip_to = pivot + 1
            skip_to = max(skip_to, pivot + 1)
            for cursor in cursors[:last + 1]:
                cursor[1] = bisect_left(cursor[2].items, skip_to, cursor[1])
                cursor[0] = cursor[2].items[cursor[1]] if cursor[1] < len(cursor[2].items) else None
            cursors = [cursor for cursor in cursors if cursor[0] is not None]

    def _promising(self, half: np.ndarray, term: np.ndarray, halves: int) -> np.ndarray:
        """Passages, by their first half, in which rare terms leave some item a chance."""
        half, term = half[self.rare[term]], term[self.rare[term]]
        sizes = self.bounds[term + 1] - self.bounds[term]
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[term] - np.cumsum(sizes) + sizes, sizes)
        pairs = np.repeat(half, sizes) * len(self.ids) + self.item[at]
        pairs, place = np.unique(np.concatenate([pairs, pairs - len(self.ids)]), return_inverse=True)
        bound = np.bincount(place, np.tile(self.scores[at], 2), minlength=len(pairs))
        result = np.zeros(halves + 1, dtype=bool)
        result[pairs[bound + self.common[pairs % len(self.ids)] >= LEAST_SCORE] // len(self.ids)] = True
        return result

    def leaks(self, column: pa.Array) -> Iterator[list[Hit]]:
        """The items that leaked into each text, each with its best passage."""
        for _, data, offsets in text_slices(column):
            words, bounds = word_hashes(data, offsets)
            if not len(self.ids) or not len(words):
                yield from ([] for _ in offsets[1:])
                continue
            # Halves of passages: each text starts a new one, and each counts a term once.
            counts = np.diff(bounds)
            halves = -(-counts // self.half)
            first_half = np.concatenate([[0], np.cumsum(halves)])
            place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
            half = np.repeat(first_half[:-1], counts) + place // self.half
            at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
            known = self.terms[at] == words
            pairs = np.unique(half[known] * len(self.terms) + at[known])
            owner, term = np.divmod(pairs, len(self.terms))
            starts = np.searchsorted(owner, np.arange(first_half[-1] + 2))
            promising = self._promising(owner, term, first_half[-1])
            for row in range(len(counts)):
                best: dict[int, Hit] = {}
                for h in np.flatnonzero(promising[first_half[row]:first_half[row + 1]]) + first_half[row]:
                    end = min(h + 2, first_half[row + 1])
                    low = bounds[row] + (h - first_half[row]) * self.half
                    passage = None
                    for item, score in self.search(np.unique(term[starts[h]:starts[end]]).tolist()):
                        if passage is None:
                            passage = _sequences(words[low:min(low + 2 * self.half, bounds[row + 1])])
                        question, answer = (float(np.isin(part, passage).mean()) for part in self.parts[item])
                        if min(question, answer) >= LEAST_OVERLAP and (item not in best or best[item].score < score):
                            best[item] = Hit(item, min(score, 1.0), question, answer)
                yield [best[item] for item in sorted(best)]


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        yield from (words[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _sequences(words: np.ndarray) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([0, len(words)]), SEQUENCE)[0])


def benchmark_indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of all items ``(item_id, text)`` or ``(item_id, question, answer)``, ``ITEMS_PER_PASS`` or so in each.

    Items without an answer are compared as a whole. Null texts are empty. Items of
    fewer than three words are never found. How rare a term is and how long items are
    on average is counted over all items, so scores don't depend on the passes.
    """
    text = "question" if "question" in benchmark.columns else "text"
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select("item_id", F.coalesce(text, F.lit("")).alias("question"),
                             F.coalesce(answer, F.lit("")).alias("answer"))
    passes = -(-items.count() // ITEMS_PER_PASS)
    items = items.withColumn("pass", F.pmod(F.xxhash64("item_id", "question"), F.lit(max(passes, 1))))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, part in zip(_words(batch.column("text")), batch.column("pass").to_pylist()):
                if len(own) >= SEQUENCE:
                    held = np.unique(own).view(np.int64)
                    yield pa.RecordBatch.from_pydict({"pass": pa.array([part] * len(held), pa.int64()), "term": pa.array(held),
                                                      "words": pa.array([len(own)] + [None] * (len(held) - 1), pa.int64())})

    text = F.concat_ws("\n", "question", "answer").alias("text")
    held = stored(items.select("pass", text).mapInArrow(terms, "pass long, term long, words long"), "item-terms")
    count, mean = held.agg(F.count("words"), F.coalesce(F.avg("words"), F.lit(0.0))).first()
    spread = held.groupBy("term").agg(F.count("*").alias("spread"), F.collect_set("pass").alias("passes"))
    for i in range(passes):
        own = spread.where(F.array_contains("passes", F.lit(i).cast("long"))).select("term", "spread").toPandas()
        known = own["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(known)
        corpus = ItemStatistics(count, mean, known[order], own["spread"].to_numpy(np.int64)[order])
        yield BenchmarkIndex(items.where(F.col("pass") == i).toPandas(), corpus)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, item_id, score, question_overlap, answer_overlap`` for each item that leaked into a document.

    Both overlaps of an item without a separate answer are that of the whole item.
    All passages of the whole text are searched. Null and empty texts have no
    leaks. Repeated rows of documents or items give repeated rows. Other columns
    are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, item_id long, score double, question_overlap double, answer_overlap double"

    def searched(index: BenchmarkIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, hit) for i, hits in zip(batch.column("id").to_pylist(), index.leaks(batch.column("text"))) for hit in hits]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([i for i, _ in found], pa.int64()),
                    "item_id": pa.array([int(index.ids[hit.item]) for _, hit in found], pa.int64()),
                    "score": pa.array([hit.score for _, hit in found], pa.float64()),
                    "question_overlap": pa.array([hit.question for _, hit in found], pa.float64()),
                    "answer_overlap": pa.array([hit.answer for _, hit in found], pa.float64())})
        return rows.mapInArrow(run, schema)

    result = rows.sparkSession.createDataFrame([], schema)
    for index in benchmark_indexes(benchmark):
        result = result.union(searched(index))
    return result


def has_leak(text: Column | str, index: BenchmarkIndex) -> Column:
    """Whether an item of the index leaked into a text."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([bool(hits) for hits in index.leaks(batch)], pa.bool_())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "boolean")(text)
