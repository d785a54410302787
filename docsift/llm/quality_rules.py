"""Text quality by a sparse ensemble of rules over statistics.

Small trees are grown on statistics of labelled texts. Each path from a root to a
node below it is a rule, a conjunction of comparisons. A logistic regression with
a lasso penalty weighs the rules and drops most. What is left is compiled into one
Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from docsift.llm.shingles import text_slices, word_hashes
from docsift.llm.storage import stored
from docsift.llm.workers import release

#: Labelled texts, about, that a model is fitted on at most.
MAX_LABELLED = 20_000
TREES, DEPTH, PENALTY = 20, 3, 0.001
FIT_TASKS = 4

STATISTICS = ("words", "word_bytes", "capitals", "digits", "symbols", "stops", "exclamations", "distinct_words",
              "commonest_word", "lines", "repeated_lines", "other_bytes")
TYPE = StructType([StructField(name, DoubleType()) for name in STATISTICS])

#: Kinds of bytes, each counted per word.
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "stops": b".,;:?", "exclamations": b"!", "other_bytes": bytes(range(128, 256)),
}
SPACES = b" \t\n\v\f\r"


def statistics_of(column: pa.Array) -> pa.StructArray:
    """Statistics of whole texts; a text without words has zeros only."""
    parts = {name: [] for name in STATISTICS}
    for _, data, offsets in text_slices(column):
        hashes, bounds = word_hashes(data, offsets)
        words = np.diff(bounds)
        per_word = np.maximum(words, 1)

        def total(members: bytes) -> np.ndarray:
            table = np.zeros(256, dtype=bool)
            table[list(members)] = True
            return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])

        parts["words"].append(np.log1p(words))
        parts["word_bytes"].append((np.diff(offsets) - total(SPACES)) / per_word)
        for name, members in KINDS.items():
            parts[name].append(total(members) / per_word)
        lines = total(b"\n")
        parts["lines"].append(lines / per_word)
        repeats = np.zeros((3, len(words)))
        for i in np.flatnonzero(words):
            counts = np.unique(hashes[bounds[i]:bounds[i + 1]], return_counts=True)[1]
            repeats[:2, i] = len(counts) / words[i], counts.max() / words[i]
            if lines[i]:
                own = bytes(data[offsets[i]:offsets[i + 1]]).split(b"\n")
                repeats[2, i] = 1 - len(set(own)) / len(own)
        for name, values in zip(("distinct_words", "commonest_word", "repeated_lines"), repeats):
            parts[name].append(values)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0), *parts[name]]), pa.float64()) for name in STATISTICS], list(STATISTICS))


@F.arrow_udf(TYPE)
def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    release()
    for batch in batches:
        yield statistics_of(batch)


def text_statistics(text: Column | str) -> Column:
    """A struct of statistics of each whole text, never null."""
    return _statistics(text)


class Rule(NamedTuple):
    """Comparisons ``(statistic, above, threshold)`` that must all hold."""

    comparisons: frozenset[tuple[str, bool, float]]

    def holds(self, statistics: str) -> Column:
        result = F.lit(True)
        for name, above, threshold in sorted(self.comparisons):
            value = F.col(f"{statistics}.{name}")
            result = result & (value > threshold if above else value <= threshold)
        return result

    def matches(self, statistics: pa.StructArray) -> np.ndarray:
        """The same for a batch within a task."""
        values = {name: statistics.field(name).to_numpy(zero_copy_only=False) for name, *_ in self.comparisons}
        return np.logical_and.reduce([values[name] > threshold if above else values[name] <= threshold
                                      for name, above, threshold in self.comparisons])


def rule_vector(statistics: Column | str, rules: list[Rule]) -> Column:
    """An array with 1.0 for each rule that holds and 0.0 for the others."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            held = np.column_stack([rule.matches(batch) for rule in rules]).astype(float)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(rules)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(held.ravel()))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "array<double>")(statistics)


class RuleEnsemble(NamedTuple):
    bias: float
    weights: dict[Rule, float]

    def score(self, statistics: str) -> Column:
        """Chance of a good text, 0 to 1, from a column of statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.when(rule.holds(statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(tree) -> set[Rule]:
    """A rule for each node of a fitted tree below its root."""
    rules, waiting = set(), [(tree._java_obj.rootNode(), frozenset())]
    while waiting:
        node, path = waiting.pop()
        if path:
            rules.add(Rule(path))
        if node.subtreeDepth():
            name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
            waiting.append((node.leftChild(), path | {(name, False, threshold)}))
            waiting.append((node.rightChild(), path | {(name, True, threshold)}))
    return rules


def learn_quality(labelled: DataFrame) -> RuleEnsemble:
    """Fit rules on ``(statistics, label)``, labels 0 or 1; rows with a null are left out.

    About ``MAX_LABELLED`` rows are used, chosen by a hash of their statistics. If
    all labels are equal or there are none, every text scores their smoothed mean.
    """
    labelled = labelled.where("statistics is not null and label in (0, 1)").select(
        "statistics", F.col("label").cast("double").alias("label"))
    one_in = -(-labelled.count() // MAX_LABELLED) or 1
    sample = F.pmod(F.xxhash64(*(f"statistics.{name}" for name in STATISTICS)), F.lit(one_in)) == 0
    labelled = stored(labelled.where(sample), "labelled-statistics")
    count, good = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < count:
        return RuleEnsemble(math.log((good + 1) / (count - good + 1)), {})

    def vectors(features: Column) -> DataFrame:
        return labelled.select("label", array_to_vector(features).alias("features")).coalesce(FIT_TASKS)

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(
        vectors(F.array(*(f"statistics.{name}" for name in STATISTICS))))
    rules = sorted(set().union(*map(tree_rules, forest.trees)), key=lambda rule: sorted(rule.comparisons))
    if not rules:
        return RuleEnsemble(math.log(good / (count - good)), {})
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=50).fit(
        vectors(rule_vector("statistics", rules)))
    return RuleEnsemble(float(fitted.intercept),
                        {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if w})
