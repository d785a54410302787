"""Language of whole texts by character models with interpolated Kneser-Ney smoothing.

Texts become letters in lower case; everything else is one gap. All sequences of
five letters or gaps in the labelled texts are counted with Spark, and so are the
shorter sequences and contexts that smoothing needs. Tasks write all counts to the
shared work folder as sorted arrays, each sequence packed into 60 bits. Tasks that
judge texts map these files into memory, so models may outgrow any one process.

A text gets the language with the lowest cross-entropy per letter. It is rejected
if that is far higher than other texts of the language have. What these have is
measured on texts outside the model: half of the labelled texts is judged by
counts from the other half, and the other way round.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsift.llm.storage import stored
from docsift.llm.workers import only, release
from docsift.session import run_dir

ORDER = 5
LETTER_BITS = 12
#: Values that a worker keeps of sequences it has met; others are computed again each time.
KEPT_VALUES = 1 << 23
#: Bits of the hash that finds most of the kept sequences at once.
SLOT_BITS = 21
#: Share of labelled texts beyond which a text counts as strange, and how many times as far off it has to be.
CALIBRATION_SHARE, CALIBRATION_MARGIN = 0.999, 2.0
#: Quantiles are off by one in so many texts at most.
QUANTILE_ACCURACY = 100_000
#: Letters from which a longer text makes the choice no more certain, and its entropy no steadier.
CERTAIN_LETTERS, STEADY_LETTERS = 20, 100
#: Sequences counted or looked up at once.
BATCH_LETTERS = 1 << 19

UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A number of 12 bits for each code point: 0 for what is no letter; rare scripts share numbers."""
    codes = np.zeros(0x110000, dtype=np.uint64)
    for point in range(0x32400):  # no letters lie above
        if (char := chr(point)).isalpha():
            lower = ord(char.lower()[0])
            codes[point] = lower if lower < 2048 else 2048 + lower * 40503 % 2048
    return codes


def letters(text: str) -> np.ndarray:
    """The text's letters with gaps as 0, after the gaps that begin it."""
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    before = np.concatenate([[0], codes[:-1]])
    return np.concatenate([np.zeros(ORDER - 1, np.uint64), codes[(codes > 0) | (before > 0)]])


def sequences(texts: list[np.ndarray]) -> np.ndarray:
    """The packed sequence that ends at each letter of each text."""
    packed = []
    for codes in texts:
        out = codes[ORDER - 1:].copy()
        for back in range(1, ORDER):
            out |= codes[ORDER - 1 - back:len(codes) - back] << np.uint64(LETTER_BITS * back)
        packed.append(out)
    return np.concatenate([np.zeros(0, np.uint64), *packed])


def batches_of_letters(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """Letters of each text in turn, in lists of about ``BATCH_LETTERS``."""
    held, size = [], 0
    for text in column:
        held.append(letters(text.as_py() or ""))
        size += len(held[-1])
        if size >= BATCH_LETTERS:
            yield held
            held, size = [], 0
    if held:
        yield held


class Run(NamedTuple):
    """Where a file holds sorted counts of one language: sequences of ``order`` letters, or their contexts."""

    lang: str
    order: int
    contexts: bool
    first: int
    path: str
    start: int
    size: int
    ones: int
    twos: int


def _levels(counts: DataFrame) -> DataFrame:
    """``lang, order, contexts, sequence, n, kinds`` for all orders, from the counts of the longest sequences."""
    levels, found = [], counts
    for order in range(ORDER, 0, -1):
        context = F.shiftright("sequence", LETTER_BITS).alias("sequence")
        levels.append(found.select("lang", F.lit(order).alias("order"), F.lit(False).alias("contexts"), "sequence", "n",
                                   F.lit(1).cast("long").alias("kinds")))
        levels.append(found.groupBy("lang", context).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).select(
            "lang", F.lit(order).alias("order"), F.lit(True).alias("contexts"), "sequence", "n", "kinds"))
        # A shorter sequence counts once for each letter that can stand before it.
        shorter = F.col("sequence").bitwiseAND(F.lit((1 << LETTER_BITS * (order - 1)) - 1)).alias("sequence")
        found = found.groupBy("lang", shorter).agg(F.count("*").alias("n"))
    return reduce(DataFrame.union, levels)


def _write_models(counts: DataFrame) -> tuple[Run, ...]:
    """Write all counts as sorted arrays to the shared work folder."""
    folder = run_dir(counts.sparkSession, "language-models")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        table = pa.Table.from_batches(held)
        values = np.stack([table[name].to_numpy() for name in ("sequence", "n", "kinds")])
        langs = table["lang"].combine_chunks().dictionary_encode()
        kinds = np.stack([langs.indices.to_numpy(), table["order"].to_numpy(), table["contexts"].to_numpy()])
        starts = np.flatnonzero(np.append(True, (kinds[:, 1:] != kinds[:, :-1]).any(axis=0)))
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = uuid.uuid4().hex
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(values.tobytes())
        runs = [Run(langs.dictionary[int(kinds[0, a])].as_py(), int(kinds[1, a]), bool(kinds[2, a]), int(values[0, a]),
                    f"{folder}/{name}", int(a), int(b - a), int((values[1, a:b] == 1).sum()), int((values[1, a:b] == 2).sum()))
                for a, b in zip(starts, [*starts[1:], len(table)])]
        yield pa.RecordBatch.from_pylist([run._asdict() for run in runs])

    place = ["lang", "order", "contexts", "sequence"]
    written = _levels(counts).repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(
        write, "lang string, order long, contexts boolean, first long, path string, start long, size long, ones long, twos long")
    return tuple(sorted(Run(*row) for row in written.collect()))


def _mapped(uri: str) -> np.ndarray:
    """Sequences, counts and kinds of a file, mapped into memory."""
    system, path = FileSystem.from_uri(uri)
    if isinstance(system, LocalFileSystem):
        return np.memmap(path, np.int64, "r").reshape(3, -1)
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, np.int64, "r").reshape(3, -1)


def _look_up(runs: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Count and kinds of each sequence; 0 for those that are missing."""
    keys, place = np.unique(wanted, return_inverse=True)
    found = np.zeros((2, len(keys)))
    bounds = [*np.searchsorted(keys, [run[0, 0] for run in runs]), len(keys)]
    for run, a, b in zip(runs, bounds, bounds[1:]):
        at = np.minimum(np.searchsorted(run[0], keys[a:b]), run.shape[1] - 1)
        found[:, a:b] = run[1:, at] * (run[0, at] == keys[a:b])
    return found[:, place]


class CharacterModel:
    """Probabilities of the last letter of a sequence, given the others, in one language."""

    def __init__(self, runs: list[Run], files: dict[str, np.ndarray]):
        self.counts: dict[tuple[int, bool], list[np.ndarray]] = defaultdict(list)
        rare = np.zeros((ORDER + 1, 2))
        for run in sorted(runs):
            self.counts[run.order, run.contexts].append(np.asarray(files[run.path])[:, run.start:run.start + run.size])
            rare[run.order] += (0, 0) if run.contexts else (run.ones, run.twos)
        self.discounts = [ones / (ones + 2 * twos) if ones and twos else 0.5 for ones, twos in rare]

    def probability(self, wanted: np.ndarray) -> np.ndarray:
        result = np.full(len(wanted), 0.5 ** LETTER_BITS)
        for order in range(1, ORDER + 1):
            sequence, discount = wanted & ((1 << LETTER_BITS * order) - 1), self.discounts[order]
            count, _ = _look_up(self.counts[order, False], sequence)
            total, kinds = _look_up(self.counts[order, True], sequence >> LETTER_BITS)
            result *= np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            result += np.maximum(count - discount, 0) / np.maximum(total, 1)
        return result


def _slot(sequence: np.ndarray) -> np.ndarray:
    return (sequence.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


class Surprise:
    """Bits that each sequence costs in each language; those met first are kept, as far as there is room."""

    def __init__(self, runs: tuple[Run, ...]):
        files = {path: _mapped(path) for path in {run.path for run in runs}}
        self.models = [CharacterModel([run for run in runs if run.lang == lang], files)
                       for lang in sorted({run.lang for run in runs})]
        self.known = np.zeros(1, np.int64)
        self.bits = self._compute(self.known)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)

    def _compute(self, wanted: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(model.probability(wanted)) for model in self.models], axis=1).astype(np.float32)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        at = self.slots[_slot(wanted)]
        other = np.flatnonzero(self.known[at] != wanted)  # new, or in a slot that another sequence has
        at[other] = np.minimum(np.searchsorted(self.known, wanted[other]), len(self.known) - 1)
        bits = self.bits[at]
        missing = other[self.known[at[other]] != wanted[other]]
        if len(missing):
            new, place = np.unique(wanted[missing], return_inverse=True)
            computed = self._compute(new)
            bits[missing] = computed[place]
            if self.bits.size + computed.size <= KEPT_VALUES:
                at = np.searchsorted(self.known, new)
                self.known, self.bits = np.insert(self.known, at, new), np.insert(self.bits, at, computed, axis=0)
                self.slots[_slot(self.known)] = np.arange(len(self.known))
        return bits


class LanguageModels:
    """The character models of all languages, by their files, and the limits of rejection."""

    def __init__(self, runs: tuple[Run, ...]):
        self.runs = runs
        self.names = sorted({run.lang for run in runs})
        #: For each language the usual cross-entropy, and how far off a text of one letter may be.
        self.usual, self.limits = np.zeros(len(self.names)), np.full(len(self.names), np.inf)

    def choose(self, texts: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Language (-1: none), certainty, cross-entropy, number of letters and rejection of each text."""
        sizes = np.array([len(codes) - ORDER + 1 for codes in texts])
        entropy = np.zeros((len(texts), len(self.names)))
        lettered = np.array([bool(codes.any()) for codes in texts]) & bool(self.names)
        if lettered.any():
            wanted = sequences([codes for codes, has in zip(texts, lettered) if has])
            bits = only(Surprise, self.runs).of(wanted.view(np.int64))
            starts = np.concatenate([[0], np.cumsum(sizes[lettered])[:-1]])
            entropy[lettered] = np.add.reduceat(bits, starts, axis=0, dtype=np.float64) / sizes[lettered, None]
        if not self.names:
            zero = np.zeros(len(texts))
            return {"best": zero.astype(int) - 1, "score": zero, "entropy": zero, "size": sizes, "rejected": zero == 0}
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        certain = np.exp2((lowest[:, None] - entropy) * np.minimum(sizes, CERTAIN_LETTERS)[:, None]).sum(axis=1)
        strange = (lowest - self.usual[best]) * np.sqrt(np.minimum(sizes, STEADY_LETTERS)) > self.limits[best]
        return {"best": np.where(lettered, best, -1), "score": np.where(lettered, 1 / certain, 0.0),
                "entropy": lowest, "size": sizes, "rejected": ~lettered | strange}


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModels:
    """Learn from all rows that have a language; null and empty texts teach nothing.

    The counts cover every labelled text, and so do the limits of rejection, each
    language by itself. A language whose texts all lie in one half, such as one with
    a single text, has no limit. Without labelled rows there is no language and every
    text is rejected.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(text_col), F.lit(2)).cast("int").alias("half"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        totals: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            owners = list(zip(batch.column("lang").to_pylist(), batch.column("half").to_pylist()))
            for owner in set(owners):
                for texts in batches_of_letters(batch.column("text").filter(pa.array([own == owner for own in owners]))):
                    found, counts = np.unique(sequences(texts), return_counts=True)
                    if owner in totals:
                        found, place = np.unique(np.concatenate([totals[owner][0], found]), return_inverse=True)
                        counts = np.bincount(place, np.concatenate([totals[owner][1], counts])).astype(np.int64)
                    totals[owner] = found, counts
        for (lang, half), (found, counts) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()), "half": pa.array([half] * len(found), pa.int32()),
                "sequence": pa.array(found.view(np.int64)), "n": pa.array(counts)})

    halves = stored(rows.mapInArrow(count, "lang string, half int, sequence long, n long")
                    .groupBy("lang", "half", "sequence").agg(F.sum("n").alias("n")), "language-counts")
    learned = LanguageModels(_write_models(halves.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))))

    def judged(half: int) -> DataFrame:
        """The texts of one half that are told apart by the models of the other, by their own language."""
        models = LanguageModels(_write_models(halves.where(F.col("half") != half).select("lang", "sequence", "n")))
        texts = rows.where(F.col("half") == half).select(F.xxhash64("lang").alias("doc_id"), "text")
        return detect_languages(texts, models).where("letters > 0 and id = xxhash64(lang)").select("lang", "entropy", "letters")

    seen = stored(judged(0).union(judged(1)), "language-entropies")
    usual = seen.groupBy("lang").agg(F.percentile_approx("entropy", 0.5, QUANTILE_ACCURACY).alias("usual"))
    off = (F.col("entropy") - F.col("usual")) * F.sqrt(F.least("letters", F.lit(STEADY_LETTERS)))
    limits = seen.join(F.broadcast(usual), "lang").groupBy("lang", "usual").agg(
        F.percentile_approx(off, CALIBRATION_SHARE, QUANTILE_ACCURACY).alias("off"))
    for row in limits.collect():
        i = learned.names.index(row.lang)
        learned.usual[i], learned.limits[i] = row.usual, CALIBRATION_MARGIN * max(row.off, 1.0)
    return learned


def detect_languages(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``id, lang, score, entropy, letters, rejected`` of each whole text.

    ``lang`` is the likeliest learned language even if the text is rejected, and
    ``und`` for a text that is null or has no letter. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.names, UNKNOWN], dtype=object)
        for batch in batches:
            row = 0
            for texts in batches_of_letters(batch.column("text")):
                found = models.choose(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(texts)), pa.array(names[found["best"]], pa.string()),
                     pa.array(found["score"]), pa.array(found["entropy"]), pa.array(found["size"].astype(np.int64)),
                     pa.array(found["rejected"])],
                    names=["id", "lang", "score", "entropy", "letters", "rejected"])
                row += len(texts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, lang string, score double, entropy double, letters long, rejected boolean")


def is_identified(text: Column | str, models: LanguageModels) -> Column:
    """Whether a text is accepted as written in a learned language."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rejected = [models.choose(texts)["rejected"] for texts in batches_of_letters(batch)]
            yield pa.array(~np.concatenate([np.zeros(0, bool), *rejected]))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "boolean")(text)
