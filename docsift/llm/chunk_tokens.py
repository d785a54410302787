"""Subword ids of whole texts, with each distinct word segmented once.

Both tokenizers here never join pieces across the white space that separates
words, so a text's ids are the ids of its words in order. Natural text repeats
its words, so a table from word to ids replaces most calls of the tokenizer.
Each Python worker has its own table, and drops that of a SentencePiece model when
a task ends. It holds at most ``TABLE_WORDS`` words between documents. Beyond that it
keeps the half that it met first, where the common words are; this changes no id. One
table for the whole corpus would need a shuffle of every word and place.

Vocabulary files are read once by the caller and shipped with the job, so
executors need no copy of the file.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.shingles import text_slices
from docsift.llm.workers import only, release

TABLE_WORDS = 500_000
MARKER = "▁"
#: Marked words: white-space markers, then everything up to the next marker.
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
#: Holds what a model may rewrite before it segments: ligatures, wide letters, tabs, runs of spaces.
PROBE = f" a  b\tc\n {MARKER}d ﬁ ① Ａé  "
#: Up to this letter, lower case and composed form of single letters are the same everywhere.
LAST_LATIN = "ſ"
#: Byte-level vocabularies write bytes as letters: most as the character of that number, these as later ones.
BYTE_LETTERS = {byte: 162 + byte for byte in range(128, 161)} | {173: 323}
#: Every Latin letter, and marks behind words.
PLAIN_PROBES = ("The", "unforgettably,", "qzx.", "I", "Déjà?!", "x%%%", "l'",
                *(f"a{chr(code)}b" for code in range(192, ord(LAST_LATIN) + 1) if chr(code).isalpha() and chr(code) != "İ"))


class WordTable(dict):
    """Ids of each distinct word met so far, as the bytes of 32-bit numbers."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        super().__init__()
        self.encode = encode

    def ids(self, words: list[str]) -> np.ndarray:
        """The ids of all words, joined by position."""
        if len(self) > TABLE_WORDS:
            kept = list(islice(self.items(), TABLE_WORDS // 2))
            self.clear()
            self.update(kept)
        if new := [word for word in set(words) if word not in self]:
            found = self.encode(new)
            ends = (4 * np.cumsum([0, *map(len, found)])).tolist()
            data = np.fromiter(chain.from_iterable(found), dtype=np.int32).tobytes()
            self.update((word, data[a:b]) for word, a, b in zip(new, ends, ends[1:]))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=np.int32)


def piece_encoder(model: bytes):
    """``(encode, decode)`` of a SentencePiece model for single texts."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    # A word after one marker is what the library makes of the bare word; only the lone marker differs.
    lone = processor.encode("a ")[len(processor.encode("a")):]
    table = WordTable(lambda words: [ids if word else lone
                                     for word, ids in zip(words, processor.encode(words, num_threads=1))])

    def by_words(text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.int32)
        if "  " in text or MARKER in text or text[0] == " ":
            return table.ids([word[1:] for word in MARKED_WORD.findall(" " + text)])
        return table.ids(text.split(" "))

    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    separate = not any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)
    if separate and by_words(PROBE).tolist() == processor.encode(PROBE):
        return by_words, processor.decode
    return lambda text: np.array(processor.encode(text), dtype=np.int32), processor.decode


def word_encoder(tokenizer: bytes):
    """``encode`` of a tokenizers file that drops white space between words."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    model = library.model

    def whole(text: str) -> list[int]:
        return library.encode(text, add_special_tokens=False).ids

    marks = lru_cache(maxsize=10_000)(whole)

    def plain(word: str) -> list[int] | None:
        """Ids of Latin letters with any ASCII marks behind; these need no normalising or splitting."""
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha():
            return None
        low = stem.lower()
        if not low.isascii():
            if max(stem) > LAST_LATIN or "İ" in stem:
                return None
            low = low.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = [token.id for token in model.tokenize(low)]
        return ids if len(stem) == len(word) else ids + marks(word[len(stem):])

    if any(plain(word) != whole(word) for word in PLAIN_PROBES):
        def plain(word: str) -> None:
            return None

    table = WordTable(lambda words: [plain(word) or whole(word) for word in words])

    def by_words(text: str) -> np.ndarray:
        return table.ids(text.replace("\n", " ").split(" "))

    if by_words(PROBE).tolist() == whole(PROBE):
        return by_words
    return lambda text: np.array(whole(text), dtype=np.int32)


def id_lists(texts: list[np.ndarray]) -> pa.ListArray:
    """One Arrow list of ids per text."""
    ends = np.cumsum([0, *map(len, texts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *texts])))


def encoded_batches(batches: Iterator[pa.RecordBatch], encode: Callable[[str], np.ndarray],
                    decode: Callable[[list[int]], str] | None = None) -> Iterator[pa.RecordBatch]:
    """``id, tokens`` and with ``decode`` also ``decoded`` of every row of ``id, text``.

    Spark hands over thousands of texts at once, whose words, ids and decoded texts
    take several times their size. So about a megabyte of text is encoded at a time.
    """
    for batch in batches:
        for row, _, offsets in text_slices(batch.column("text")):
            part = batch.slice(row, len(offsets) - 1)
            texts = [encode(text or "") for text in part.column("text").to_pylist()]
            columns = {"id": part.column("id"), "tokens": id_lists(texts)}
            if decode:
                columns["decoded"] = pa.array([decode(ids.tolist()) if len(ids) else "" for ids in texts], pa.string())
            yield pa.RecordBatch.from_pydict(columns)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  decode: bool = False) -> DataFrame:
    """Encode each whole text with a SentencePiece model, exactly as the library does.

    Returns ``id, tokens array<int>`` for every row, without begin or end ids,
    and with ``decode`` also ``decoded``, the library's text of those ids. Null
    and empty texts have no ids and decode to an empty text. Rows are neither
    merged nor ordered; other columns are not read.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, to_text = only(piece_encoder, model)
        yield from encoded_batches(batches, to_ids, to_text if decode else None)
        del to_ids, to_text
        release()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, tokens array<int>" + ", decoded string" * decode)
