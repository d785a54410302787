"""Token ids of a corpus in Parquet files that can be read in part.

Documents lie in ascending order of id, one list of token ids each. Ids of
documents are delta-encoded and tokens dictionary-encoded; row groups and pages
are small enough for page indexes to skip most of a file when few documents are
wanted. ``id``, ``n_tokens`` and positions can be read without the tokens.

Each row also has its ``part`` (the task that wrote it) and ``offset``, the ids
before it in that part. The global position of a document is its offset plus the
ids of earlier parts, so finding it takes one row per part, not a sort.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsift.llm.chunk_tokens import id_lists, word_encoder
from docsift.llm.workers import only

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary#id": "false",
    "parquet.enable.dictionary#offset": "false",
}
SCHEMA = "part int, offset long, id long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each whole text, append ``end_id`` and write the ids to a new folder ``path``.

    Null and empty texts have the end id only. Rows without an id come first;
    rows that share an id are all kept, ordered by text. An empty table gives
    files without rows. Other columns are not read.
    """
    tokenizer = Path(tokenizer_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, offset = only(word_encoder, tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            lists = [np.append(encode(text or ""), np.int32(end_id)) for text in batch.column("text").to_pylist()]
            sizes = np.array([len(ids) for ids in lists], dtype=np.int64)
            ends = offset + np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(lists), part, np.int32)), "offset": pa.array(ends - sizes),
                "id": batch.column("id"), "n_tokens": pa.array(sizes), "tokens": id_lists(lists)})
            offset = int(ends[-1]) if len(ends) else offset

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInArrow(run, SCHEMA).write.options(**WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, tokens`` of each document; ``start`` counts all ids before it.

    Columns that are not used are not read, and a filter on ``id`` skips row
    groups and pages.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # One row for each task that wrote.
    return (rows.join(F.broadcast(parts), "part")
            .select("id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "tokens"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    kept = [c for c in tokens.columns if c != "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    schema = tokens.select(*kept, F.lit(0).cast("long").alias("ids_crc32")).schema
    return tokens.mapInArrow(run, schema)
