"""Token ids of a corpus as ORC files, in ascending doc_id order.

Each row is one document. ORC stores the ids run-length encoded in stripes that tasks read
side by side, keeps the range of every column per group of rows, and a Bloom filter of the
document ids, so a reader that wants a few documents skips most stripes unread.

Rows carry their place within their part of the files; a small table beside the files says
how many ids lie before each part. Both together give a document's place in the whole corpus
without passing the ids through one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import by_text
from marquee.llm.tokens import word_encoder

#: Rows between two entries of the row index, and how often a Bloom filter may be wrong.
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000"}
_ROWS = "doc_id long, part int, place long, n_tokens long, token_ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids below ``path``, which must be new.

    A document is its ids followed by ``end_id``, so null and empty texts have one id. Rows without
    a doc_id come first; rows that share one lie side by side, ordered by text. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal place
            ids, first = word_encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id).astype(np.int32)
            edges = first + np.arange(len(first))
            made = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(place + edges[:-1]),
                 pa.array(np.diff(edges)), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))],
                ["doc_id", "part", "place", "n_tokens", "token_ids"])
            place += int(edges[-1])
            return made

        yield from by_text(batches, rows)
        word_encoder(tokenizer).forget()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _ROWS).write.options(**ORC_OPTIONS).orc(f"{path}/tokens")

    spark = docs.sparkSession
    sizes = spark.read.schema(_ROWS).orc(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per writing task
    sizes.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The written documents: doc_id, start (ids of all documents before it), n_tokens and token_ids.

    ``doc_ids`` names the wanted documents; files and stripes without them are skipped.
    """
    rows = spark.read.schema(_ROWS).orc(f"{path}/tokens")
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    parts = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "token_ids")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of an array of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def digest(ids: pa.Array) -> pa.Array:
        edges = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))) * 4
        whole = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
        return pa.array([zlib.crc32(whole[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.int64())

    return digest(ids)
