"""Pack tokenized documents into training sequences with few gaps.

The packing rule is best-two-fit: a sequence is filled greedily, longest piece
first; then its smallest piece gives way to two unpacked pieces if these fill
the gap more tightly. Pieces of equal length are interchangeable, so the plan is
made on the number of pieces per length, of which there are at most as many as a
sequence has tokens, and each filling is repeated as often as the counts allow.
The result equals packing piece by piece, at a cost that does not grow with the
corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import by_text, stored
from marquee.llm.tokens import ragged, word_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, _part int, _nth long"


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """Encode every whole text and cut only what exceeds ``capacity`` tokens.

    A document is its ids followed by ``end_id``, so null and empty texts make one
    piece of one token. Returns doc_id, piece (from 0), start (ids of the document
    before it), length and ids_crc32 (over little-endian unsigned 32-bit ids), and
    with ``with_ids`` also token_ids. Repeated rows each make their own pieces. For ``pack_pieces``
    every task (_part) also numbers its pieces of each length (_nth).
    """

    def encode(batch: pa.RecordBatch, made: np.ndarray) -> pa.RecordBatch:
        ids, first = word_encoder(tokenizer).encode(batch.column("text"))
        sizes = np.diff(first) + 1
        ids = np.insert(ids, first[1:], end_id).astype("<u4")
        counts = -(-sizes // capacity)
        rows = np.repeat(np.arange(len(sizes)), counts)
        piece = ragged(np.zeros(len(counts), np.int64), counts)
        start = piece * capacity
        length = np.minimum(capacity, sizes[rows] - start)
        edges = np.concatenate(([0], np.cumsum(length)))
        whole = memoryview(ids).cast("B")
        crc = [zlib.crc32(whole[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        order = np.argsort(length, kind="stable")
        nth = np.empty(len(length), np.int64)
        own = length[order]
        nth[order] = made[own] + np.arange(len(own)) - np.searchsorted(own, own)
        made += np.bincount(length, minlength=capacity + 1)
        part = np.full(len(length), TaskContext.get().partitionId(), np.int32)
        columns = [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start),
                   pa.array(length), pa.array(crc, pa.int64()), pa.array(part), pa.array(nth)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "_part", "_nth"]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.astype(np.int32))))
            names.append("token_ids")
        return pa.RecordBatch.from_arrays(columns, names)

    schema = PIECE_SCHEMA + (", token_ids array<int>" if with_ids else "")
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = np.zeros(capacity + 1, np.int64)
        yield from by_text(batches, lambda batch: encode(batch, made))
        word_encoder(tokenizer).forget()  # the process lives on into later stages

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(pieces, schema)


def _fill(left: np.ndarray, capacity: int) -> Counter[int]:
    """Lengths of one sequence's pieces, taken from the counts ``left``."""
    taken: Counter[int] = Counter()
    free = left.copy()

    def fill(gap: int) -> int:
        while gap and len(fit := np.flatnonzero(free[: gap + 1])):
            length = int(fit[-1])
            copies = min(gap // length, int(free[length]))
            taken[length] += copies
            free[length] -= copies
            gap -= copies * length
        return gap

    if gap := fill(capacity):
        smallest = min(taken)
        wide = gap + smallest
        one = np.flatnonzero(free[:wide])
        if len(one):
            at = np.searchsorted(one, np.minimum(one, wide - one), "right") - 1
            at = np.where((at >= 0) & (one[at] == one) & (free[one] < 2), at - 1, at)
            both = np.where(at >= 0, one + one[at], 0)
            best = int(both.argmax())
            if both[best] > smallest:
                taken[smallest] -= 1
                free[smallest] += 1
                for length in (int(one[best]), int(one[at[best]])):
                    taken[length] += 1
                    free[length] -= 1
                fill(wide - int(both[best]))
    return +taken


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-two-fit for ``counts`` pieces of each length.

    Returns blocks (length, first rank, copies, first sequence, offset): the pieces
    of that length ranked from the first rank on go to successive sequences.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used: Counter[int] = Counter()
    blocks, sequence = [], 0
    while left.any():
        taken = _fill(left, capacity)
        times = min(int(left[length]) // copies for length, copies in taken.items())
        offset = 0
        for length in sorted(taken, reverse=True):
            for _ in range(taken[length]):
                blocks.append((length, used[length], times, sequence, offset))
                used[length] += times
                offset += length
            left[length] -= times * taken[length]
        sequence += times
    return blocks


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece of ``token_pieces`` a sequence_id and an offset.

    ``pieces`` is read three times and must be a stored table, so that its numbering stays as it is.
    Within a sequence the pieces lie without gaps from offset 0. An empty table gives an empty result;
    repeated rows are packed one by one.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = sorted(plan_sequences(counts, capacity))
    lengths, ranks, _, sequences, offsets = (np.array(x, np.int64) for x in zip(*blocks)) if blocks else [np.zeros(0, np.int64)] * 5
    starts = {length: int(np.searchsorted(lengths, length)) for length in counts}

    # A piece's rank within its length: those of earlier parts, then its number in its own part. These counts
    # are stored, so that Spark knows their size and sends them to the pieces unless there are too many.
    before = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_count")).select(
        "length", "_part", (F.sum("_count").over(Window.partitionBy("length").orderBy("_part")) - F.col("_count")).alias("_before"))
    ranked = pieces.join(stored(before, "packing"), ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_nth"))

    # Only length and rank go through Python, however wide the rows are.
    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.zeros(len(length), np.int64)
        for value in np.unique(length):
            own_rows = length == value
            low = starts[int(value)]
            high = int(np.searchsorted(lengths, value, "right"))
            at[own_rows] = low + np.searchsorted(ranks[low:high], rank[own_rows], "right") - 1
        made = [pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])]
        return pa.StructArray.from_arrays(made, ["sequence_id", "offset"])

    kept = [column for column in pieces.columns if column not in ("_part", "_nth")]
    return ranked.withColumn("_place", place("length", "_rank")).select(*kept, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into as few sequences as best-two-fit finds.

    With ``with_ids`` every piece keeps its token_ids: the pieces of a sequence, by offset, are its content.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), "packing"), capacity)
