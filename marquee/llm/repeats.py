"""Remove passages that already stand earlier in the corpus.

A passage is a run of ``width`` words. Every word position starts a suffix, and
suffixes that share their first ``width`` words meet in one node of the corpus's
suffix tree; all but the first of them repeat it. The tree is built in parts that fit
in memory: a suffix belongs to the part named by a prefix of its own, which ends with the
phrase of least hash among its first words, so the prefix is 5 to ``width`` words long
and neighbouring suffixes mostly share a part. Suffixes are counted first; where too many
share a prefix, it is lengthened to all ``width`` words, and the part is dealt to several by
their hash. In each part the nodes of that depth are the groups of equal path hashes;
neighbouring repeated suffixes join to maximal repeats.

A task first settles repeats within its own run of documents, so a passage that stands in
many documents leaves each task once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import by_text, schema_with
from marquee.llm.tokens import ragged
from marquee.llm.words import chunks, mixed, split_words, window_hashes

PHRASE = 5
#: Bytes of a path hash. All are needed: the windows of a part share its phrase, so only these tell them apart.
PATH_BYTES = 8
SHARD_BYTES = 4 << 20
#: Suffixes that one part may hold in memory.
PART_SUFFIXES = 2_000_000
_SUFFIXES = "part long, id long, start int, repeated int, paths binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _later(paths: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes repeat the first one of their path, and the rows of these first ones."""
    codes, distinct = pd.factorize(paths)
    first = np.zeros(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    head = first[codes]
    return (ids[head] != ids) | (starts[head] != starts), first


@dataclass
class LargeParts:
    """Groups of parts with too many suffixes, and how many parts each is dealt to."""

    groups: int
    large: np.ndarray
    pieces: np.ndarray

    def lengthened(self, part: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """``part``, told apart by the whole path where its group is large."""
        if not len(self.large):
            return part
        group = (part >> np.uint64(1)) % np.uint64(self.groups)
        at = np.minimum(np.searchsorted(self.large, group), len(self.large) - 1)
        piece = mixed(paths) % np.where(self.large[at] == group, self.pieces[at], np.uint64(1))
        return np.where(piece > 0, mixed(part + piece), part)


def _shard_suffixes(ids: np.ndarray, texts: pa.Array, width: int, parts: LargeParts) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    words = split_words(texts.take(pa.array(order)))
    ids, own = ids[order], words.texts
    paths = window_hashes(words.hashes, width)
    whole = own[: len(paths)] == own[width - 1 :][: len(paths)]
    at = np.flatnonzero(whole)
    if not len(at):
        return pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())],
                                          ["part", "id", "start", "repeated", "paths"])
    paths, part = paths[at], _least(window_hashes(words.hashes, PHRASE), width - PHRASE + 1)[at]
    part = parts.lengthened(part, paths)
    text = own[at]
    start = at - words.first[text]
    later, _ = _later(paths, ids[text], start)
    cut = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]) | (later[1:] != later[:-1]) | ((part[1:] != part[:-1]) & ~later[1:])
    edges = np.concatenate(([0], np.flatnonzero(cut) + 1, [len(at)]))
    heads, sizes = edges[:-1], np.diff(edges)
    known = later[heads]
    # Repeats found here only pass through the next step, so they are dealt out by document.
    place = np.where(known, mixed(ids[text[heads]].astype(np.uint64)), part[heads]).view(np.int64)
    kept = paths[~later].astype("<u8")
    ends = np.concatenate(([0], np.cumsum(np.where(known, 0, sizes)))) * PATH_BYTES
    blobs = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(kept)])
    return pa.RecordBatch.from_arrays(
        [pa.array(place), pa.array(ids[text[heads]]), pa.array(start[heads], pa.int32()),
         pa.array(np.where(known, sizes, 0), pa.int32()), blobs], ["part", "id", "start", "repeated", "paths"])


def _spans(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(starts, pa.int32()), pa.array(starts + sizes + width - 1, pa.int32())], ["id", "first", "last"])


def _join_parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of a partition sorted by part, id and start; a part may span batches."""
    last_part, seen = None, [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
    for batch in batches:
        if not batch.num_rows:
            continue
        part, ids, start, repeated = (batch.column(k).to_numpy() for k in range(4))
        known = repeated > 0
        yield _spans(ids[known], start[known], repeated[known], width)
        edges = np.frombuffer(batch.column(4).buffers()[1], np.int32)[batch.column(4).offset :][: batch.num_rows + 1]
        raw = np.frombuffer(batch.column(4).buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]].view("<u8")
        sizes = np.diff(edges) // PATH_BYTES
        rows = np.repeat(np.arange(len(sizes)), sizes)
        paths = mixed(raw + mixed(part.view(np.uint64))[rows])
        at = ragged(start.astype(np.int64), sizes)
        if last_part != part[0]:
            seen = [x[:0] for x in seen]
        old = len(seen[0])
        paths, own, at = (np.concatenate(x) for x in zip(seen, (paths, ids[rows], at)))
        later, first = _later(paths, own, at)
        last_part = part[-1]
        rows = np.concatenate((np.full(old, 0 if last_part == part[0] else -1), rows))
        first = first[part[rows[first]] == last_part] if len(first) else first
        first = first[rows[first] >= 0]
        seen = [paths[first], own[first], at[first]]
        later, own, at = later[old:], own[old:], at[old:]
        hit = np.flatnonzero(later)
        if len(hit):
            new = np.concatenate(([True], (hit[1:] != hit[:-1] + 1) | (own[hit][1:] != own[hit][:-1]) | (at[hit][1:] != at[hit][:-1] + 1), [True]))
            heads = np.flatnonzero(new)
            yield _spans(own[hit[heads[:-1]]], at[hit[heads[:-1]]], np.diff(heads), width)


def _suffixes(docs: DataFrame, width: int, parts: LargeParts) -> DataFrame:
    """Runs of neighbouring suffixes of one part, as ``_join_parts`` reads them."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column("text"), SHARD_BYTES):
                rows = batch.slice(start, end - start)
                yield _shard_suffixes(rows.column("id").to_numpy(), rows.column("text"), width, parts)

    return docs.select(_id().alias("id"), "text").where("text is not null").mapInArrow(suffixes, _SUFFIXES)


def large_parts(docs: DataFrame, width: int = 20) -> LargeParts:
    """Count the suffixes of all parts and find those beyond ``PART_SUFFIXES``.

    Parts are counted in groups, as many as let an ordinary group stay well below that number.
    What reaches the driver is two numbers for every large group, so at most two for each
    ``PART_SUFFIXES`` suffixes of the corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + 4 * size // (6 * PART_SUFFIXES)  # a word takes about six bytes
    held = _suffixes(docs, width, LargeParts(1, *np.zeros((2, 0), np.uint64)))
    counts = held.where("repeated = 0").groupBy((F.shiftrightunsigned("part", 1) % groups).alias("group")).agg(
        F.sum(F.octet_length("paths") / PATH_BYTES).cast("long").alias("count"))
    found = counts.where(F.col("count") > PART_SUFFIXES).orderBy("group").toArrow()
    group, count = (found[name].to_numpy().astype(np.uint64) for name in ("group", "count"))
    return LargeParts(groups, group, -(-count.astype(np.int64) // PART_SUFFIXES).astype(np.uint64))


def repeated_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """Rows (id, first, last): words of document ``id`` in passages that start earlier, ends exclusive.

    Earlier means in a document of smaller doc_id, or before in the same one. Spans may overlap.
    """
    rows = _suffixes(docs, width, large_parts(docs, width))
    dealt = rows.repartition("part").sortWithinPartitions("part", "id", "start")
    return dealt.mapInArrow(lambda batches: _join_parts(batches, width), "id long, first int, last int")


def _id():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))


def cut_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Cut every word of a repeated passage from ``text``, with the white space after it.

    Adds n_words and n_removed, replacing own columns of these names; other columns stay.
    Passages are judged on the input. doc_id must be unique: rows that share one, or have
    none, count as copies of one document and do not repeat each other at the same place.
    Texts that are null, empty or shorter than ``width`` words stay whole.
    """
    spans = repeated_spans(docs, width).groupBy(F.col("id").alias("_owner")).agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    rows = docs.drop("n_words", "n_removed")
    joined = rows.join(spans, _id() == F.col("_owner"), "left").select(*rows.columns, "_spans")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        words = split_words(texts)
        spans = batch.column("_spans")
        held = spans.flatten()
        sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(batch.num_rows), sizes)
        edge = np.zeros(len(words.starts) + 1, np.int64)
        for name, sign in (("first", 1), ("last", -1)):
            np.add.at(edge, np.minimum(words.first[rows] + held.field(name).to_numpy(), words.first[rows + 1]), sign)
        gone = np.cumsum(edge)[:-1] > 0
        counts = np.concatenate(([0], np.cumsum(gone)))
        removed = counts[words.first[1:]] - counts[words.first[:-1]]
        made = texts.to_pylist() if removed.any() else None
        for row in np.flatnonzero(removed).tolist():
            low, high = words.first[row], words.first[row + 1]
            end = words.ends[high - 1]
            starts = np.append(words.starts[low:high], end)
            keep = np.zeros(int(end - starts[0]), bool)
            keep[ragged(starts[:-1][~gone[low:high]] - starts[0], np.diff(starts)[~gone[low:high]])] = True
            made[row] = words.buffer[starts[0] : end][keep].tobytes().decode()
        columns = dict(zip(batch.schema.names[:-1], batch.columns[:-1]))
        if made is not None:
            columns["text"] = pa.array(made, texts.type)
        columns |= {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(lambda batches: by_text(batches, cut), schema_with(rows, "n_words long, n_removed long"))
