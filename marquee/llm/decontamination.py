"""Find and cut passages of benchmark items in documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read
as a-z. Every run of ``width`` benchmark words is a phrase; an item with fewer
words is one phrase. Each task builds an FM-index over its shard of documents,
searches all phrases in it and merges the words they cover into spans.

Only words that occur in the benchmark can belong to a phrase, so the index
holds the document runs made of such words and nothing is lost by leaving out
the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.fm_index import FmIndex
from marquee.llm.tables import by_text, schema_with
from marquee.llm.tokens import ragged
from marquee.llm.words import ALPHANUMERIC, split_words, window_hashes

#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000
HITS = "array<struct<first:int,last:int,start:int,end:int>>"


@dataclass
class Phrases:
    """The phrases of one block of benchmark items."""

    vocabulary: np.ndarray
    by_width: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ids: np.ndarray

    @property
    def shortest(self) -> int:
        return min((phrases.shape[1] for phrases, _, _ in self.by_width), default=1)


def benchmark_phrases(ids: list[str], texts: pa.Array, width: int = 10) -> Phrases:
    """Distinct phrases by length, each with the items that hold it."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    vocabulary = np.unique(words.hashes)
    symbols = np.searchsorted(vocabulary, words.hashes) + 1
    sizes = np.diff(words.first)
    by_width = []
    for own in np.unique(np.minimum(sizes[sizes > 0], width)).tolist():
        items = np.flatnonzero(sizes >= width if own == width else sizes == own)
        counts = sizes[items] - own + 1
        starts = ragged(words.first[items], counts)
        holders = np.repeat(items, counts)
        keys = window_hashes(words.hashes, own)[starts]
        order = np.lexsort((holders, keys))
        new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
        heads = np.flatnonzero(new)
        by_width.append((symbols[starts[order[heads]][:, None] + np.arange(own)], np.append(heads, len(order)), holders[order]))
    return Phrases(vocabulary if len(vocabulary) else np.zeros(1, np.uint64), by_width, np.array(ids, object))


def _covered(symbols: np.ndarray, texts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words inside any phrase, and the (text, item) pairs of all phrases found."""
    none = np.zeros(0, np.int64)
    if not len(symbols) or not phrases.by_width:
        return np.zeros(len(symbols), bool), none, none
    known = symbols > 0
    breaks = np.concatenate(([True], ~known[1:] | ~known[:-1] | (texts[1:] != texts[:-1]), [True]))
    edges = np.flatnonzero(breaks)
    long = (np.diff(edges) >= phrases.shortest) & known[edges[:-1]]
    begins, counts = edges[:-1][long], np.diff(edges)[long]
    if not len(begins):
        return np.zeros(len(symbols), bool), none, none
    places = ragged(begins, counts + 1)
    ends = np.cumsum(counts + 1) - 1
    kept = symbols[np.minimum(places, len(symbols) - 1)]
    kept[ends] = 0
    index = FmIndex(kept, len(phrases.vocabulary))
    hit = np.zeros(len(symbols) + 1, np.int64)
    found_texts, found_items = [], []
    for table, heads, holders in phrases.by_width:
        which, at = index.find(table)
        start = places[at]
        hit += np.bincount(start, minlength=len(hit)) - np.bincount(start + table.shape[1], minlength=len(hit))
        pairs = np.unique(texts[start] * len(table) + which)
        which, counts = pairs % len(table), np.diff(heads)
        found_texts.append(np.repeat(pairs // len(table), counts[which]))
        found_items.append(holders[ragged(heads[which], counts[which])])
    return np.cumsum(hit)[:-1] > 0, np.concatenate(found_texts), np.concatenate(found_items)


def _search(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Add n_words, hits and items of one block of phrases."""

    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        at = np.searchsorted(phrases.vocabulary, words.hashes)
        at[at == len(phrases.vocabulary)] = 0
        symbols = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
        texts = words.texts
        inside, found_texts, found_items = _covered(symbols, texts, phrases)
        padded = np.concatenate(([False], inside, [False]))
        apart = np.concatenate(([True], texts[1:] != texts[:-1], [True])) if len(texts) else np.ones(1, bool)
        first = np.flatnonzero(padded[1:-1] & (~padded[:-2] | apart[:-1]))
        last = np.flatnonzero(padded[1:-1] & (~padded[2:] | apart[1:])) + 1
        rows = texts[first]
        letters = np.cumsum((words.buffer & 0xC0) != 0x80) if len(first) else np.zeros(1, np.int64)
        origin = np.concatenate(([0], pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False) + 1)).cumsum()[rows]
        before = np.where(origin > 0, letters[origin - 1], 0)
        spans = [first - words.first[rows], last - words.first[rows], letters[words.starts[first]] - 1 - before,
                 letters[words.ends[last - 1] - 1] - before]
        edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        hits = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in spans], ["first", "last", "start", "end"])
        pairs = sorted({x for x in zip(found_texts.tolist(), phrases.ids[found_items].tolist()) if x[1] is not None})
        item_edges = np.searchsorted([row for row, _ in pairs], np.arange(batch.num_rows + 1))
        made = {
            "n_words": pa.array(np.diff(words.first), pa.int64()),
            "hits": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), hits),
            "items": pa.ListArray.from_arrays(pa.array(item_edges, pa.int32()), pa.array([x for _, x in pairs], pa.string())),
        }
        return pa.RecordBatch.from_arrays([*batch.columns, *made.values()], [*batch.schema.names, *made])

    schema = schema_with(docs, f"n_words long, hits {HITS}, items array<string>")
    return docs.mapInArrow(lambda batches: by_text(batches, search), schema)


def _merged(hits: Column) -> Column:
    """Join spans that overlap or touch, counted in words."""

    def add(made: Column, span: Column) -> Column:
        top = F.element_at(made, -1)
        wider = F.struct(
            top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"),
            top["start"].alias("start"), F.greatest(top["end"], span["end"]).alias("end"),
        )
        joined = F.concat(F.slice(made, 1, F.size(made) - 1), F.array(wider))
        return F.when((F.size(made) > 0) & (F.try_element_at(made, F.lit(-1))["last"] >= span["first"]), joined).otherwise(
            F.concat(made, F.array(span)))

    return F.aggregate(F.array_sort(hits), F.array().cast(HITS), add)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Add to every row of ``docs`` what it shares with ``benchmark`` (item_id, text).

    New columns, replacing any of the same name: n_words; hits, the covered spans
    with first and last word and start and end in code points, ends exclusive; and
    items, the sorted distinct ids of items with a phrase in the text. Texts that
    are null or without words have no hits; so do all texts if the benchmark has no
    words. Items without an id cover text but are not listed. Repeated rows are
    judged alike. The benchmark is searched in blocks of bounded size, one
    pass over the documents' rows for each, so it may be of any size.
    """
    docs = docs.drop("n_words", "hits", "items")
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        phrases = benchmark_phrases(part["item_id"].to_pylist(), part["text"].combine_chunks(), width)
        if out is None:
            out = _search(docs, phrases)
            continue
        kept = out.withColumnsRenamed({"hits": "_hits", "items": "_items"}).drop("n_words")
        found = _search(kept, phrases)
        out = found.select(
            *docs.columns, "n_words", _merged(F.concat("_hits", "hits")).alias("hits"),
            F.array_sort(F.array_union("_items", "items")).alias("items"),
        )
    return out


def cut_benchmark(found: DataFrame) -> DataFrame:
    """Cut the hit spans from ``text`` and drop the columns that ``find_benchmark`` added."""
    text = F.col("text")
    ends = F.concat(F.array(F.lit(0)), F.col("hits.end"))
    starts = F.concat(F.col("hits.start"), F.array(F.length(text)))
    rest = F.zip_with(ends, starts, lambda end, start: F.substring(text, end + 1, start - end))
    cut = F.when(F.size("hits") > 0, F.array_join(rest, "")).otherwise(text)
    return found.withColumn("text", cut).drop("n_words", "hits", "items")
