"""Find and collapse passages that repeat one phrase over and over.

A run is a stretch of words with period q (words q apart are equal) that cannot be extended
on either side. Every run holds a Lyndon word of length q that is the longest one to start at
its place, under the order of the words or the reverse order. So each place gives one candidate
for each order, and the candidate's period is extended to both sides by the longest common
extension: the depth at which two suffixes part in the suffix tree of the text, or of its reversal.

Only stretches in which every few neighbouring words occur again are looked at; a run lies wholly
in such a stretch, and ordinary prose has few of them.
"""

from __future__ import annotations

from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import by_text, schema_with
from marquee.llm.tokens import ragged
from marquee.llm.words import Words, mixed, split_words, window_hashes

_RUNS = "array<struct<start:int,length:int,period:int>>"


def suffix_tree(text: list[int]) -> tuple[dict[int, int], array, array]:
    """Ukkonen's suffix tree of ``text``, whose last value must occur only there.

    Returns the edges ``{node * (largest value + 1) + first value: child}`` and, per node, where its
    edge's values begin and end in ``text``. Node 0 is the root.
    """
    size, n = max(text) + 1, len(text)
    begin, end, link = array("q", [0]), array("q", [0]), array("q", [0])
    edges: dict[int, int] = {}
    node = edge = depth = waiting = 0
    for i, value in enumerate(text):
        waiting += 1
        split = 0  # the inner node made last, still without a suffix link
        while waiting:
            if not depth:
                edge = i
            key = node * size + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i), end.append(n), link.append(0)
                if split:
                    link[split], split = node, 0
            else:
                span = min(end[child], i + 1) - begin[child]
                if depth >= span:
                    node, edge, depth = child, edge + span, depth - span
                    continue
                middle = begin[child] + depth
                if text[middle] == value:
                    depth += 1
                    if split:
                        link[split] = node
                    break
                inner = len(begin)
                edges[key] = inner
                begin.append(begin[child]), end.append(middle), link.append(0)
                begin.append(i), end.append(n), link.append(0)
                begin[child] = middle
                edges[inner * size + text[middle]] = child
                edges[inner * size + value] = inner + 1
                if split:
                    link[split] = inner
                split = inner
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth, edge = depth - 1, i - waiting + 1
    return edges, begin, end


class Extensions:
    """Longest common extensions of any two places of a text, each in constant time.

    A tour of the suffix tree meets the leaves in the order of their suffixes and, between two
    leaves, their lowest common ancestor; the least depth between two leaves is found in a table
    of minima over runs of 1, 2, 4, ... steps.
    """

    def __init__(self, text: list[int]) -> None:
        edges, begin, end = suffix_tree(text)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        order = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
        del edges
        first = np.searchsorted(keys[order] // (max(text) + 1), np.arange(len(begin) + 1)).tolist()
        suffixes, depths = array("q"), array("q")
        stack = [(0, 0, 0)]
        while stack:
            node, above, shared = stack.pop()
            low, high = first[node], first[node + 1]
            if low == high:
                suffixes.append(begin[node] - above)
                depths.append(shared)
                continue
            depth = above + end[node] - begin[node]
            for at in range(high - 1, low, -1):
                stack.append((children[at], depth, depth))
            stack.append((children[low], depth, shared))
        self.rank = np.empty(len(text), np.int64)
        self.rank[np.frombuffer(suffixes, np.int64)] = np.arange(len(text))
        self.minima = [np.frombuffer(depths, np.int64).astype(np.int32)]
        while 2 << len(self.minima) <= 2 * len(text):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many values from there on are equal."""
        low, high = np.minimum(self.rank[one], self.rank[other]) + 1, np.maximum(self.rank[one], self.rank[other]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - (1 << k)])
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value, or the length."""
    found, open_places = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = at
        open_places.append(at)
    return np.array(found)


def find_runs(codes: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All runs of ``codes`` (0, 1, ...) with length >= max(least, times * period), ``times`` being 2 or more.

    Returns rows (start, period, length), sorted.
    """
    n = len(codes)
    text = (codes + 1).tolist()
    ahead = Extensions([*text, 0])
    back = Extensions([*text[::-1], 0])
    rows = []
    for order in (ahead.rank, -ahead.rank):
        after = _next_smaller(order.tolist())[:n]
        start = np.flatnonzero(after <= n)
        period = after[start] - start
        left = back(n - start, n - start - period)
        length = left + period + ahead(start, start + period)
        long_enough = length >= np.maximum(least, times * period)
        rows.append(np.stack((start - left, period, length), 1)[long_enough])
    return np.unique(np.concatenate(rows), axis=0)


def _recurring(words: Words, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches (first, last) of words that can hold a run: every few neighbours occur again in their text."""
    # In a run, this many neighbouring words always stand again one period before or after.
    most = least // times
    width = min(least - 2 * most, (times - 2) * (most + 1)) + 1
    paths, own = window_hashes(words.hashes, width), words.texts
    whole = np.flatnonzero(own[: len(paths)] == own[width - 1 :][: len(paths)])
    codes, distinct = pd.factorize(mixed(paths[whole] + mixed(own[whole].astype(np.uint64))))
    at = whole[np.bincount(codes, minlength=len(distinct))[codes] > 1]
    heads = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (own[at[1:]] != own[at[:-1]]))))[: len(at)]
    first, last = at[heads], at[np.append(heads[1:], len(at))[: len(heads)] - 1] + width
    kept = last - first >= least
    return first[kept], last[kept]


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Keep one period of every run of words in ``text`` and cut the rest, with the white space after it.

    Runs are at least ``least`` words and ``times`` periods long. Adds n_words (of the given text) and
    runs (start, length and period in words, by start, then period), replacing own columns of these
    names; other columns stay. Texts without runs, empty and null ones stay as they are, each with an
    empty list. Rows are handled one by one, so repeated rows and ids don't matter.
    """
    rows = docs.drop("n_words", "runs")

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        words = split_words(texts)
        gone = np.zeros(len(words.starts), bool)
        own, found = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
        for first, last in zip(*_recurring(words, least, times)):
            runs = find_runs(pd.factorize(words.hashes[first:last])[0], least, times)
            for start, period, length in runs.tolist():
                gone[first + start + period : first + start + length] = True
            row = int(np.searchsorted(words.first, first, "right")) - 1
            own.append(np.full(len(runs), row))
            found.append(runs + [first - words.first[row], 0, 0])
        own, found = np.concatenate(own), np.concatenate(found).astype(np.int32)
        edges = np.searchsorted(own, np.arange(batch.num_rows + 1))
        structs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (0, 2, 1)], ["start", "length", "period"])
        columns = dict(zip(batch.schema.names, batch.columns))
        if len(own):
            columns["text"] = without_words(texts, words, gone)
        columns |= {"n_words": pa.array(np.diff(words.first), pa.int64()),
                    "runs": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), structs)}
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(lambda batches: by_text(batches, collapse), schema_with(rows, f"n_words long, runs {_RUNS}"))


def without_words(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """``texts`` without the flagged words and the white space that follows each of them."""
    made = texts.to_pylist()
    for row in np.unique(words.texts[gone]).tolist():
        low, high = words.first[row], words.first[row + 1]
        starts = np.append(words.starts[low:high], words.ends[high - 1])
        keep = ~gone[low:high]
        made[row] = words.buffer[ragged(starts[:-1][keep], np.diff(starts)[keep])].tobytes().decode()
    return pa.array(made, texts.type)
