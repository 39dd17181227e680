"""An FM-index over a run of small integers, built and searched with NumPy.

Symbols are 1 to ``top``; 0 separates passages and is never searched for. The
index finds all places of many equally long phrases at once: backward search
narrows a row range per phrase with ranks from a wavelet matrix, and found rows
walk back to the nearest sampled text position.
"""

from __future__ import annotations

import numpy as np

from marquee.llm.tokens import ragged

SAMPLE_STEP = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; separators differ by their place, so no tie outlasts a passage."""
    gaps = symbols == 0
    value = np.where(gaps, np.cumsum(gaps), symbols.astype(np.int64) + np.count_nonzero(gaps))
    order = np.argsort(value, kind="stable")
    width = 1
    rank = np.zeros(len(value), np.int64)
    ordered = value[order]
    rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
    while len(rank) and rank.max() + 1 < len(rank):
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        width *= 2
    return order


class FmIndex:
    """Find phrases in ``symbols``, which must end with a separator."""

    def __init__(self, symbols: np.ndarray, top: int) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=top + 1))))
        self.levels: list[tuple[int, int, np.ndarray]] = []
        rest = self.last
        for shift in reversed(range(int(top).bit_length())):
            bits = rest >> shift & 1
            ones = np.concatenate(([0], np.cumsum(bits)))
            self.levels.append((shift, len(bits) - int(ones[-1]), ones))
            rest = np.concatenate((rest[bits == 0], rest[bits == 1]))
        self.base = self._descend(np.arange(top + 1), np.zeros(top + 1, np.int64))
        starts = np.concatenate(([True], symbols[:-1] == 0))
        sampled = starts | (np.arange(len(symbols)) % SAMPLE_STEP == 0)
        self.sample = np.where(sampled[order], order, -1)

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for shift, zeros, ones in self.levels:
            ahead = ones[row]
            row = np.where(symbol >> shift & 1, zeros + ahead, row - ahead)
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row, among suffixes that begin with ``symbol``, that precedes ``row``."""
        return self.below[symbol] + self._descend(symbol, row) - self.base[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For a 2-d array of phrases: the phrase number and text position of every occurrence."""
        alive = np.arange(len(phrases))
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            kept = low < high
            alive, low, high = alive[kept], low[kept], high[kept]
        rows = ragged(low, high - low)
        return np.repeat(alive, high - low), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        places = self.sample[rows]
        walked = np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(places < 0)):
            at = rows[open_rows]
            rows[open_rows] = at = self._step(self.last[at], at)
            walked[open_rows] += 1
            places[open_rows] = self.sample[at]
        return places + walked
