"""Token ids of many texts at once with a public tokenizer file.

Each distinct word is encoded once per Python worker and its ids are kept, so
a text costs array look-ups rather than an encoder run. Words are cut where the
tokenizer itself always starts a new piece: at ASCII white space, and between
an ASCII letter or digit and plain punctuation.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.llm.words import byte_set, split_words

#: Words kept per worker; the store starts anew when it is full.
KEPT_WORDS = 1_500_000
_PLAIN = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_STOPS = np.isin(np.arange(256), [ord(x) for x in '.,;:!?"()'])


def ragged(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``begins[i], begins[i] + 1, ...`` (``counts[i]`` of them) for every i, in order."""
    ends = np.cumsum(counts)
    steps = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    full = np.flatnonzero(counts)
    if len(full):
        heads = ends[full] - counts[full]
        steps[heads] = begins[full]
        steps[heads[1:]] -= begins[full[:-1]] + counts[full[:-1]] - 1
    return np.cumsum(steps)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and ignores case."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        """Drop all kept words."""
        self.places: dict[int, int] = {}
        self.begins = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.asarray(found.word_ids, np.int64), minlength=len(words))
        begins = len(self.ids) + np.cumsum(counts) - counts
        self.places.update(zip(hashes, range(len(self.places), len(self.places) + len(hashes))))
        self.begins = np.concatenate((self.begins, begins))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, np.asarray(found.ids, np.uint32)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (one more at the end)."""
        words = split_words(texts, lower=True, cut=(_PLAIN, _STOPS))
        whole = words.buffer.tobytes()
        if any(mark in whole for mark in self.marks):
            return self._encode_each(texts)
        codes, distinct = pd.factorize(words.hashes)
        if len(self.places) + len(distinct) > KEPT_WORDS:
            self.forget()
        places = np.fromiter(map(self.places.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            places[new] = np.arange(len(self.places), len(self.places) + len(new))
            self._learn(distinct[new].tolist(), [whole[start:end].decode() for start, end in spans])
        at = places[codes]
        counts = self.counts[at]
        ends = np.concatenate(([0], np.cumsum(counts)))
        return self.ids[ragged(self.begins[at], counts)], ends[words.first]

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For texts with the tokenizer's own marks, which it reads case by case."""
        plain = [text or "" for text in texts.to_pylist()]
        ids = [x.ids for x in self.tokenizer.encode_batch(plain, add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, ids)])
        return np.concatenate([np.asarray(x, np.uint32) for x in ids]), ends


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, opened once per Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
