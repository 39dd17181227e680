"""Words of many texts at once, as NumPy arrays of positions and 64-bit hashes.

Texts are joined into one UTF-8 buffer; word edges come from a byte table and
word hashes from one running sum over the buffer, so no Python code runs per
word. Equal words have equal hashes in every task; different words collide
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(int(_FACTOR), -1, 1 << 64)
_STEPS: dict[str, np.ndarray] = {}


def _steps(name: str, base: int, count: int) -> np.ndarray:
    if name not in _STEPS or len(_STEPS[name]) < count:
        _STEPS[name] = _powers(base, max(count, CHUNK_BYTES + 1024))
    return _STEPS[name][:count]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def split_words(
    texts: pa.Array,
    kind: np.ndarray = SPACED,
    lower: bool = False,
    cut: tuple[np.ndarray, np.ndarray] | None = None,
) -> Words:
    """Find and hash the words of every text; a null text has none.

    ``kind`` flags the bytes that words consist of, ``lower`` hashes A-Z as
    a-z, and ``cut`` also ends a word between a byte of its first set and one
    of its second, in either order.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ended = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    begins = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    buffer = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[begins[0] : begins[-1]]
    begins = begins - begins[0]
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = kind[buffer]
    if cut is None:
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
    else:
        one, other = cut[0][buffer], cut[1][buffer]
        apart = np.ones(len(buffer) + 1, bool)
        apart[1:-1] = one[1:] & other[:-1] | one[:-1] & other[1:]
        starts = np.flatnonzero(inside[1:] & (apart | ~inside[:-1]))
        ends = np.flatnonzero(inside[:-1] & (apart | ~inside[1:]))
    codes = _CODES[_LOWER] if lower else _CODES
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(codes[buffer] * _steps("up", int(_FACTOR), len(buffer)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _steps("down", _INVERSE, len(buffer) + 1)[starts])
    return Words(buffer, starts, ends, hashes, np.searchsorted(starts, begins))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words, in order."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    # Sums over runs of 1, 2, 4, ... words are combined to the width asked for.
    total, done, run, size = np.zeros(len(hashes), np.uint64), 0, hashes, 1
    while True:
        if width & size:
            total = total[: len(run) - done] * np.uint64(pow(int(_FACTOR), size, 1 << 64)) + run[done:]
            done += size
        if done == width:
            return mixed(total[:count])
        run = run[: len(run) - size] * np.uint64(pow(int(_FACTOR), size, 1 << 64)) + run[size:]
        size *= 2


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of at most ``limit`` bytes of text, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield start, end
        start = end
