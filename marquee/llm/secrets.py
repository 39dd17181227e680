"""Find credentials in texts by pattern and by entropy, and mask them.

Three patterns name well-known forms. Beyond them, any long run of key-like
characters is a candidate: a window slides over it, character counts are updated
by the one entering and the one leaving, and runs of windows whose Shannon
entropy is high for their character class are reported too, unless an allow-list
pattern explains them. What a named form covers is left out, and the rest is scanned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import by_text, schema_with

SPANS = "array<struct<start:int,end:int,kind:string>>"
#: Kinds in the order used when two spans start together.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Characters per class, the narrowest that holds a whole candidate or word decides, with
#: the entropy in bits a 20-character window must reach to count as random.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]+"), 3.0),
    (re.compile(r"[A-Z]?[a-z]+|[A-Z]+"), 3.9),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
#: Words joined by signs, such as paths: each word is judged by itself, and short ones are no secrets.
_JOINED = re.compile(r"[A-Z]?[a-z]*(?:[-_/=+][A-Z]?[a-z]*)*|[A-Z]*(?:[-_/=+][A-Z]*)*")
#: Words, numbers and sizes (as 640x480) within links and identifiers, also where only letter case or digits part them.
_PIECE, _WHOLE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+(?:x[0-9]+)?"), re.compile(r".+")
#: Long runs that are no secrets: plain numbers, the alphabet, UUIDs.
ALLOWED = (
    r"[0-9_=/+-]+",
    r"abcdefghijklmnopqrstuvwxyz|ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
)


@cache
def _gains(width: int) -> np.ndarray:
    """c log2 c for the counts 0 to ``width``."""
    counts = np.arange(width + 1, dtype=float)
    return counts * np.log2(np.maximum(counts, 1))


def window_entropies(run: str, width: int = 20) -> list[float]:
    """Shannon entropy in bits of each ``width``-character window, by updated counts."""
    gains, counts, total, out = _gains(width).tolist(), {}, 0.0, []
    top = np.log2(width)
    for at, char in enumerate(run):
        count = counts.get(char, 0)
        total += gains[count + 1] - gains[count]
        counts[char] = count + 1
        if at >= width:
            gone = run[at - width]
            count = counts[gone]
            total += gains[count - 1] - gains[count]
            counts[gone] = count - 1
        if at >= width - 1:
            out.append(float(top - total / width))
    return out


def _of_words(run: str) -> bool:
    """Whether a run of key-like characters is made of words and numbers, as links and identifiers are.

    Between signs any short word or number will do. Elsewhere words need two letters and a vowel, but for
    one abbreviation in capitals, and numbers at most four digits; pieces of random keys are mostly shorter
    or lack vowels.
    """
    if _JOINED.fullmatch(run):
        return True
    abbreviations = 0
    for piece in _PIECE.finditer(run):
        word, (start, end) = piece[0], piece.span()
        alone = not run[max(start - 1, 0) : start].isalnum() and not run[end : end + 1].isalnum()
        if word[0].isdigit():
            if not alone and len(word) > 4:
                return False
        elif not (alone and len(word) <= 4) and (len(word) < 2 or not set("aeiouyAEIOUY") & set(word)):
            abbreviations += 1 if 2 <= len(word) <= 4 and word.isupper() else 2
    return abbreviations < 2


def _random_spans(run: str, width: int) -> Iterator[tuple[int, int]]:
    """Where windows of high entropy lie in a run of key-like characters, neighbouring ones joined."""
    for part in (_PIECE if _of_words(run) else _WHOLE).finditer(run):
        if part.end() - part.start() < width:
            continue
        least = next(bits for kind, bits in CLASSES if kind.fullmatch(part[0]))
        high = [part.start() + at for at, bits in enumerate(window_entropies(part[0], width)) if bits >= least]
        while high:
            last = 0
            while last + 1 < len(high) and high[last + 1] <= high[last] + width:
                last += 1
            yield high[0], high[last] + width
            high = high[last + 1 :]


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ordered spans that do not overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _uncovered(known: list[tuple[int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` outside the spans made by ``_joined``."""
    at = max(0, bisect_left(known, (start,)) - 1)
    while at < len(known) and known[at][0] < end:
        if known[at][0] > start:
            yield start, known[at][0]
        start = max(start, known[at][1])
        at += 1
    if start < end:
        yield start, end


def find_secrets(text: str, allowed: re.Pattern[str], width: int = 20) -> list[tuple[int, int, str]]:
    """All spans of one text, ordered by start and kind; ends are exclusive."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    known = _joined((start, end) for start, end, _ in spans)
    for found in _CANDIDATE.finditer(text):
        if allowed.fullmatch(found[0]):
            continue
        for base, end in _uncovered(known, *found.span()):
            run = text[base:end]
            if len(run) == len(found[0]) or not allowed.fullmatch(run):
                spans += [(base + first, base + last, "entropy") for first, last in _random_spans(run, width)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, width: int = 20) -> DataFrame:
    """Add ``secrets``: every span of each whole text, in code points.

    ``docs`` needs a column text; its other columns stay, but an own column named
    secrets is replaced. Null and empty texts have no spans, equal rows equal spans,
    and an empty table stays empty.
    """
    pattern = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        compiled = re.compile(pattern)
        spans = [find_secrets(text, compiled, width) if text else [] for text in batch.column("text").to_pylist()]
        edges = np.cumsum([0, *map(len, spans)]).astype(np.int32)
        flat = [span for each in spans for span in each]
        fields = [pa.array([span[k] for span in flat], kind) for k, kind in ((0, pa.int32()), (1, pa.int32()), (2, pa.string()))]
        made = pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays(fields, ["start", "end", "kind"]))
        return pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "secrets"])

    rows = docs.drop("secrets")
    schema = schema_with(rows, f"secrets {SPANS}")
    return rows.mapInArrow(lambda batches: by_text(batches, scan), schema)


def mask_secrets(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every found span of ``text`` by ``mask``, overlapping ones once; drops ``secrets``."""
    text = F.coalesce("text", F.lit(""))

    def cut(state, span):
        start, end = span["start"], span["end"]
        begun = start > state["at"]
        added = F.when(begun | (state["at"] == 0) & (start == 0), F.concat(
            F.substring(text, state["at"] + 1, F.greatest(start - state["at"], F.lit(0))), F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.concat(state["made"], added).alias("made"), F.greatest(state["at"], end).alias("at"))

    first = F.struct(F.lit("").alias("made"), F.lit(0).alias("at"))
    done = F.aggregate("secrets", first, cut, lambda s: F.concat(s["made"], F.substring(text, s["at"] + 1, F.length(text))))
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, done).otherwise(F.col("text"))).drop("secrets")
