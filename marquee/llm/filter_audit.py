"""What each of several text filters removes, for every order in which they can be applied.

The texts are read once, byte by byte, by a finite-state machine whose table says for each state and
byte what begins or ends there. A state only tells what the last byte was, so the machine's steps of a
whole block of texts are looked up together. Words go into a hash table that compares the words
themselves, so counts of distinct words are exact.

Per document only the names of the filters it fails go on; their counts, not the documents, meet the
possible orders.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import SPACED, chunks, mixed

FACTS = "struct<n_chars:long,n_words:long,n_distinct:long,n_capitals:long,n_symbols:long>"

# What a step of the machine reports, as bits.
_STARTS, _ENDS, _CAPITAL, _SYMBOL, _CHAR = 1, 2, 4, 8, 16


def _transducer(symbols: str = "#$%&*|") -> np.ndarray:
    """Reports by state (0: after white space, 1: in a word) and byte; a byte of a word leads to state 1."""
    bytes_ = np.arange(256)
    each = np.where((bytes_ >= 0x41) & (bytes_ <= 0x5A), _CAPITAL, 0) | np.where(np.isin(bytes_, list(symbols.encode())), _SYMBOL, 0)
    each |= np.where((bytes_ & 0xC0) != 0x80, _CHAR, 0)
    return np.stack((each | np.where(SPACED, _STARTS, 0), each | np.where(SPACED, 0, _ENDS))).astype(np.uint8)


_TABLE = _transducer()


def _new_words(keys: list[np.ndarray]) -> np.ndarray:
    """Flags the first of each set of equal keys (given column by column), by way of a hash table."""
    hashes = np.zeros(len(keys[0]), np.uint64)
    for key in keys:
        hashes = mixed(hashes + key.astype(np.uint64))
    mask = (2 << int(len(hashes)).bit_length()) - 1
    slots = np.full(mask + 1, -1, np.int64)
    new = np.zeros(len(hashes), bool)
    left, at = np.arange(len(hashes)), (hashes & np.uint64(mask)).astype(np.int64)
    step = (hashes >> np.uint64(32)).astype(np.int64) | 1
    while len(left):
        free = slots[at] < 0
        slots[at[free]] = left[free]
        held = slots[at]
        new[held[free]] = True
        other = np.zeros(len(left), bool)
        for key in keys:
            other |= key[left] != key[held]
        left, at = left[other], (at[other] + step[left[other]]) & mask
    return new


def _eight(buffer: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The first ``sizes`` (at most 8) bytes from each place of ``buffer``, which goes 8 bytes further, as one number."""
    whole = np.ndarray((len(buffer) - 7,), "<u8", buffer, strides=(1,))[at]
    return whole & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * sizes.astype(np.uint64)))


def _facts(texts: pa.Array) -> list[np.ndarray]:
    """n_chars, n_words, n_distinct, n_capitals and n_symbols of every text; a null one is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # A line break after each text ends its last word.
    ended = pc.binary_join_element_wise(texts, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    begins = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    buffer = np.frombuffer(ended.buffers()[2], np.uint8)[begins[0] : begins[-1]]
    begins = begins - begins[0]
    states = np.concatenate(([0], SPACED[buffer[:-1]].view(np.uint8)))
    reports = _TABLE[states, buffer]

    def per_text(bit: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(reports & bit), begins))

    starts, ends = np.flatnonzero(reports & _STARTS), np.flatnonzero(reports & _ENDS)
    sizes, text = ends - starts, np.searchsorted(begins, starts, "right") - 1
    padded = np.concatenate((buffer, np.zeros(8, np.uint8)))
    # Up to 16 bytes the first and last eight are the whole word; longer words are numbered.
    head = _eight(padded, starts, np.minimum(sizes, 8))
    tail = _eight(padded, np.maximum(ends - 8, starts), np.minimum(sizes, 8))
    numbers: dict[bytes, int] = {}
    for word in np.flatnonzero(sizes > 16).tolist():
        head[word] = numbers.setdefault(buffer[starts[word] : ends[word]].tobytes(), len(numbers))
    new = _new_words([text, sizes, head, tail])
    distinct = np.bincount(text[new], minlength=len(texts))
    return [per_text(_CHAR) - 1, np.diff(np.searchsorted(starts, begins)), distinct, per_text(_CAPITAL), per_text(_SYMBOL)]


def text_facts(text: Column) -> Column:
    """Code points, words, distinct words (letter case counts), letters A-Z and signs ``#$%&*|`` of a text."""

    @F.arrow_udf(FACTS)
    def facts(texts: pa.Array) -> pa.Array:
        parts = [_facts(texts.slice(start, end - start)) for start, end in chunks(texts)]
        columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)] if parts else [pa.array([], pa.int64())] * 5
        return pa.StructArray.from_arrays(columns, ["n_chars", "n_words", "n_distinct", "n_capitals", "n_symbols"])

    return facts(text)


#: Failure conditions on the facts of a text, by the letter that names the filter.
CONDITIONS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "n_symbols > 0",
}
COPY = "E"


def filter_failures(docs: DataFrame, labels: DataFrame, part: str = "lang", conditions: dict[str, str] = CONDITIONS) -> DataFrame:
    """How many documents of each part fail which filters: part, fails (their letters), n, n_good and n_toxic.

    Filter E fails every text that equals the text of a document with a smaller doc_id. Rows without an id
    count as later than all others, and of rows that share id and text one passes. A null text is empty, a
    null part an empty string. ``labels`` (doc_id, quality, toxic) may lack documents; if it names one
    repeatedly, its largest values count.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("_good"), F.max("toxic").alias("_toxic"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.sha2(text, 256).alias("_text"), text_facts(text).alias("_facts"))
    fails = F.concat(*[F.when(F.expr(rule), letter).otherwise("") for letter, rule in conditions.items()])
    rows = rows.select("doc_id", "part", "_text", "_facts.*").select("doc_id", "part", "_text", fails.alias("_fails"))
    rows = rows.join(marks, "doc_id", "left")
    kind = ["part", "_fails", F.coalesce(F.col("_good") == 1, F.lit(False)).alias("_good"),
            F.coalesce(F.col("_toxic") == 1, F.lit(False)).alias("_toxic")]
    # Copies are counted before they meet, so a text has at most one row per part and mark.
    copies = rows.groupBy("_text", *kind).agg(F.count(F.lit(1)).alias("_n"), F.min("doc_id").alias("_first"))
    order = Window.partitionBy("_text").orderBy(F.asc_nulls_last("_first"), "part", "_good", "_toxic")
    copies = copies.withColumn("_passes", (F.row_number().over(order) == 1).cast("long"))
    counts = copies.groupBy("part", "_fails", "_good", "_toxic").agg(F.sum("_n").alias("_n"), F.sum("_passes").alias("_passes"))
    both = F.explode(F.array(F.struct(F.col("_fails").alias("fails"), F.col("_passes").alias("n")),
                             F.struct(F.concat("_fails", F.lit(COPY)).alias("fails"), (F.col("_n") - F.col("_passes")).alias("n"))))
    total = lambda flag: F.sum(F.when(F.col(flag), F.col("_of.n")).otherwise(0))
    return counts.withColumn("_of", both).groupBy("part", F.col("_of.fails").alias("fails")).agg(
        F.sum("_of.n").alias("n"), total("_good").alias("n_good"), total("_toxic").alias("n_toxic"))


def audit_orders(failures: DataFrame, letters: str = "".join(CONDITIONS) + COPY) -> DataFrame:
    """The effect of every filter at every step of every order of ``letters``, from ``filter_failures``.

    Returns part, filter_order and step (from 1) with the documents kept after the step, removed by it,
    redundant (failing its filter but removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed here), and shapley, the filter's removed documents over all orders. No documents
    give no rows.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(letters)])
    steps = failures.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    steps = steps.withColumn("_letter", F.expr("substring(filter_order, step, 1)"))
    removed_before = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    fails = F.expr("contains(fails, _letter)")
    total = lambda rows, n="n": F.sum(F.when(rows, F.col(n)).otherwise(0)).cast("long")
    made = steps.groupBy("part", "filter_order", "step", "_letter").agg(
        total(~fails & ~removed_before).alias("kept"), total(fails & ~removed_before).alias("removed"),
        total(fails & removed_before).alias("redundant"), total(F.col("fails") == F.col("_letter")).alias("unique_fails"),
        total(fails & ~removed_before, "n_good").alias("good_lost"), total(fails & ~removed_before, "n_toxic").alias("toxic_lost"))
    share = F.sum("removed").over(Window.partitionBy("part", "_letter"))
    return made.withColumn("shapley", share).drop("_letter")
