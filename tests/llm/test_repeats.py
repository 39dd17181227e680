"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import repeats
from marquee.llm.repeats import cut_repeats
from marquee.llm.words import split_words, window_hashes


def plain(docs, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    seen, gone = set(), {i: set() for i in words}
    for i in sorted(words):
        for start in range(len(words[i]) - width + 1):
            window = tuple(words[i][start : start + width])
            if window in seen:
                gone[i].update(range(start, start + width))
            seen.add(window)
    return {i: ([w for k, w in enumerate(words[i]) if k not in gone[i]], len(words[i]), len(gone[i])) for i in words}


@pytest.mark.parametrize("shard", [4 << 20, 300])
def test_matches_plain_search(spark, odd_texts, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000 if shard > 300 else 7)
    rng = random.Random(shard)
    passages = [" ".join(f"p{rng.randrange(40)}" for _ in range(rng.choice([19, 20, 21, 60]))) for _ in range(8)]
    texts = []
    for _ in range(150):
        own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(30))) for _ in range(3)]
        texts.append(f"{own[0]}\n{rng.choice(passages)}  {own[1]} {rng.choice([*passages, ''])} {own[2]}")
    texts += [*odd_texts, "again " * 90, "Again " * 45, texts[7], texts[7]]
    docs = [(i * 37 % 1009, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, n_words int").repartition(7)
    got = {r["doc_id"]: (re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""), r["n_words"], r["n_removed"]) for r in cut_repeats(df).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain(docs, 20)


def test_passages_with_similar_hashes_stay(spark):
    # The hashes of these two passages agree in their low 40 bits.
    form = "please read all of the terms and conditions below before you sign this form on page and line"
    one, other = (spark.createDataFrame([(i, f"{form} {end}")], "doc_id long, text string").coalesce(1) for i, end in enumerate(["767 403", "1080 2218"]))
    assert [r["n_removed"] for r in cut_repeats(one.union(other)).collect()] == [0, 0]


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "a b")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in cut_repeats(df).collect()) == [0, 0, 0, 50]
    assert cut_repeats(df.limit(0)).count() == 0


def test_own_columns_of_other_names_stay(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text, "a", 3), (2, text, None, 4)], "doc_id long, text string, id string, first int")
    got = sorted((r["doc_id"], r["id"], r["first"], r["n_removed"]) for r in cut_repeats(df).collect())
    assert got == [(1, "a", 3, 0), (2, None, 4, 30)]


def test_a_phrase_in_every_document_is_dealt_to_several_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART_SUFFIXES", 400)
    # Of many phrases, take the one that names the part of nearly every window it stands in.
    phrases = [f"all of these words {i}" for i in range(20_000)]
    phrase = phrases[int(np.argmin(window_hashes(split_words(pa.array(phrases)).hashes, 5)[::5]))]
    docs = [(i, " ".join([*(f"a{i}x{k}" for k in range(12)), phrase, *(f"b{i % 190}x{k}" for k in range(25))])) for i in range(200)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    largest = []
    for parts in (repeats.LargeParts(1, *np.zeros((2, 0), np.uint64)), repeats.large_parts(df)):
        held = repeats._suffixes(df, 20, parts).groupBy("part").agg((F.sum(F.octet_length("paths")) / 8).alias("n"))
        largest.append(held.agg(F.max("n")).first()[0])
    assert largest[0] > 2000 and largest[1] < 800
    got = {r["doc_id"]: (r["text"].split(), r["n_words"], r["n_removed"]) for r in cut_repeats(df).collect()}
    assert got == plain(docs, 20) and sum(n for _, _, n in got.values()) > 0
