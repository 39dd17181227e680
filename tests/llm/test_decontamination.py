"""Benchmark passages found through the index, against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np

from marquee.llm import decontamination
from marquee.llm.decontamination import cut_benchmark, find_benchmark
from marquee.llm.fm_index import FmIndex


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def plain_search(text, items, width=10):
    words = [w for w, _, _ in words_of(text)]
    inside, found = set(), set()
    for item_id, item in items:
        own = [w for w, _, _ in words_of(item)]
        size = min(width, len(own))
        for at in range(len(own) - size + 1) if size else []:
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[at : at + size]:
                    inside.update(range(start, start + size))
                    found.add(item_id)
    return len(words), len(inside), sorted(str(x) for x in found if x is not None)


def test_index_finds_every_place():
    rng = np.random.default_rng(5)
    symbols = rng.integers(0, 4, 3000)
    symbols[-1] = 0
    index = FmIndex(symbols, 3)
    for width in (1, 3, 6):
        phrases = rng.integers(1, 4, (40, width))
        which, at = index.find(phrases)
        want = {(p, i) for p, row in enumerate(phrases) for i in range(len(symbols) - width) if (symbols[i : i + width] == row).all()}
        assert set(zip(which.tolist(), at.tolist())) == want and len(which) == len(want)


def made_rows(odd_texts):
    rng = random.Random(3)
    vocabulary = ["on", "The", "tion", "ñu", "a1", "re", "q", "zz"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 10, 14, 25])))) for i in range(12)]
    items += [(50, items[4][1]), (None, items[5][1]), (51, None), (52, "..."), (4, items[4][1])]
    docs = []
    for i in range(60):
        parts = [" ".join(rng.choices(vocabulary + ["unknown"], k=rng.randint(0, 30))) for _ in range(3)]
        docs.append(", ".join([parts[0], items[rng.randrange(12)][1].upper() if i % 3 else "", parts[1], parts[2]]))
    return items, [*docs, *odd_texts]


def test_matches_plain_search(spark, odd_texts, monkeypatch):
    items, texts = made_rows(odd_texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "items long, text string")
    for block in (8_000_000, 400):  # one pass, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        docs_in = docs.withColumnRenamed("items", "doc_id")
        got = {r["doc_id"]: r for r in find_benchmark(docs_in, benchmark).collect()}
        assert len(got) == len(texts)
        for number, text in enumerate(texts):
            row = got[number]
            hit = sum(h["last"] - h["first"] for h in row["hits"])
            assert (row["n_words"], hit, row["items"]) == plain_search(text, items), text
            places = words_of(text)
            for h in row["hits"]:
                assert (h["start"], h["end"]) == (places[h["first"]][1], places[h["last"] - 1][2])
    cut = {r["doc_id"]: r["text"] for r in cut_benchmark(find_benchmark(docs_in, benchmark)).collect()}
    for number, text in enumerate(texts):
        rest, at = "", 0
        for h in got[number]["hits"]:
            rest, at = rest + text[at : h["start"]], h["end"]
        assert cut[number] == (text if text is None else rest + text[at:])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, none).first()["hits"] == []
    assert find_benchmark(docs.limit(0), none).count() == 0
