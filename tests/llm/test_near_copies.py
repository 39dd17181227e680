"""Classes of near copies against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from marquee.llm import near_copies as module
from marquee.llm.components import components
from marquee.llm.near_copies import first_of_each, near_copies


def plain(docs):
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_docs(odd_texts):
    rng = random.Random(8)
    texts, line = [*odd_texts, "a b c", "A b  c", "a b", "x"], " ".join(f"c{i}" for i in range(40))
    for family in range(14):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 9, 60, 200]))]
        for _ in range(rng.choice([1, 4, 40])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy) + (f" {line}" if family % 3 == 0 else ""))
    return [(i * 31 % 997, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile, block", [(512, 400_000), (8, 3_000)])
def test_matches_all_pairs(spark, odd_texts, monkeypatch, tile, block):
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block)
    docs = made_docs(odd_texts)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, family string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(df).collect()}
    assert got == plain(docs)
    if tile == 512:
        assert {r["doc_id"] for r in first_of_each(df).collect()} == {c for _, c in got.values()}


def test_missing_and_repeated_ids(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(40)) for c in "abcd")
    docs = [(5, one), (5, one), (3, one + " more"), (7, two), (7, two), (7, three), (None, four), (None, two), (None, "x"), (8, None)]
    df = spark.createDataFrame([(i, t, "web") for i, t in docs], "doc_id long, text string, source string")
    got = first_of_each(df)
    want = [(3, one + " more"), (7, two), (7, three), (None, four), (None, "x"), (8, None)]
    assert got.columns == df.columns
    assert sorted(map(str, got.collect())) == sorted(f"Row(doc_id={i}, text={t!r}, source='web')" for i, t in want)


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(200, 300)] + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    root = {i: i for e in edges for i in e}
    for _ in range(200):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    want = {i: r for i, r in root.items() if sum(i in e and e[0] != e[1] for e in edges)}
    assert {r["id"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()} == want


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
