"""Runs of words against a plain search over all periods."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from marquee.llm.periodic import collapse_runs, find_runs


def plain_runs(words, least, times):
    """(start, period, length) of all runs, period by period."""
    found = []
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = (all(words[i] == words[i + q] for i in range(at, at + length - q)) for q in range(1, period))
            if end > at and length >= max(least, times * period) and not any(smaller):
                found.append((at, period, length))
            at = end + 1
    return sorted(found)


def _texts(rng, count):
    for _ in range(count):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(1, 90))]
        start, period = rng.randrange(len(words)), rng.randint(1, 12)
        yield [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]


@pytest.mark.parametrize(("least", "times"), [(24, 3), (2, 2), (6, 2), (9, 3)])
def test_runs_of_random_words(least, times):
    for words in _texts(random.Random(least), 300):
        assert [tuple(r) for r in find_runs(np.array(words), least, times).tolist()] == plain_runs(words, least, times)


def test_collapsed_texts(spark, odd_texts):
    rng = random.Random(3)
    texts = [*odd_texts[:7], *(" \n".join(f"w{w}" for w in words) for words in _texts(rng, 200))]
    docs = spark.createDataFrame([(None if i % 9 == 0 else i % 50, t, i, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n int, runs string")
    for least, times in ((24, 3), (12, 2)):
        rows = {r["n"]: r for r in collapse_runs(docs, least, times).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            want = plain_runs(words, least, times)
            assert [(r["start"], r["period"], r["length"]) for r in rows[i]["runs"]] == want
            gone = {k for start, period, length in want for k in range(start + period, start + length)}
            assert rows[i]["n_words"] == len(words)
            if gone:
                assert rows[i]["text"].split() == [w for k, w in enumerate(words) if k not in gone]
            else:
                assert rows[i]["text"] == text


def test_long_text_and_empty_table(spark, odd_texts):
    docs = spark.createDataFrame([(1, odd_texts[7]), (2, "again and " * 40_000)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    # Its words repeat after 97 and 89 steps in turn, so pairs of them do after 97 * 89.
    assert [tuple(r) for r in rows[1]["runs"]] == [(0, 120_000, 2 * 97 * 89)]
    assert rows[1]["text"].split() == odd_texts[7].split()[: 2 * 97 * 89]
    assert [tuple(r) for r in rows[2]["runs"]] == [(0, 80_000, 2)] and rows[2]["text"].split() == ["again", "and"]
    assert collapse_runs(docs.limit(0)).count() == 0
