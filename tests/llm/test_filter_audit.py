"""Filter interactions against plain loops over documents and orders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq

from marquee.llm.filter_audit import audit_orders, filter_failures, text_facts
from marquee.llm.jobs import filter_interactions

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_facts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return len(text or ""), len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(re.findall(r"[#$%&*|]", text or ""))


def plain_audit(docs, labels):
    """``docs``: (doc_id, lang, text) in order of doc_id; ``labels``: {doc_id: (quality, toxic)}."""
    seen, fails = set(), []
    for doc_id, lang, text in docs:
        chars, words, distinct, capitals, symbols = plain_facts(text)
        own = {"A": words < 100, "B": 100 * distinct < 80 * words, "C": 100 * capitals > 10 * chars, "D": symbols > 0,
               "E": (text or "") in seen}
        seen.add(text or "")
        fails.append((lang or "", {k for k, failed in own.items() if failed}, labels.get(doc_id, (0, 0))))
    rows, shares = [], Counter()
    for order in permutations("ABCDE"):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                failing = sum(letter in f[1] for f in fails if f[0] == part)
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                only = sum(f[1] == {letter} for f in fails if f[0] == part)
                shares[part, letter] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), only,
                             sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone)))
    return sorted((*row, shares[row[0], row[1][row[2] - 1]]) for row in rows)


def test_facts_of_odd_texts(spark, odd_texts):
    long_words = "a" * 17 + " " + "a" * 16 + "b " + "a" * 17 + " " + "a" * 16 + " A#é\x0b" + "12345678x 12345678y 12345678x"
    texts = [*odd_texts, long_words, "Ünï # $5 50% A&B * |"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", text_facts("text").alias("f")).collect()
    assert {r["i"]: tuple(r["f"]) for r in rows} == {i: plain_facts(t) for i, t in enumerate(texts)}


def test_odd_rows(spark, odd_texts):
    docs = [(i, (None, "en", "de")[i % 3], t) for i, t in enumerate([*odd_texts, *odd_texts, "A B C", "A B C"])]
    labels = {0: (1, 1), 3: (1, 0), 12: (None, 1), 99: (1, 1)}
    table = spark.createDataFrame([(*d, "clash") for d in docs[::-1]], "doc_id long, lang string, text string, part string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_orders(filter_failures(table, marks.unionByName(marks))).select(COLUMNS)
    assert sorted(tuple(r) for r in got.collect()) == plain_audit(docs, labels)
    assert audit_orders(filter_failures(table.limit(0), marks)).count() == 0
    # Rows that share id and text, or have no id: one of them passes.
    same = spark.createDataFrame([(1, "x", None), (1, "x", None), (None, "x", None)], "doc_id long, text string, lang string")
    assert {r["fails"]: r["n"] for r in filter_failures(same, marks).collect()} == {"A": 1, "AE": 2}


def test_all_documents(spark, sf0001):
    read = lambda name: pq.read_table(f"{sf0001}/{name}.parquet").to_pylist()
    docs = sorted((r["doc_id"], r["lang"], r["text"]) for r in read("documents"))
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in read("labels")}
    got = filter_interactions(spark, sf0001).select(COLUMNS).collect()
    assert sorted(tuple(r) for r in got) == plain_audit(docs, labels)
