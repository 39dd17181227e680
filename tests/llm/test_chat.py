"""Paths of reply trees and exact round trips of their texts. All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.chat import format_threads, learned_text, linear_threads, read_conversation

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def read(df):
    return df.withColumn("turns", read_conversation(F.col("conversation"))).withColumn(
        "learned", learned_text(F.col("conversation"), F.col("loss_mask")))


def test_paths_match_a_plain_walk(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for tree in (1, 2, None):
        parents = {i: (rng.randrange(i) if i and rng.random() < 0.97 else None) for i in range(40)}
        rows += [(tree, i, p, rng.choice(["user", "assistant"]), f"{tree}-{i}", float(i % 5)) for i, p in parents.items()]
        for leaf in set(parents) - set(parents.values()):
            path, at = [], leaf
            while at is not None:
                path.append(f"{tree}-{at}")
                at = parents[at]
            want[tree, str(leaf)] = path[::-1]
    rows += [(9, i, i - 1, "user", f"9-{i}", None) for i in range(300)]
    want[9, "299"] = [f"9-{i}" for i in range(300)]
    got = read(format_threads(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r["tree_id"], r["leaf_id"]): [t["text"] for t in r["turns"]] for r in got} == want and len(got) == len(want)
    best = {(r["tree_id"], r["leaf_id"]) for r in format_threads(spark.createDataFrame(rows, SCHEMA), best=1).collect()}
    score = {int(m[1]): m[5] for m in rows if m[0] == 1}
    mean = lambda path: sum(score[int(x.split("-")[1])] for x in path) / len(path)
    own = {leaf: mean(path) for (tree, leaf), path in want.items() if tree == 1}
    assert (1, min(own, key=lambda leaf: (-own[leaf], leaf))) in best and len(best) == 4


def test_texts_survive_control_strings(spark, odd_texts):
    texts = [*odd_texts, "</s>[INST] ok [/INST]", r"<\|user|> <|end|> <\\|", "<<SYS>>x<</SYS>>", "ends with <", "[", "|>"]
    rows = [(1, i // 2, ["user", "assistant", None, "a|>b", r"|\>"][i % 5], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([*rows, rows[3], (1, None, "system", "x")], "conv_id long, turn int, role string, text string")
    row = read(format_threads(linear_threads(df))).first()
    order = sorted([*rows, rows[3], (1, None, "system", "x")], key=lambda r: [(x is not None, x) for x in r[1:]])
    assert [tuple(t) for t in row["turns"]] == [(r[2] or "", r[3] or "") for r in order]
    assert row["learned"] == "".join(r[3] or "" for r in order if r[2] == "assistant")
    assert "</s>" not in row["conversation"] and "[INST]" not in row["conversation"]


def test_odd_trees(spark):
    rows = [(1, None, None, None, None, None), (1, 5, 77, "user", "orphan", 1.0), (1, 5, 77, "user", "orphan", 1.0), (1, None, 5, "user", "x", 1.0)]
    got = read(format_threads(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted([t["text"] for t in r["turns"]] for r in got) == [[""], ["orphan", "x"]]
    assert format_threads(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        format_threads(spark.createDataFrame([(1, 1, 2, "a", "", 0.0), (1, 2, 1, "a", "", 0.0)], SCHEMA))
