"""The quality model on held-out texts, all made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.llm.quality import score_quality, train_quality


def made_text(rng, good):
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(40, 200))]
    if good:
        return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))
    return " ".join([w.upper() + "!!" for w in words] if rng.random() < 0.5 else [w for w in words[:20] for _ in range(9)])


def test_learns_without_negatives(spark, odd_texts):
    rng = random.Random(4)
    truth = [rng.random() < 0.8 for _ in range(1500)]
    docs = spark.createDataFrame([(i, made_text(rng, good)) for i, good in enumerate(truth)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(500)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    held = [r for r in score_quality(docs, model).collect() if r["doc_id"] >= 500]
    assert sum((r["score"] >= 0.7) == truth[r["doc_id"]] for r in held) / len(held) > 0.97
    odd = score_quality(spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, score string"), model)
    assert odd.count() == len(odd_texts) and odd.where("score between 0 and 1").count() == len(odd_texts)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(docs, model).first()["score"] == 0.5
    assert score_quality(docs.limit(0), model).select(F.max("score")).first()[0] is None
