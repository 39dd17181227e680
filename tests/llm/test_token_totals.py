"""Signed batches against a recount of what is left."""

from __future__ import annotations

import os
import uuid

from marquee.llm.token_totals import commit_batch, count_tokens, signed_changes, token_totals

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, lang string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_totals_follow_changes(spark, tmp_path, odd_texts):
    store = str(tmp_path / uuid.uuid4().hex)
    texts = [*odd_texts, "one two three", "four five."]
    docs = spark.createDataFrame([(i, t, ["web", None][i % 2], "en") for i, t in enumerate(texts)], SCHEMA)
    counts = count_tokens(docs, TOKENIZER)
    assert rows(token_totals(spark, store)) == []
    assert commit_batch(spark, store, "load", signed_changes(inserted=counts))
    assert not commit_batch(spark, store, "load", signed_changes(inserted=counts))
    revised = count_tokens(spark.createDataFrame([(9, "one two", "web", "fr")], SCHEMA), TOKENIZER)
    change = signed_changes(inserted=revised, deleted=counts.where("doc_id >= 9"))
    assert commit_batch(spark, store, "revise", change)
    assert commit_batch(spark, store, "none", change.limit(0))
    left = counts.where("doc_id < 9").unionByName(revised)
    want = left.groupBy("source", "lang", "tokenizer").agg({"*": "count", "tokens": "sum"})
    assert rows(token_totals(spark, store)) == rows(want)


def test_two_jobs_committing_at_once_count_once(spark, tmp_path):
    store, other = str(tmp_path / "a"), str(tmp_path / "b")
    change = spark.createDataFrame([("web", "en", "t", 5, 1), ("web", "de", "t", 7, 1)], "source string, lang string, tokenizer string, tokens long, sign int")
    for path in (store, other):
        commit_batch(spark, path, "load", change)
    spark.read.parquet(other).write.mode("append").parquet(store)  # the second job's rows arrive late
    spark.read.parquet(other).limit(1).selectExpr("batch", "'broken' attempt", "groups", "source", "lang", "tokenizer", "documents", "tokens").write.mode("append").parquet(store)
    assert [r["tokens"] for r in token_totals(spark, store).orderBy("tokens").collect()] == [5, 7]
