"""Token files: an exact round trip, places in the corpus and skipped stripes."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from marquee.llm.jobs import stored_token_ids
from marquee.llm.token_files import read_tokens, write_tokens
from marquee.session import fresh_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _expected(rows):
    tokenizer, start, made = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        made.append((doc_id, start, ids))
        start += len(ids)
    return made


def test_odd_texts_come_back(spark, odd_texts, capsys):
    texts = [(None, "no id"), *((7 * i, t) for i, t in enumerate(odd_texts)), (7, "same id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts[::-1]], "doc_id long, text string, part string, place int")
    path = fresh_dir(spark, "test_token_files")
    write_tokens(docs, path, TOKENIZER)
    got = [(r["doc_id"], r["start"], r["token_ids"]) for r in read_tokens(spark, path).orderBy("start").collect()]
    assert got == _expected(sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")))
    few = read_tokens(spark, path, [14, 999])
    assert [r["doc_id"] for r in few.collect()] == [14]
    few.explain("formatted")
    assert "PushedFilters: [In(doc_id, [14,999])" in capsys.readouterr().out


def test_empty_table(spark):
    path = fresh_dir(spark, "test_token_files")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert read_tokens(spark, path).count() == 0


def test_all_documents(spark, sf0001):
    table = pq.read_table(f"{sf0001}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    want = [(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            for i, start, ids in _expected(sorted((r["doc_id"], r["text"]) for r in table))]
    assert sorted(tuple(r) for r in stored_token_ids(spark, sf0001).collect()) == want
