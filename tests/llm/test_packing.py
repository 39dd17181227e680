"""Tokenized pieces and their places, checked by an exact round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from marquee.llm.packing import pack_documents, pack_pieces, plan_sequences, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_documents_come_back_from_the_sequences(spark, odd_texts):
    texts = [*odd_texts, "it's the <|endoftext|>a", "a <|ENDOFTEXT|> b", "don't,'re x.'s — —, ñ,ü.ä 12.5 ſ İstanbul ΟΔΟΣ."]
    docs = spark.createDataFrame([(i % 11, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, TOKENIZER, capacity=64).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], "<u4")
            want.append((i % 11, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64


def test_sequences_hold_the_tokens_of_all_documents(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string")
    sequences, found = defaultdict(list), defaultdict(list)
    rows = pack_sequences(spark, docs, "").collect()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == len(sequences[r["sequence_id"]])
        sequences[r["sequence_id"]] += r["token_ids"]
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        found[r["doc_id"]] += sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(odd_texts)}


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_tight(seed):
    rng = random.Random(seed)
    counts = defaultdict(int)
    for _ in range(3000):
        counts[min(100, int(rng.lognormvariate(3, 1)) + 1)] += rng.choice([1, 1, 50])
    total = sum(length * count for length, count in counts.items())
    used = max(first + copies for _, _, copies, first, _ in plan_sequences(counts, 100))
    assert used <= -(-total // 100) * 1.002 + 2


def test_two_pieces_replace_the_smallest():
    # 6 + 3 leaves a gap of 1; 2 + 2 in place of 3 fills it.
    blocks = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sorted((length, sequence) for length, _, _, sequence, _ in blocks) == [(2, 0), (2, 0), (3, 1), (6, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, TOKENIZER).count() == 0
    assert pack_pieces(token_pieces(docs, TOKENIZER)).columns[-2:] == ["sequence_id", "offset"]
