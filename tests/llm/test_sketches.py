"""Recovered paragraph digests against plain set differences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.llm.sketches import compare, fingerprint, paragraph_digests, peel, read_fingerprint, sketch, subtract, table


def test_differences_are_recovered_from_stored_fingerprints(spark):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        shared = [rng.getrandbits(64) - 2**63 for _ in range(rng.choice([0, 3, 40, 900]))]
        own = [[rng.getrandbits(64) - 2**63 for _ in range(rng.choice([0, 1, 5, 60]))] for _ in range(2)]
        rows.append((i, *[shared[: rng.choice([0, None])] + x for x in own]))
    rows += [(1000, [], []), (1001, None, [5]), (None, [7], [7]), (None, [7], None)]
    df = spark.createDataFrame(rows, "id long, a array<long>, b array<long>")
    stored = df.select("a", "b", *[fingerprint(sketch(F.col(c))).alias(f"{c}_print") for c in ("a", "b")])
    got = stored.select("a", "b", compare(read_fingerprint(F.col("a_print")), read_fingerprint(F.col("b_print"))).alias("r")).collect()
    assert len(got) == len(rows)
    for a, b, r in got:
        left, right = set(a or []), set(b or [])
        assert (set(r["only_left"]), set(r["only_right"])) == (left - right, right - left)
        want = 2 * len(left & right) / (len(left) + len(right)) if left or right else 1
        assert abs(r["likeness"] - want) < 1e-9


def test_small_table_fails_and_larger_succeeds(spark):
    keys = F.array(*[F.lit(i * 7919).cast("long") for i in range(1, 30)])
    none = F.array().cast("array<long>")
    out = [peel(subtract(table(keys, F.lit(n)), table(none, F.lit(n)))) for n in (15, 192)]
    small, large = spark.range(1).select(*[x.alias(str(i)) for i, x in enumerate(out)]).first()
    assert small is None and len(large) == 29


def test_paragraphs_and_fingerprints(spark, odd_texts):
    text = "".join(f"Sentence number {i} goes on and on for a while. " for i in range(30))
    texts = [*odd_texts, text, text, text.replace("number 29", "number 30")]
    made = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", paragraph_digests(F.col("text")).alias("d"))
    rows = made.select("id", "d", fingerprint(sketch(F.col("d"))).alias("f")).orderBy("id").collect()
    assert rows[0]["d"] == rows[1]["d"] == [] and len(set(rows[-2]["d"]) - set(rows[-1]["d"])) == 1
    assert rows[0]["f"] == rows[1]["f"] and rows[-3]["f"] == rows[-2]["f"] != rows[-1]["f"]
