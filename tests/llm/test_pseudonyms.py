"""Pseudonyms keep format and validity, link equal values and collide for none."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from marquee.llm.pseudonyms import _card, permute_characters, permute_number, pseudonymize

KEY = "test key"


def luhn(digits):
    back = [int(x) for x in digits][::-1]
    return (sum(back[::2]) + sum(sum(divmod(2 * x, 10)) for x in back[1::2])) % 10 == 0


def one(spark, text):
    return pseudonymize(spark.createDataFrame([(text,)], "text string"), KEY).first()


def test_formats_stay_valid(spark):
    # All personal data below is made up for this test.
    text = ("Mail jo.smith42@mail8.example.com, call +1 (988) 555-2485 or 988-555-2485, card 4041894974608795, "
            "4041 8949 7460 8795 from 55.63.178.142 on 1987-02-28, 02/28/1987 and 28.02.1987; born 2001-12-31.")
    out, count = one(spark, text)
    assert count == 10 and one(spark, text)["text"] == out
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[0-9]", "9", s))
    mail, phones, cards = (re.findall(p, out) for p in (r"\S+@\S+\.com", r"\(?\d{3}\)?[ -]\d{3}-\d{4}", r"\b\d{16}\b|\b\d{4}(?: \d{4}){3}\b"))
    assert shape(mail[0]) == "aa.aaaaa99@aaaa9.aaaaaaa.aaa" and mail[0] not in text
    plain = [re.sub(r"\D", "", x) for x in (*phones, *cards)]
    assert plain[0] == plain[1] != "9885552485" and plain[2] == plain[3] != "4041894974608795"
    assert luhn(plain[2]) and plain[2][0] == "4"
    assert all(int(x) < 256 for x in re.search(r"from (\S+)", out)[1].split("."))
    y, m, d = map(int, re.search(r"on (\d+)-(\d+)-(\d+)", out).groups())
    assert f"{m:02}/{d:02}/{y} and {d:02}.{m:02}.{y}" in out and 1930 <= date(y, m, d).year < 2030
    assert not re.search("jo.smith|555-2485|1987", out)


def test_others_stay(spark, odd_texts):
    texts = [*odd_texts, "4041894974608796 and 300.1.2.3, v1.2.3.4.5, 2001-02-30, a@b, 12345"]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, n_pseudonyms string")
    rows = pseudonymize(docs, KEY).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts)) and {r["n_pseudonyms"] for r in rows} == {0}
    assert pseudonymize(docs.limit(0), KEY).count() == 0


def test_one_to_one(spark):
    numbers = spark.range(36525).select(permute_number(F.col("id"), (75, 487), KEY, "x").alias("n"))
    assert numbers.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()[:] == (0, 36524, 36525)
    digits = F.lpad(F.col("id").cast("string"), 4, "0")
    words = spark.range(10_000).select(permute_characters(digits, KEY, "x").alias("w"))
    assert words.distinct().where("w rlike '^[0-9]{4}$'").count() == 10_000
    cards = spark.range(0, 10**9, 10**6).select(_card(F.concat(F.lit("4"), F.lpad(F.col("id").cast("string"), 15, "0")), KEY).alias("c"))
    assert cards.distinct().count() == 1000
