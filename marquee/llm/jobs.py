"""Runnable jobs over a folder of tables: each applies one text operator to a whole table."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, filter_audit, near_copies, packing, pseudonyms, quality, repeats, secrets, token_files
from marquee.session import fresh_dir, read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The default tokenizer file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _span_list(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal values replaced.

    The key is the session's ``marquee.pseudonym.key``; without one, a random key links
    equal values within this result only.
    """
    key = spark.conf.get("marquee.pseudonym.key", None) or token_hex(16)
    return pseudonyms.pseudonymize(read_table(spark, folder, "documents"), key)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for measuring a model."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> quality.QualityModel:
    """A quality model learned from the labels that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.train_quality(read_table(spark, folder, "documents") if docs is None else docs, labels)


def document_quality(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """Per document, the chance that its text is good and whether it reaches ``least``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(spark, folder))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of secrets of each known form and all spans found."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer or tokenizer_path(), capacity)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words earlier passages already hold and a digest of the words left."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    space = r"[\x20\x09-\x0D]+"
    kept = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), space, " "), "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set and the class of near copies it belongs to."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files; per document, its place in them and a digest of what they hold."""
    path = fresh_dir(spark, "token_files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer or tokenizer_path())
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("token_ids")).alias("ids_crc32"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, what each text filter removes at every step of every order of the filters."""
    failures = filter_audit.filter_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_orders(failures)
