"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, folder), works on all documents the one before kept, and
returns them with the same columns; the last returns their token ids and the places of
these in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import cut_benchmark, find_benchmark
from marquee.llm.jobs import quality_model, tokenizer_path
from marquee.llm.near_copies import first_of_each
from marquee.llm.packing import pack_documents
from marquee.llm.quality import score_quality
from marquee.llm.secrets import mask_secrets, scan_secrets
from marquee.llm.tables import stored
from marquee.session import read_table

LEAST_QUALITY = 0.7


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scored = score_quality(docs, quality_model(spark, folder, docs))
    return scored.where(F.col("score") >= LEAST_QUALITY).drop("score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return first_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _measured(cut_benchmark(find_benchmark(docs, read_table(spark, folder, "benchmark"))))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _measured(mask_secrets(scan_secrets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and place them in sequences."""
    return pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("credentials", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
