"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A store is a folder of committed batches. A batch holds, per group, how many
documents and tokens it adds or takes away; totals are the sums over all batches, so
inserts, deletes and revised counts cost no more than the change itself. Committing a
batch again, even by two jobs at once, changes nothing.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import by_text, stored
from marquee.llm.tokens import word_encoder
from marquee.session import path_exists

GROUP = ["source", "lang", "tokenizer"]
STORE_SCHEMA = (
    "batch string, attempt string, groups long, source string, lang string, tokenizer string, documents long, tokens long"
)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the file's name) and tokens of each whole text; null texts have 0."""
    name = os.path.basename(tokenizer)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first = word_encoder(tokenizer).encode(batch.column("text"))
        kept = [batch.column(c) for c in ("doc_id", "source", "lang")]
        return pa.RecordBatch.from_arrays(
            [*kept, pa.array([name] * batch.num_rows), pa.array(np.diff(first).astype(np.int64))],
            ["doc_id", "source", "lang", "tokenizer", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), "text")
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    return rows.mapInArrow(lambda batches: by_text(batches, count), schema)


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Counts that come in with sign 1 and counts that go with sign -1; a revised document is in both."""
    parts = [df.select(*GROUP, "tokens", F.lit(sign).alias("sign")) for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _read(spark: SparkSession, store: str) -> DataFrame | None:
    return spark.read.schema(STORE_SCHEMA).parquet(store) if path_exists(spark, store) else None


def _complete(rows: DataFrame) -> DataFrame:
    """One finished attempt for each batch: the first by name of those with all their rows."""
    done = rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.max("groups").alias("groups")).where("n = groups")
    return rows.join(done.groupBy("batch").agg(F.min("attempt").alias("attempt")), ["batch", "attempt"], "left_semi")


def commit_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> bool:
    """Add ``changes`` (GROUP, tokens, sign) under the name ``batch`` unless it is there already.

    Returns whether the batch was new. Null groups are groups of their own, null token
    counts add a document without tokens, and a batch without changes leaves no trace.
    """
    old = _read(spark, store)
    if old is not None and not _complete(old.where(F.col("batch") == batch)).isEmpty():
        return False
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.sum(F.coalesce("tokens", F.lit(0)) * F.col("sign")).cast("long").alias("tokens"),
    )
    sums = stored(sums, "token_sums")
    # The number of groups in every row tells later readers whether an attempt is complete.
    rows = sums.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"),
                       F.lit(sums.count()).cast("long").alias("groups"), *GROUP, "documents", "tokens")
    rows.write.mode("append").parquet(store)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per group over all committed batches, without emptied groups."""
    rows = _read(spark, store)
    if rows is None:
        rows = spark.createDataFrame([], STORE_SCHEMA)
    sums = _complete(rows).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
