"""Tables that a job writes to the shared folder and reads again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marquee.llm.words import chunks
from marquee.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return what was written.

    Later steps then survive lost executors and never compute ``df`` twice.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the columns of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def by_text(
    batches: Iterator[pa.RecordBatch], work: Callable[[pa.RecordBatch], pa.RecordBatch | None], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to runs of rows that hold a bounded amount of text."""
    for batch in batches:
        for start, end in chunks(batch.column(column)):
            made = work(batch.slice(start, end - start))
            if made is not None and made.num_rows:
                yield made
