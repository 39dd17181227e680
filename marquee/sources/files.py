"""Delimited-text readers and writers with declared schemas.

Readers are Spark's CSV source in PERMISSIVE mode: a field that does not
parse as its declared type becomes NULL and the row is kept; blank lines give
no row.  Quoted fields follow RFC 4180 (double quotes, inner quotes doubled).
Files are split across tasks by byte range; ``multi_line`` (quoted line
breaks) makes each file a single task, so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
MOVIES_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    header: bool = True,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Typed CSV read with a declared schema (no inference)."""
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        sep=sep,
        quote='"',
        escape='"',
        mode="PERMISSIVE",
        multiLine=multi_line,
        encoding="UTF-8",
    )


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = "::") -> DataFrame:
    """Headerless text with a (possibly multi-character) separator."""
    return spark.read.csv(path, schema=schema, header=False, sep=sep, mode="PERMISSIVE", quote="\u0000")


def read_csv_raw(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Headerless CSV without a schema: every column a string, optionally renamed."""
    df = spark.read.csv(path, header=False, inferSchema=False, quote='"', escape='"')
    return df.toDF(*names) if names else df


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Header CSV with column types inferred from the data.

    Inference is an extra pass over the input; ``sampling_ratio`` below 1
    bounds its cost on large inputs.
    """
    return spark.read.csv(path, header=True, inferSchema=True, samplingRatio=sampling_ratio)


def to_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_to_parquet(
    spark: SparkSession, src: str, schema: str | StructType, dst: str, sep: str = ",", header: bool = True
) -> DataFrame:
    """Store declared-schema CSV as a typed Parquet table; returns the table."""
    return to_parquet(read_csv(spark, src, schema, header=header, sep=sep), dst)


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``line``; NULLs are written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("line"))


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines text files; returns the lines read back."""
    json_lines(df).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "line")
