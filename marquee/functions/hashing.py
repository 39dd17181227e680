"""Repeatable randomness from stable hashes.

Spark's ``rand(seed)`` depends on how rows fall into partitions, so a sample or
split drawn with it changes when the input is repartitioned.  Here every draw is
a hash of (seed, salt, row values): the same row gets the same number on any
partitioning, on any rerun, and after other rows are appended.  Each operator
passes its own salt so that, say, a sample and a later split with one seed are
not correlated.

Identical repeated rows would share a hash; ``with_copy_number`` numbers the
copies first so that each copy draws independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)
# Copies of one row are expanded in chunks of this many, so no single array
# materialises a billion-copy replay at once.
_COPY_CHUNK = 1 << 20


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_hash(seed: int, salt: str, *cols: str | Column) -> Column:
    """A 64-bit hash of (seed, salt, values); a NULL differs from every value."""
    parts: list[Column] = [F.lit(int(seed)).cast("long"), F.lit(salt)]
    for c in cols:
        col = _as_col(c)
        parts += [col.isNull(), col]
    return F.xxhash64(*parts)


def uniform(seed: int, salt: str, *cols: str | Column) -> Column:
    """A number uniform in [0, 1), fixed by seed, salt and the row values."""
    h = row_hash(seed, salt, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def with_copy_number(df: DataFrame, cols: list[str] | None = None, name: str = "copy_no") -> DataFrame:
    """Collapse identical rows and re-expand them with a copy number 1..c.

    The result is the same multiset of rows plus ``name``; the numbering does
    not depend on partitioning, so hashing it with the row gives each copy its
    own independent draw.  Cost: one aggregation (partial aggregation on the
    map side), which also makes a hot replayed row harmless.
    """
    cols = cols or df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    chunked = counted.select(
        *cols,
        "_copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / _COPY_CHUNK).cast("int"))).alias("_chunk"),
    )
    lo = F.col("_chunk") * _COPY_CHUNK + 1
    hi = F.least(F.col("_copies"), (F.col("_chunk") + 1) * _COPY_CHUNK)
    return chunked.select(*cols, F.explode(F.sequence(lo.cast("long"), hi.cast("long"))).alias(name))
