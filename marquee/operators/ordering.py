"""Global row numbers without funnelling the table through one task.

``row_number() OVER (ORDER BY ...)`` with no partition runs in a single task.
Instead the rows are range-partitioned and sorted (``orderBy``), the sorted
result is checkpointed so that every later pass sees the same layout, the rows
of each partition are counted (one small row per partition), and each row's
number is its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import shared_dir


def number_rows(df: DataFrame, order: list, name: str = "row_no", start: int = 1) -> DataFrame:
    """``df`` plus ``name``: consecutive numbers from ``start`` in ``order``."""
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
    # One row per partition of the sorted data: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    numbered = numbered.withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("long")
    )
    return numbered.drop("_pid", "_mid", "_rows", "_first", "_offset")
