"""Which requesting users are known, and fresh ids for new ones.

The service treats an id as known when it is not NULL and at most the largest
user id seen in the ratings (an unused id below the maximum still counts).
``has_ratings`` additionally says whether the id ever rated anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.catalog import max_user_id
from marquee.operators.ordering import number_rows
from marquee.session import shared_dir


def known_users(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``requests`` plus ``known`` and ``has_ratings`` for its user_id column."""
    top = max_user_id(ratings)  # one row
    raters = ratings.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    flagged = requests.join(raters.withColumn("_rated", F.lit(True)), "user_id", "left")
    flagged = flagged.crossJoin(F.broadcast(top))
    known = F.col("user_id").isNotNull() & (F.col("user_id") <= F.col("max_user_id"))
    return flagged.select(
        *requests.columns,
        F.coalesce(known, F.lit(False)).alias("known"),
        F.coalesce(F.col("_rated"), F.lit(False)).alias("has_ratings"),
    )


def assign_user_ids(
    requests: DataFrame, ratings: DataFrame, key: str, order: list[str]
) -> DataFrame:
    """Give every request a user id.

    An explicit id is kept.  Requests without one are numbered B+1, B+2, ... in
    ``order``, where B is the larger of the largest rated user id and the
    largest explicit id among the requests, so a new id never collides with an
    explicit one.  ``new_user`` is true unless the id was known.
    Returns (key, user_id, new_user).
    """
    top = max_user_id(ratings).withColumnRenamed("max_user_id", "_m")
    top_requested = requests.agg(F.max("user_id").alias("_r"))
    base = top.crossJoin(top_requested).select(
        "_m", F.coalesce(F.greatest("_m", "_r"), F.lit(0)).alias("_b")
    )
    with_base = requests.crossJoin(F.broadcast(base))
    explicit = with_base.where(F.col("user_id").isNotNull()).select(
        key, "user_id", (F.col("_m").isNull() | (F.col("user_id") > F.col("_m"))).alias("new_user")
    )
    missing = with_base.where(F.col("user_id").isNull())
    numbered = number_rows(missing, [F.asc(c) for c in order], name="_n")
    fresh = numbered.select(key, (F.col("_b") + F.col("_n")).alias("user_id"), F.lit(True).alias("new_user"))
    return explicit.unionByName(fresh)


def ids_in_turn(requests: DataFrame, top: int, key: str, order: list[str]) -> DataFrame:
    """Give the requests user ids one after the other: (key, user_id, new_user).

    ``top`` is the largest id so far. In ``order``, a request without an id gets the next one after
    the largest, and one that names a larger id makes it the largest; both are new users. Any other
    named id belongs to a known user.

    The largest id before a request is the number of requests without an id up to it, plus the maximum
    of ``top`` and, over earlier named ids, the id less that number at its place. Both are running
    values, taken within each partition of the sorted requests and then carried over the partitions,
    so the requests never pass through one task.
    """
    shared_dir(requests.sparkSession)  # makes sure a checkpoint folder is set
    tagged = requests.select(key, "user_id", *[c for c in order if c != key]).orderBy(*order).select(
        key, F.col("user_id").cast("long"), F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")
    ).checkpoint()
    inside = Window.partitionBy("_part").orderBy("_at")
    tagged = tagged.withColumn("_n", F.count_if(F.col("user_id").isNull()).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    tagged = tagged.withColumn("_lead", F.col("user_id") - F.col("_n"))
    tagged = tagged.withColumn("_most", F.max("_lead").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = tagged.groupBy("_part").agg(F.max("_n").alias("_nulls"), F.max("_lead").alias("_part_most"))
    parts = parts.withColumn("_n_before", F.coalesce(F.sum("_nulls").over(earlier), F.lit(0)))
    parts = parts.withColumn("_before", F.max(F.col("_part_most") - F.col("_n_before")).over(earlier))
    rows = tagged.join(F.broadcast(parts.select("_part", "_n_before", "_before")), "_part")
    largest = F.col("_n") + F.col("_n_before") + F.greatest(
        F.lit(int(top)).cast("long"), "_before", F.col("_most") - F.col("_n_before"))
    return rows.select(key, F.coalesce("user_id", largest).alias("user_id"),
                       (F.col("user_id").isNull() | (F.col("user_id") > largest)).alias("new_user"))
