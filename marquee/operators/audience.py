"""Movies by the overlap of their audiences.

Only pairs of movies that some user has seen are counted. They are made user by
user, so the work follows from how much each user has seen and not from the
number of movies, and they are counted where they are made before they are shuffled.
The list of a user who has seen very many movies is cut into blocks, and its pairs of
blocks are dealt to several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Movies of one user that stay together, and rows that one task pairs with each other.
BLOCK_MOVIES, SLICE_ROWS = 2048, 250_000


def _tiles(seen: DataFrame) -> DataFrame:
    """Rows of ``seen`` with their block of the user's movies, once for every block (``_other``) of that user."""
    blocks = seen.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MOVIES).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("movie_id"), F.col("_blocks")).cast("int")
    return seen.join(blocks, "user_id").select(
        "user_id", "movie_id", block.alias("_block"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))


def similar_movies(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """For every catalogued movie, the n others with the largest share of common users.

    A user has seen a movie they rated, unless the rating is null or 0. The similarity is the number of
    users who have seen both over the number who have seen at least one; ties go to the larger common
    audience, then to the smaller id.
    """
    rated = ratings.where(F.col("user_id").isNotNull() & (F.col("rating") != 0)).select("user_id", "movie_id").distinct()
    seen = rated.join(movies.select("movie_id"), "movie_id", "left_semi")
    sizes = seen.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_size"))
    slices, tile = max(1, -(-seen.count() // SLICE_ROWS)), ["user_id", "_x", "_y"]
    one, other = (
        _tiles(seen).select("user_id", F.col(x).alias("_x"), F.col(y).alias("_y"), F.col("movie_id").alias(name)).repartition(slices, *tile)
        for name, x, y in (("a", "_block", "_other"), ("b", "_other", "_block")))
    common = one.join(other, tile).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))

    ways = F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("other_id")),
                   F.struct(F.col("b").alias("movie_id"), F.col("a").alias("other_id")))
    pairs = common.select("n_common", F.inline(ways)).join(sizes, "movie_id").join(
        sizes.select(F.col("movie_id").alias("other_id"), F.col("_size").alias("_other_size")), "other_id")
    pairs = pairs.withColumn("similarity", F.col("n_common") / (F.col("_size") + F.col("_other_size") - F.col("n_common")))
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("n_common"), F.asc("other_id"))
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    titles = movies.select(F.col("movie_id").alias("other_id"), F.col("title").alias("other_title"))
    return top.join(titles, "other_id").select(
        "movie_id", F.col("rank").cast("int"), "other_id", "other_title", "n_common", "similarity")
