"""Rating analytics over the movie catalogue: lookups, popularity and history.

Design notes for large inputs:

* Ratings are always aggregated *before* they meet the catalogue, so the join
  sees one row per movie instead of one per rating; partial aggregation on the
  map side absorbs hot movies (one movie may hold a large share of all rows).
* Joins to the catalogue carry no hint: Spark broadcasts the catalogue only
  when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
  (checked again at run time by adaptive execution) and otherwise uses a
  sort-merge join whose skewed partitions adaptive execution splits.
* Per-group top-k uses ``row_number() <= k``, which Spark plans as a partial
  ``WindowGroupLimit`` before the shuffle, so no task ever holds more than k
  rows per group from each input partition, however large the group.
* Global top-k uses ``orderBy(...).limit(k)``, planned as a distributed
  ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Genres are joined with movies on their first characters, at most so many.
GRAM = 3
# Pairs of user and movie whose genres one task gathers, about 200 MB.
PAIRS_AT_ONCE = 500_000


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Ratings rows per non-null movie_id: (movie_id, n_ratings)."""
    return (
        ratings.select("movie_id")
        .where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )


def ranked(df: DataFrame, n: int, order: list, partition: list | None = None) -> DataFrame:
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def most_rated(movies: DataFrame, ratings: DataFrame, n: int = 200) -> DataFrame:
    """The n catalogued movies with the most ratings rows, ties by smaller id."""
    counts = rating_counts(ratings).join(movies.select("movie_id", "title"), "movie_id")
    top = ranked(counts, n, [F.desc("n_ratings"), F.asc("movie_id")])
    return top.select(F.col("rank").cast("int"), "movie_id", "title", "n_ratings")


def items_in_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Movies whose genres string contains ``genre`` (case-sensitive substring)."""
    return movies.where(F.col("genres").contains(F.lit(genre)))


def most_rated_in_genre(movies: DataFrame, ratings: DataFrame, genre: str, n: int = 20) -> DataFrame:
    """The n most-rated catalogued movies of one genre (substring match)."""
    in_genre = items_in_genre(movies, genre).select("movie_id", "title", "genres")
    top = ranked(rating_counts(ratings).join(in_genre, "movie_id"), n, [F.desc("n_ratings"), F.asc("movie_id")])
    return top.select(F.col("rank").cast("int"), "movie_id", "title", "genres", "n_ratings")


def genre_matches(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(movie columns..., genre) for every movie whose genres contain the genre.

    An equi-join on the genre's first characters against every run of up to that many
    characters in the movie's genres string finds the candidates, whatever the length of
    the list; ``contains`` confirms them. The empty genre is in every string but no null.
    """
    keyed = genres.select("genre", F.substring("genre", 1, GRAM).alias("_gram"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("genres"), F.lit(1)))
    runs = F.flatten(F.transform(starts, lambda i: F.array(
        *[F.substring(F.col("genres"), i, F.lit(size)) for size in range(GRAM + 1)])))
    cut = movies.where(F.col("genres").isNotNull()).withColumn("_gram", F.explode(F.array_distinct(runs)))
    return cut.join(keyed, "_gram").where(F.col("genres").contains(F.col("genre"))).drop("_gram")


def top_movies_per_genre(genres: DataFrame, movies: DataFrame, ratings: DataFrame, n: int = 20) -> DataFrame:
    """For each genre of the list, its n most-rated catalogued movies."""
    rated = rating_counts(ratings).join(movies.select("movie_id", "title", "genres"), "movie_id")
    pairs = genre_matches(rated, genres.select("genre"))
    top = ranked(pairs, n, [F.desc("n_ratings"), F.asc("movie_id")], partition=["genre"])
    return top.select("genre", F.col("rank").cast("int"), "movie_id", "title", "n_ratings")


def movie_by_id(movies: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalogue rows whose movie_id is among ``ids`` (column movie_id)."""
    wanted = ids.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return movies.join(wanted, "movie_id", "left_semi").select("movie_id", "title", "genres")


def ratings_for_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Every ratings row whose user_id is among ``users`` (column user_id)."""
    wanted = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ratings.join(wanted, "user_id", "left_semi").select(*ratings.columns)


def user_history(movies: DataFrame, ratings: DataFrame, n: int = 100) -> DataFrame:
    """Each user's n best-rated catalogued movies with titles, best first."""
    rows = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    joined = rows.join(movies.select("movie_id", "title"), "movie_id")
    order = [F.desc_nulls_last("rating"), F.asc("movie_id"), F.desc_nulls_last("rated_at")]
    top = ranked(joined, n, order, partition=["user_id"])
    return top.select("user_id", F.col("rank").cast("int"), "movie_id", "title", "rating", "rated_at")


def dataset_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row of headline counts over ratings and the catalogue."""
    r = ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_rated_movies"),
        F.max("user_id").alias("max_user_id"),
    )
    m = movies.agg(F.count(F.lit(1)).alias("n_movies"))
    # Both sides are single-row aggregates.
    return r.crossJoin(m).select("n_ratings", "n_users", "n_movies", "n_rated_movies", "max_user_id")


def movie_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows and distinct users per rated movie, with the title when catalogued."""
    counts = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_distinct_users"))
    )
    catalogue = movies.select("movie_id", "title", F.lit(True).alias("_catalogued"))
    joined = counts.join(catalogue, "movie_id", "left")
    return joined.select(
        "movie_id",
        "title",
        F.coalesce("_catalogued", F.lit(False)).alias("catalogued"),
        "n_ratings",
        "n_distinct_users",
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; NULLs compare equal."""
    return df.dropDuplicates()


def latest_ratings(ratings: DataFrame, n: int = 100) -> DataFrame:
    """The n most recently rated rows, newest first."""
    order = [
        F.desc("rated_at"),
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("movie_id"),
        F.asc_nulls_last("rating"),
    ]
    top = ranked(ratings.where(F.col("rated_at").isNotNull()), n, order)
    return top.select(F.col("rank").cast("int"), "user_id", "movie_id", "rating", "rated_at")


def max_user_id(ratings: DataFrame) -> DataFrame:
    """One row, one column: the largest non-null user_id (NULL when none)."""
    return ratings.agg(F.max("user_id").alias("max_user_id"))


def genre_rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings rows, distinct raters and mean rating per genre token of the catalogue.

    Each catalogued movie counts once under every distinct '|'-separated token
    of its genres string; uncatalogued movies count nowhere.  Raters are counted
    user by user, in parts of bounded size: a user has at most one pair per movie.
    """
    listed = movies.where(F.col("genres").isNotNull()).select(
        "movie_id", F.array_distinct(F.split("genres", r"\|")).alias("genres"))
    tokens = listed.select("movie_id", F.explode("genres").alias("genre"))
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id", "user_id", "rating")
    by_movie = rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"), F.sum("rating").alias("total"))
    sums = by_movie.join(tokens, "movie_id").groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), F.try_divide(F.sum("total"), F.sum("n_rated")).alias("mean_rating"))
    pairs = rated.select("movie_id", "user_id").distinct().join(listed, "movie_id").select("user_id", "genres")
    by_user = pairs.repartition(ratings.count() // PAIRS_AT_ONCE + 8, "user_id")
    raters = by_user.select("user_id", F.explode("genres").alias("genre")).distinct().groupBy("genre").agg(
        F.count("user_id").alias("n_users"))
    return sums.join(raters, "genre").select("genre", "n_ratings", "n_users", "mean_rating")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, flagging values outside the 0.5 to 5.0 half-star scale."""
    in_scale = (F.col("rating") >= 0.5) & (F.col("rating") <= 5.0) & ((F.col("rating") * 2) == F.floor(F.col("rating") * 2))
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings")).select(
        "rating", "n_ratings", F.coalesce(in_scale, F.lit(False)).alias("in_scale")
    )


def user_activity_profile(ratings: DataFrame) -> DataFrame:
    """Per user: ratings rows, distinct movies, first and last rating time, mean rating.

    Rows without a user_id belong to nobody and are left out; a NULL rating
    still counts as a row but not towards the mean.  The distinct-movie count
    aggregates by (user, movie) first, so one very active user is spread over
    many tasks rather than landing in one.
    """
    rated = ratings.where(F.col("user_id").isNotNull())
    return rated.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
        F.avg("rating").alias("mean_rating"),
    )
