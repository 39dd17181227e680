"""Catalogue and rating analytics jobs (popularity, lookups, history, counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import audience, catalog
from marquee.session import read_table

DEFAULT_GENRE = "Music"


def most_rated_in_genre(spark: SparkSession, folder: str, genre: str = DEFAULT_GENRE, n: int = 20) -> DataFrame:
    """The n most-rated catalogued movies whose genres contain ``genre``."""
    return catalog.most_rated_in_genre(
        read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"), genre, n
    )


MOST_RATED_IN_GENRE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, genres, n_ratings
FROM (SELECT m.movie_id, m.title, m.genres, COUNT(*) AS n_ratings
      FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
      WHERE contains(m.genres, 'Music')
      GROUP BY m.movie_id, m.title, m.genres)
ORDER BY n_ratings DESC, movie_id
LIMIT 20
"""


def popular_movies(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The n most-rated catalogued movies (the service's popular list)."""
    return catalog.most_rated(read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"), n)


POPULAR_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, n_ratings
FROM (SELECT m.movie_id, m.title, COUNT(*) AS n_ratings
      FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
      GROUP BY m.movie_id, m.title)
ORDER BY n_ratings DESC, movie_id
LIMIT 200
"""


def top_movies_per_genre(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """For every offered genre, its n most-rated catalogued movies."""
    return catalog.top_movies_per_genre(
        read_table(spark, folder, "genre_list"),
        read_table(spark, folder, "movies"),
        read_table(spark, folder, "ratings"),
        n,
    )


TOP_MOVIES_PER_GENRE_SQL = """
WITH counts AS (
  SELECT m.movie_id, m.title, m.genres, COUNT(*) AS n_ratings
  FROM movies m JOIN ratings r ON r.movie_id = m.movie_id
  GROUP BY m.movie_id, m.title, m.genres),
ranked AS (
  SELECT g.genre, c.movie_id, c.title, c.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY c.n_ratings DESC, c.movie_id) AS rank
  FROM genre_list g JOIN counts c ON contains(c.genres, g.genre))
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, n_ratings
FROM ranked WHERE rank <= 20
"""


def movie_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows for the batch of movie ids named in ratings."""
    ratings = read_table(spark, folder, "ratings")
    return catalog.movie_by_id(read_table(spark, folder, "movies"), ratings.select("movie_id"))


MOVIE_BY_ID_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)
"""


def user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """All ratings rows of the users who sent rating uploads."""
    uploads = read_table(spark, folder, "rating_uploads")
    return catalog.ratings_for_users(read_table(spark, folder, "ratings"), uploads.select("user_id"))


USER_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE user_id IN (SELECT user_id FROM rating_uploads WHERE user_id IS NOT NULL)
"""


def user_history(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Each user's n best-rated catalogued movies with titles."""
    return catalog.user_history(read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"), n)


USER_HISTORY_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, rating, rated_at FROM (
  SELECT r.user_id, r.movie_id, m.title, r.rating, r.rated_at,
         row_number() OVER (PARTITION BY r.user_id
                            ORDER BY r.rating DESC NULLS LAST, r.movie_id ASC,
                                     r.rated_at DESC NULLS LAST) AS rank
  FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
  WHERE r.user_id IS NOT NULL)
WHERE rank <= 100
"""


def rating_dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts: ratings, users, catalogue size, rated movies, largest user id."""
    return catalog.dataset_summary(read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"))


RATING_DATASET_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM ratings) AS n_ratings,
       (SELECT COUNT(DISTINCT user_id) FROM ratings) AS n_users,
       (SELECT COUNT(*) FROM movies) AS n_movies,
       (SELECT COUNT(DISTINCT movie_id) FROM ratings) AS n_rated_movies,
       (SELECT MAX(user_id) FROM ratings) AS max_user_id
"""


def movie_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows and distinct users per rated movie, with title when catalogued."""
    return catalog.movie_rating_counts(read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"))


MOVIE_RATING_COUNTS_SQL = """
SELECT c.movie_id, m.title, m.movie_id IS NOT NULL AS catalogued, c.n_ratings, c.n_distinct_users
FROM (SELECT movie_id, COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_distinct_users
      FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id) c
LEFT JOIN movies m ON m.movie_id = c.movie_id
"""


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings table without exact repeated rows."""
    return catalog.distinct_rows(read_table(spark, folder, "ratings").select("user_id", "movie_id", "rating", "rated_at"))


DISTINCT_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings
"""


def latest_ratings(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n most recently rated rows, newest first."""
    return catalog.latest_ratings(read_table(spark, folder, "ratings"), n)


LATEST_RATINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rated_at DESC, user_id ASC NULLS LAST,
                               movie_id ASC NULLS LAST, rating ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, movie_id, rating, rated_at
FROM ratings WHERE rated_at IS NOT NULL
ORDER BY rank LIMIT 100
"""


def customer_nation_join(spark: SparkSession, folder: str) -> DataFrame:
    """Customers joined to their nation by an expression equi-join; both keys kept."""
    customer = read_table(spark, folder, "customer")
    nation = read_table(spark, folder, "nation")
    joined = customer.join(nation, customer["c_nationkey"] == nation["n_nationkey"])
    return joined.select("c_custkey", "c_name", "c_nationkey", "n_nationkey", "n_name")


CUSTOMER_NATION_JOIN_SQL = """
SELECT c.c_custkey, c.c_name, c.c_nationkey, n.n_nationkey, n.n_name
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey
"""

# The SQL text run over the registered views; :name is a named parameter.
CUSTOMERS_IN_NATION_QUERY = """
SELECT c_custkey, c_name, n_name
FROM customer, nation
WHERE c_nationkey = n_nationkey AND n_name = :name
"""


def customers_in_nation_sql(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Run a comma-join SQL text over registered views, filtered on one nation name.

    Without ``name`` the first nation (by key) is used.
    """
    customer = read_table(spark, folder, "customer")
    nation = read_table(spark, folder, "nation")
    customer.createOrReplaceTempView("customer")
    nation.createOrReplaceTempView("nation")
    if name is None:
        first = nation.where(F.col("n_nationkey").isNotNull()).orderBy("n_nationkey").select("n_name").first()
        name = first[0] if first else ""
    return spark.sql(CUSTOMERS_IN_NATION_QUERY, args={"name": name})


CUSTOMERS_IN_NATION_SQL = """
SELECT c_custkey, c_name, n_name
FROM customer, nation
WHERE c_nationkey = n_nationkey
  AND n_name = (SELECT n_name FROM nation WHERE n_nationkey IS NOT NULL ORDER BY n_nationkey LIMIT 1)
"""


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per genre token."""
    return catalog.genre_rating_summary(read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"))


GENRE_RATING_SUMMARY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre
           FROM movies WHERE genres IS NOT NULL)
SELECT g.genre, COUNT(*) AS n_ratings, COUNT(DISTINCT r.user_id) AS n_users, AVG(r.rating) AS mean_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id
GROUP BY g.genre
"""


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per rating value, with an in-scale flag."""
    return catalog.rating_distribution(read_table(spark, folder, "ratings"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS n_ratings,
       COALESCE(rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2), false) AS in_scale
FROM ratings GROUP BY rating
"""


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Activity summary of every user with ratings, for the service's user page."""
    return catalog.user_activity_profile(read_table(spark, folder, "ratings"))


USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, COUNT(*) AS n_ratings, COUNT(DISTINCT movie_id) AS n_movies,
       MIN(rated_at) AS first_rated_at, MAX(rated_at) AS last_rated_at, AVG(rating) AS mean_rating
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""


def similar_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every catalogued movie, the n movies whose audience overlaps most with its own."""
    return audience.similar_movies(read_table(spark, folder, "movies"), read_table(spark, folder, "ratings"), n)


SIMILAR_MOVIES_SQL = """
WITH seen AS (SELECT DISTINCT user_id, movie_id FROM ratings JOIN movies USING (movie_id)
              WHERE user_id IS NOT NULL AND rating <> 0),
sizes AS (SELECT movie_id, COUNT(*) AS size FROM seen GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS other_id, COUNT(*) AS n_common
          FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (SELECT p.*, n_common / (s.size + o.size - n_common) AS similarity
           FROM pairs p JOIN sizes s ON s.movie_id = p.movie_id JOIN sizes o ON o.movie_id = other_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, n_common DESC, other_id) AS rank
           FROM scored)
SELECT r.movie_id, CAST(rank AS INTEGER) AS rank, other_id, title AS other_title, n_common, similarity
FROM ranked r JOIN movies m ON m.movie_id = other_id WHERE rank <= 10
"""
