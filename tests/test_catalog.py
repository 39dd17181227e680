"""Catalogue analytics against their SQL statements, on regular and odd tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marquee.operators import audience, catalog
from marquee.plans import catalog_jobs as jobs

CASES = [
    (jobs.most_rated_in_genre, jobs.MOST_RATED_IN_GENRE_SQL),
    (jobs.popular_movies, jobs.POPULAR_MOVIES_SQL),
    (jobs.top_movies_per_genre, jobs.TOP_MOVIES_PER_GENRE_SQL),
    (jobs.movie_by_id, jobs.MOVIE_BY_ID_SQL),
    (jobs.user_ratings, jobs.USER_RATINGS_SQL),
    (jobs.user_history, jobs.USER_HISTORY_SQL),
    (jobs.rating_dataset_summary, jobs.RATING_DATASET_SUMMARY_SQL),
    (jobs.movie_rating_counts, jobs.MOVIE_RATING_COUNTS_SQL),
    (jobs.distinct_ratings, jobs.DISTINCT_RATINGS_SQL),
    (jobs.latest_ratings, jobs.LATEST_RATINGS_SQL),
    (jobs.customer_nation_join, jobs.CUSTOMER_NATION_JOIN_SQL),
    (jobs.customers_in_nation_sql, jobs.CUSTOMERS_IN_NATION_SQL),
    (jobs.genre_rating_summary, jobs.GENRE_RATING_SUMMARY_SQL),
    (jobs.rating_distribution, jobs.RATING_DISTRIBUTION_SQL),
    (jobs.user_activity_profile, jobs.USER_ACTIVITY_PROFILE_SQL),
    (jobs.similar_movies, jobs.SIMILAR_MOVIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, compare_with_sql, job, sql):
    for folder in (sf001, odd):
        compare_with_sql(job(spark, folder), folder, sql, f"{job.__name__} on {folder}")


def test_genre_is_a_substring_match(spark):
    movies = spark.createDataFrame(
        [(1, "a", "Musical|Drama"), (2, "b", "Music"), (3, "c", None), (4, "d", "Docudrama")],
        "movie_id long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 1), (2, 1, 3.0, 2), (2, 2, None, None), (None, 4, 1.0, 3), (5, 99, 1.0, 1)],
        "user_id long, movie_id long, rating double, rated_at long",
    )
    music = catalog.most_rated_in_genre(movies, ratings, "Music").collect()
    assert [(r.rank, r.movie_id, r.n_ratings) for r in music] == [(1, 1, 2), (2, 2, 1)]
    # Case-sensitive: "Drama" is found in "Musical|Drama" but not in "Docudrama".
    drama = catalog.most_rated_in_genre(movies, ratings, "Drama").collect()
    assert [r.movie_id for r in drama] == [1]
    assert [r.movie_id for r in catalog.most_rated_in_genre(movies, ratings, "drama").collect()] == [4]
    assert catalog.most_rated_in_genre(movies, ratings, "music").count() == 0


def test_genre_join_equals_plain_substring_test(spark, sf0001):
    movies, genres = jobs.read_table(spark, sf0001, "movies"), jobs.read_table(spark, sf0001, "genre_list")
    got = {(r["movie_id"], r["genre"]) for r in catalog.genre_matches(movies, genres).collect()}
    names = [g["genre"] for g in genres.collect()]
    assert got == {(m["movie_id"], g) for m in movies.collect() for g in names if m["genres"] is not None and g in m["genres"]}


def test_user_history_plans_partial_group_limit(spark, sf001):
    df = jobs.user_history(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = jobs.most_rated_in_genre(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(genres,Music)" in plan
    assert "TakeOrderedAndProject" in plan or "Limit" in plan
    assert df.where(F.col("rank") == 1).count() == 1


def test_user_activity_profile_odd_rows(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 5), (1, 10, 2.0, 3), (1, 11, None, 9), (None, 10, 1.0, 1), (2, None, 3.0, None)],
        "user_id long, movie_id long, rating double, rated_at long",
    )
    got = {r.user_id: r for r in catalog.user_activity_profile(ratings).collect()}
    assert sorted(got) == [1, 2]
    one = got[1]
    assert (one.n_ratings, one.n_movies, one.first_rated_at, one.last_rated_at, one.mean_rating) == (3, 2, 3, 9, 3.0)
    two = got[2]
    assert (two.n_ratings, two.n_movies, two.first_rated_at, two.last_rated_at, two.mean_rating) == (1, 0, None, None, 3.0)


def test_empty_and_short_genres_match_once(spark):
    movies = spark.createDataFrame([(1, ""), (2, "Drama|War"), (3, None), (4, "Wa")], "movie_id long, genres string")
    genres = spark.createDataFrame([("",), ("War",), ("a",), ("Drama|",)], "genre string")
    got = sorted((r["movie_id"], r["genre"]) for r in catalog.genre_matches(movies, genres).collect())
    assert got == [(1, ""), (2, ""), (2, "Drama|"), (2, "War"), (2, "a"), (4, ""), (4, "a")]


def test_shared_audiences_do_not_depend_on_blocks(spark, sf0001, compare_with_sql, monkeypatch):
    for name, size in (("BLOCK_MOVIES", 100), ("SLICE_ROWS", 1500)):
        monkeypatch.setattr(audience, name, size)
    compare_with_sql(jobs.similar_movies(spark, sf0001), sf0001, jobs.SIMILAR_MOVIES_SQL)


def test_rows_are_copied_for_users_with_long_lists_only(spark, monkeypatch):
    monkeypatch.setattr(audience, "BLOCK_MOVIES", 100)
    many = spark.range(6000).select((F.col("id") / 2).cast("long").alias("user_id"), F.col("id").alias("movie_id"))
    assert audience._tiles(many).count() == 6000
    keen = spark.range(250).select(F.lit(-1).cast("long").alias("user_id"), F.col("id").alias("movie_id"))
    assert audience._tiles(many.unionByName(keen)).count() == 6000 + 3 * 250


def test_raters_of_genres_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(catalog, "PAIRS_AT_ONCE", 1)
    movies = spark.createDataFrame([(1, "A|B|A"), (2, "B"), (3, None), (4, "C")], "movie_id long, genres string")
    rows = [(1, 1, 4.0), (1, 1, 2.0), (1, 2, 3.0), (2, 1, None), (None, 4, 1.0), (5, 3, 5.0), (5, 9, 5.0)]
    got = catalog.genre_rating_summary(movies, spark.createDataFrame(rows, "user_id long, movie_id long, rating double"))
    assert sorted(map(tuple, got.collect())) == [("A", 3, 2, 3.0), ("B", 4, 2, 3.0), ("C", 1, 0, 1.0)]
    # One part for each of the 7 rows and 8 more.
    assert re.search(r"hashpartitioning\(user_id#\w+, 15\)", got._jdf.queryExecution().executedPlan().toString())
