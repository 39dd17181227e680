"""Sampling, user ids, parsing and service jobs: invariants and SQL statements."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.operators import sampling, users
from marquee.plans import recommender_jobs as rj
from marquee.plans import sampling_jobs
from marquee.session import read_table


def _within(count: int, n: int, share: float) -> bool:
    return abs(count - n * share) <= 4 * math.sqrt(n * share * (1 - share)) + 5


def test_ratings_sample_is_repeatable_sub_multiset(spark, sf001):
    a = sampling_jobs.ratings_sample(spark, sf001, 0.05, seed=1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = sampling_jobs.ratings_sample(spark, sf001, 0.05, seed=1)
        rows_b = sorted(map(tuple, b.collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == rows_b
    n = read_table(spark, sf001, "ratings").count()
    assert _within(len(rows_a), n, 0.05)
    c = sampling_jobs.ratings_sample(spark, sf001, 0.05, seed=2).collect()
    assert sorted(map(tuple, c), key=str) != rows_a


def test_copy_numbers_give_copies_independent_draws(spark):
    # Made-up rows: one row repeated 1000 times, one NULL-bearing row repeated twice.
    rows = [(1, 2, 3.0, 4)] * 1000 + [(None, 2, None, 5)] * 2
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long")
    kept = sampling.bernoulli_sample(df, 0.5, seed=3).count()
    assert 400 < kept < 600


def test_split_is_complete_and_within_bounds(spark, sf001):
    split = rj.ratings_train_test_split(spark, sf001)
    sizes = {r["split"]: r["n_rows"] for r in rj.split_sizes(spark, sf001).collect()}
    n = read_table(spark, sf001, "ratings").where("user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL").count()
    assert sizes["train"] + sizes["test"] == n == split.count()
    assert _within(sizes["test"], n, 0.2)


def test_exact_share_split_counts(spark):
    df = spark.range(0, 1003).withColumn("label", (F.col("id") % 3).cast("int"))
    out = sampling.exact_share_split(df, ["id"], 0.25, 42, strata=["label"])
    got = {r["label"]: r["n"] for r in out.where("split = 'test'").groupBy("label").agg(F.count("*").alias("n")).collect()}
    for label, n_c in ((0, 335), (1, 334), (2, 334)):
        assert abs(got[label] - 0.25 * n_c) <= 1
    assert out.count() == 1003
    ceil = sampling.exact_share_split(df, ["id"], 0.25, 0, rounding="ceil")
    assert ceil.where("split = 'test'").count() == math.ceil(0.25 * 1003)


def test_serving_sample_exact_size(spark, sf001):
    rows = sampling_jobs.serving_sample(spark, sf001, 100, seed=5).collect()
    assert len(rows) == 100
    again = sampling_jobs.serving_sample(spark, sf001, 100, seed=5).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)


def test_known_users_and_ids(spark):
    ratings = spark.createDataFrame([(1, 1), (5, 1), (None, 2)], "user_id long, movie_id long")
    forms = spark.createDataFrame(
        [(10, 3, 1), (11, None, 2), (12, 9, 3), (13, None, 1), (14, 5, 9)],
        "form_id long, user_id long, submitted_at long",
    )
    flags = {r["form_id"]: (r["known"], r["has_ratings"]) for r in users.known_users(forms, ratings).collect()}
    assert flags == {10: (True, False), 11: (False, False), 12: (False, False), 13: (False, False), 14: (True, True)}
    ids = {r["form_id"]: (r["user_id"], r["new_user"]) for r in users.assign_user_ids(forms, ratings, "form_id", ["submitted_at", "form_id"]).collect()}
    assert ids == {10: (3, False), 11: (11, True), 12: (9, True), 13: (10, True), 14: (5, False)}


def catalog_popular(spark, folder):
    from marquee.plans import catalog_jobs

    return catalog_jobs.popular_movies(spark, folder).collect()
