"""Seeded samples of the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import sampling
from marquee.session import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def ratings_sample(spark: SparkSession, folder: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Each ratings row kept independently with probability ``fraction``."""
    ratings = read_table(spark, folder, "ratings").select(*RATING_COLUMNS)
    kept = sampling.bernoulli_sample(ratings, fraction, seed, salt="ratings-sample")
    return kept.select(*RATING_COLUMNS)


def serving_sample(spark: SparkSession, folder: str, size: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(size, rows) ratings rows drawn uniformly without replacement."""
    ratings = read_table(spark, folder, "ratings").select(*RATING_COLUMNS)
    picked = sampling.uniform_rows(ratings, size, seed, salt="serving-sample")
    return picked.select(*RATING_COLUMNS)
