"""Factor vectors for new users against fixed movie factors.

Alternating least squares fits a user by one small least-squares problem on the factors of the movies
they rated. Solving only that problem gives a new user the vector that the next half-step of a fit
would give them, so they can be served at once and the model stays as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.recommend import FactorModel, top_n, valid_ratings


def fold_in(item_factors: DataFrame, ratings: DataFrame, reg_param: float) -> DataFrame:
    """Vectors of the users of ``ratings`` (user_id, movie_id, rating): id, features and n_used.

    A vector x minimises the sum of (rating - x·m)² over the user's n_used ratings of movies with
    factors m, plus ``reg_param`` * n_used * |x|². Repeated ratings count as often as they occur; users
    with no usable rating are left out. Equal ratings are counted first, so what one task holds of a
    user is bounded by the number of movies, and users with equal ratings get equal vectors.
    """
    counted = valid_ratings(ratings).groupBy("user_id", "movie_id", F.col("rating").cast("double").alias("rating")).agg(
        F.count(F.lit(1)).alias("n"))
    items = item_factors.select(F.col("id").alias("movie_id"), "features")
    known = counted.join(items, "movie_id").groupBy("user_id").agg(
        F.sum("n").alias("n_used"), F.sort_array(F.collect_list(F.struct("movie_id", "rating", "n", "features"))).alias("rated"))

    @F.arrow_udf("array<double>")
    def solve(ratings: pa.Array, counts: pa.Array, factors: pa.Array) -> pa.Array:
        made = []
        for rating, count, flat in zip(ratings, counts, factors):
            m = flat.values.to_numpy().astype(np.float64).reshape(len(rating), -1)
            n = count.values.to_numpy()
            weighted = m.T * n
            penalty = reg_param * n.sum() * np.eye(m.shape[1])
            # The pseudo-inverse also covers a penalty of 0 with few ratings.
            made.append(np.linalg.pinv(weighted @ m + penalty, hermitian=True) @ (weighted @ rating.values.to_numpy()))
        return pa.array(made, pa.list_(pa.float64()))

    return known.select(F.col("user_id").alias("id"), solve("rated.rating", "rated.n", F.flatten("rated.features")).alias("features"), "n_used")


def with_users(model: FactorModel, vectors: DataFrame) -> FactorModel:
    """``model`` with the users of ``vectors`` added; users it knows keep their own factors."""
    new = vectors.select("id", F.col("features").cast("array<float>")).join(model.userFactors.select("id"), "id", "left_anti")
    return FactorModel(model.userFactors.unionByName(new), model.itemFactors, model.rank)


def recommend_folded(model: FactorModel, vectors: DataFrame, n: int) -> DataFrame:
    """Top n movies of the users of ``vectors``: user_id, rank, movie_id and score.

    Each distinct vector is ranked once, so equal vectors give equal lists.
    """
    groups = vectors.groupBy("features").agg(F.min("id").alias("_first"))
    top = top_n(FactorModel(groups.select(F.col("_first").alias("id"), "features"), model.itemFactors, model.rank), n)
    members = vectors.join(groups, "features").select(F.col("id").alias("_user"), F.col("_first").alias("user_id"))
    return members.join(top, "user_id").select(F.col("_user").alias("user_id"), "rank", "movie_id", "score")
