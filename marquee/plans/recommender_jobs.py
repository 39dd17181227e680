"""Recommender jobs: split, train, evaluate, score and recommend.

Two model settings are used: the evaluation model (rank 10, 5 iterations,
regularisation 0.01) and the service model (rank 10, 9 iterations,
regularisation 0.05).  Both train on the 80% side of the same seeded split of
the valid ratings.

A fitted model is kept for the session and saved below the shared folder, so
the queries that use one model fit it once.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import rating_store, recommend, sampling
from marquee.operators.ordering import number_rows
from marquee.session import folder_tag, let_go, path_exists, read_table, stable_dir, table_stamp

log = logging.getLogger(__name__)

SPLIT_SEED = 12345
SPLIT_WEIGHTS = {"train": 0.8, "test": 0.2}
ALS_SEED = 0
EVALUATION = {"rank": 10, "max_iter": 5, "reg_param": 0.01}
SERVICE = {"rank": 10, "max_iter": 9, "reg_param": 0.05}
# Optional session setting: ALS user and item block count (default: MLlib's 10).
BLOCKS_SETTING = "marquee.als.blocks"


def split_ratings(ratings: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Valid ratings labelled 'train' or 'test' (80/20), repeatably.

    A row's side depends on its values, and among equal rows on the copy number, so
    rows keep their side when the table is rewritten or grows.
    """
    valid = recommend.valid_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at")
    return sampling.weighted_split(valid, SPLIT_WEIGHTS, seed, salt="ratings-split")


def stored_split(ratings: DataFrame, path: str) -> DataFrame:
    """``split_ratings``, written once (below ``path``, unless it is there already) and read from there."""
    spark = ratings.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        split_ratings(ratings).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass
class Trained:
    model: recommend.FactorModel
    split: DataFrame
    model_path: str


_TRAINED: dict[tuple, Trained] = {}


def _blocks(spark: SparkSession) -> int | None:
    value = spark.conf.get(BLOCKS_SETTING, None)
    return int(value) if value else None


def fit_saved(split: DataFrame, path: str, **params) -> recommend.FactorModel:
    """The model of the split's train rows, saved below ``path`` and read from there.

    A fitted model holds on to all files that its fit has shuffled; the saved one doesn't.
    """
    spark = split.sparkSession
    train = split.where(F.col("split") == "train")
    recommend.save_model(recommend.fit_als(train, seed=ALS_SEED, blocks=_blocks(spark), **params), path)
    let_go(spark)
    return recommend.load_model(path)


def _fingerprint(spark: SparkSession, folder: str, params: dict) -> str:
    stamp = table_stamp(spark, folder, "ratings")
    text = f"{folder_tag(spark, folder)}|{stamp}|{sorted(params.items())}|{ALS_SEED}|{SPLIT_SEED}|by value and id"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def trained(spark: SparkSession, folder: str, params: dict) -> Trained:
    """The model for ``params`` on the folder's ratings: cached, else loaded, else fitted."""
    tag = _fingerprint(spark, folder, params)
    key = (spark.sparkContext.applicationId, tag)
    if key in _TRAINED:
        return _TRAINED[key]
    stored = stable_dir(spark, f"recommender/split-{_fingerprint(spark, folder, {})}")
    split = stored_split(read_table(spark, folder, "ratings"), stored)
    path = stable_dir(spark, f"recommender/{tag}")
    if not path_exists(spark, f"{path}/itemFactors/_SUCCESS"):  # the part of a model that is written last
        fit_saved(split, path, **params)
    _TRAINED[key] = Trained(recommend.load_model(path), split, path)
    return _TRAINED[key]


def ratings_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with its side of the 80/20 split."""
    split = split_ratings(read_table(spark, folder, "ratings"))
    return split.select("user_id", "movie_id", "rating", "rated_at", "split")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side of the 80/20 split."""
    return ratings_train_test_split(spark, folder).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def _evaluation(split: DataFrame, model: recommend.FactorModel) -> DataFrame:
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    preds = recommend.predict(model, test)
    sizes = split.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("n_test"),
    )
    mean = train.agg(F.avg("rating").alias("_mean"))
    scored = preds.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("n_scored"),
        recommend.rmse(preds).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_mean"), 2))).alias("baseline_rmse"),
    )
    return sizes.crossJoin(scored)


def als_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the evaluation model on 80% of the valid ratings; report holdout error."""
    t = trained(spark, folder, EVALUATION)
    out = _evaluation(t.split, t.model)
    return out.select("n_valid", "n_train", "n_test", "n_scored", "rmse", "baseline_rmse")


def als_predict_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for every held-out rating the evaluation model can score."""
    t = trained(spark, folder, EVALUATION)
    test = t.split.where(F.col("split") == "test")
    preds = recommend.predict(t.model, test)
    return preds.select("user_id", "movie_id", "rating", "prediction")


def recommend_all_users(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n best movies for every user with factors."""
    t = trained(spark, folder, EVALUATION)
    return recommend.top_n(t.model, n, "user").select("user_id", "rank", "movie_id", "score")


def recommend_all_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n best users for every movie with factors."""
    t = trained(spark, folder, EVALUATION)
    return recommend.top_n(t.model, n, "movie").select("movie_id", "rank", "user_id", "score")


def recommend_user_subset(spark: SparkSession, folder: str, n: int = 10, how_many: int = 3) -> DataFrame:
    """Top n for the smallest few user ids and the smallest few movie ids."""
    t = trained(spark, folder, EVALUATION)
    ratings = read_table(spark, folder, "ratings")

    def smallest(col: str) -> DataFrame:
        return ratings.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).limit(how_many)

    users = recommend.top_n(t.model, n, "user", smallest("user_id")).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), "rank", F.col("movie_id").alias("other_id"), "score"
    )
    movies = recommend.top_n(t.model, n, "movie", smallest("movie_id")).select(
        F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "rank", F.col("user_id").alias("other_id"), "score"
    )
    return users.unionByName(movies)


def recommendation_list_eval(spark: SparkSession, folder: str, n: int = 10, liked_from: float = 4.0) -> DataFrame:
    """Do top-n lists hold movies that users went on to like, against lists of the most-rated movies?

    A user's liked movies are those of their test rows rated ``liked_from`` or more and not in their
    train rows. Both lists leave out the movies of the user's train rows. Per user the shorter way to
    the n most-rated unseen movies is taken: they stand among the first n + (movies seen) of all.
    """
    t = trained(spark, folder, SERVICE)
    train = t.split.where(F.col("split") == "train")
    seen = train.select("user_id", "movie_id").distinct()
    liked = t.split.where((F.col("split") == "test") & (F.col("rating") >= liked_from))
    liked = liked.select("user_id", "movie_id").distinct().join(seen, ["user_id", "movie_id"], "left_anti")
    liked = liked.join(t.model.userFactors.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    people = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_liked"))

    by_model = recommend.top_n(t.model, n, "user", people, exclude=seen)
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    order = number_rows(counts, [F.desc("_n"), F.asc("movie_id")], "_at").select("_at", "movie_id")
    spans = seen.join(people, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    first = spans.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_seen") + n)).alias("_at"))
    unseen = first.join(order, "_at").join(seen, ["user_id", "movie_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("_at"))
    by_count = unseen.withColumn("rank", place).where(F.col("rank") <= n)

    listed = by_model.select("user_id", "movie_id", F.lit("model").alias("method")).unionByName(
        by_count.select("user_id", "movie_id", F.lit("popular").alias("method")))
    methods = ("model", "popular")
    found = listed.join(liked, ["user_id", "movie_id"]).groupBy("user_id").agg(
        *[F.count_if(F.col("method") == m).alias(m) for m in methods])
    judged = people.join(found, "user_id", "left").na.fill(0, list(methods))
    shares = judged.agg(F.count(F.lit(1)).alias("n_users"), *[
        F.struct(
            F.avg((F.col(m) > 0).cast("double")).alias("hit_rate"),
            F.avg(F.col(m) / n).alias("precision"),
            F.avg(F.col(m) / F.col("n_liked")).alias("recall"),
        ).alias(m) for m in methods])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("of")) for m in methods]))
    return shares.select("n_users", each.alias("row")).select("row.method", "n_users", "row.of.*")


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One rating per user and movie, stored as a table to train from; rows that don't count are set aside."""
    tag = _fingerprint(spark, folder, {})
    current, rejected = rating_store.current_ratings(read_table(spark, folder, "ratings"))
    rejected.write.mode("overwrite").parquet(stable_dir(spark, f"recommender/uncounted-{tag}"))
    path = stable_dir(spark, f"recommender/current-{tag}")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CURRENT_RATINGS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS k
           FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating <> 0 AND NOT isnan(rating))
SELECT user_id, movie_id, max(rating) FILTER (k = 1) AS rating, max(rated_at) FILTER (k = 1) AS rated_at,
       count(*) AS n_rows, count(DISTINCT rating) AS n_values
FROM r GROUP BY user_id, movie_id
"""
