"""Collaborative filtering with MLlib's alternating least squares.

* Inputs are explicit ratings (user_id, movie_id, rating) with ids of any size.
  ALS itself takes 32-bit ids, so larger ones are replaced by consecutive codes
  for the fit; factors are kept under the ids of the ratings.
* Scoring joins pairs to the model's factor tables and takes the dot product
  in SQL, so any table of pairs can be scored (NULL ids and unknown ids just
  find no factors) without collecting anything.
* Top-n lists are computed block against block with one matrix product per
  block pair (as MLlib's ``recommendFor*`` does) but break score ties by the
  smaller id and collapse identical factor vectors first, so the result is
  exact. Each task keeps only the best of what it has scored (see ``top_n``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ordering import number_rows
from marquee.operators.passes import matrix


@dataclass
class FactorModel:
    """Factor vectors by user and movie id, each a table (id long, features array<float>)."""

    userFactors: DataFrame
    itemFactors: DataFrame
    rank: int


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with user, movie and rating present; ratings are not range-checked."""
    return ratings.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )


def _codes(ratings: DataFrame, column: str, code: str) -> DataFrame:
    """A 32-bit code for every distinct id; more ids than codes are an error."""
    ids = ratings.select(F.col(column).cast("long")).distinct()
    return number_rows(ids, [F.asc(column)], code).withColumn(code, F.col(code).cast("int"))


def fit_als(
    train: DataFrame,
    rank: int = 10,
    max_iter: int = 5,
    reg_param: float = 0.01,
    seed: int = 0,
    blocks: int | None = None,
) -> FactorModel:
    """Explicit-feedback ALS on the valid rows of ``train``, which is read several times and best stored."""
    als = ALS(
        userCol="_user",
        itemCol="_movie",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        implicitPrefs=False,
        nonnegative=False,
        # Each checkpoint also lets go of the files shuffled so far, which otherwise pile up until the fit ends.
        checkpointInterval=1,
    )
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    valid = valid_ratings(train)
    edges = valid.agg(*[of(column) for column in ("user_id", "movie_id") for of in (F.min, F.max)]).first()
    if all(edge is None or abs(edge) < 1 << 31 for edge in edges):
        fitted = als.fit(valid.select(
            F.col("user_id").cast("int").alias("_user"), F.col("movie_id").cast("int").alias("_movie"), F.col("rating").cast("double")))
        return FactorModel(*[f.select(F.col("id").cast("long"), "features") for f in (fitted.userFactors, fitted.itemFactors)], rank)
    users, movies = _codes(valid, "user_id", "_user"), _codes(valid, "movie_id", "_movie")
    coded = valid.join(users, "user_id").join(movies, "movie_id")
    fitted = als.fit(coded.select("_user", "_movie", F.col("rating").cast("double")))

    def by_id(factors: DataFrame, codes: DataFrame, column: str, code: str) -> DataFrame:
        named = factors.withColumnRenamed("id", code).join(codes, code)
        return named.select(F.col(column).alias("id"), "features")

    return FactorModel(
        by_id(fitted.userFactors, users, "user_id", "_user"),
        by_id(fitted.itemFactors, movies, "movie_id", "_movie"),
        rank,
    )


def predict(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Rows whose user and movie both have factors, plus ``prediction`` (double)."""
    return score_pairs(model, rows).where("known").drop("known")


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> Column:
    """Root-mean-square error aggregate; NULL over no rows."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def _dot(a: str, b: str) -> Column:
    products = F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``known`` and ``prediction`` (NULL when not known).

    Joins each pair to the user and item factor tables; ``known`` is true when
    both have factors.  Pairs with NULL ids are simply unknown.
    """
    users = model.userFactors.select(F.col("id").alias("_u"), F.col("features").alias("_uf"))
    items = model.itemFactors.select(F.col("id").alias("_i"), F.col("features").alias("_if"))
    joined = pairs.join(users, F.col("user_id") == F.col("_u"), "left").join(
        items, F.col("movie_id") == F.col("_i"), "left"
    )
    known = F.col("_uf").isNotNull() & F.col("_if").isNotNull()
    return joined.select(
        *pairs.columns,
        known.alias("known"),
        F.when(known, _dot("_uf", "_if")).alias("prediction"),
    )


# What one task ranks at most: keys, places in their lists, and vectors to choose from. Every group of keys is
# sent all vectors, so groups are as large as a task's memory allows (about 400 MB for lists of ten).
TASK_KEYS, TASK_PLACES, TASK_CLASSES = 524_288, 8_000_000, 4_000_000
# Keys and classes that are scored together, which bounds the size of a score matrix.
KEYS_AT_ONCE, CLASSES_AT_ONCE = 4096, 1024


class _Lists:
    """The best classes met so far for some keys, by (score desc, id), ``need`` of them for each."""

    def __init__(self, ids: np.ndarray, need: np.ndarray, vectors: np.ndarray):
        self.ids, self.need, self.vectors = ids, need, vectors
        self.length = np.linalg.norm(vectors, axis=1)
        # Score and id in the last place of each list, once it is full.
        self.least, self.last = np.full(len(ids), -np.inf), np.zeros(len(ids), dtype=np.int64)
        self.held = [np.zeros(0, dtype=kind) for kind in (np.int64, np.float64, np.int64, np.int64)]  # key, score, class, weight
        self.new: list[list[np.ndarray]] = []

    def offer(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        # No score exceeds the product of both lengths, so lists that are better already are left out.
        able = np.flatnonzero(~(self.length * longest * (1 + 1e-9) < self.least))
        if not len(able):
            return
        scores, least = self.vectors[able] @ vectors.T, self.least[able]
        most = int(self.need[able].max())
        if most < len(ids) and np.isinf(least).any():
            least = np.maximum(least, np.partition(scores, -most, axis=1)[:, -most])
        at, to = np.nonzero(scores >= least[:, None])
        key, score = able[at], scores[at, to]
        better = (score > self.least[key]) | (ids[to] < self.last[key])
        self.new.append([key[better], score[better], ids[to[better]], weights[to[better]]])
        if sum(len(n[0]) for n in self.new) > len(self.held[0]) // 2:
            self.merge()

    def merge(self) -> None:
        key, score, ids, weights = (np.concatenate(parts) for parts in zip(self.held, *self.new))
        order = np.lexsort((ids, -score, key))
        key = key[order]
        place = np.arange(len(key)) - np.searchsorted(key, key)
        kept = place < self.need[key]
        self.held, self.new = [key[kept], *[column[order[kept]] for column in (score, ids, weights)]], []
        full = kept & (place == self.need[key] - 1)
        self.least[key[full]], self.last[key[full]] = score[order[full]], ids[order[full]]

    def table(self) -> pa.RecordBatch:
        self.merge()
        key, score, ids, weights = self.held
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.ids[key], self.need[key], ids, score, weights)], ["_k", "_need", "_c", "_s", "_m"])


def _lists(ids: np.ndarray, need: np.ndarray, vectors: np.ndarray) -> list[_Lists]:
    """Keys with lists of similar length together, fewer of them where the lists are long."""
    order, made, at = np.argsort(need, kind="stable"), [], 0
    while at < len(order):
        few = order[at : at + KEYS_AT_ONCE]
        few = few[: max(1, int(np.count_nonzero(np.cumsum(need[few]) <= KEYS_AT_ONCE * CLASSES_AT_ONCE)))]
        made.append(_Lists(ids[few], need[few], vectors[few]))
        at += len(few)
    return made


def _best_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best classes for every key of a partition, which holds its keys first and then the classes."""
    keys, lists = [], None
    for batch in batches:
        is_key = batch["_is_key"].to_numpy(zero_copy_only=False)
        rows = [batch["id"].to_numpy(), batch["weight"].to_numpy(), matrix(batch["features"]).astype(np.float64)] if batch.num_rows else []
        if is_key.any():
            keys.append([column[is_key] for column in rows])
        if is_key.all():
            continue
        lists = _lists(*map(np.concatenate, zip(*keys))) if lists is None and keys else lists or []
        ids, weights, vectors = (column[~is_key] for column in rows)
        for start in range(0, len(ids), CLASSES_AT_ONCE):
            some = slice(start, start + CLASSES_AT_ONCE)
            longest = np.linalg.norm(vectors[some], axis=1).max()
            for few in lists:
                few.offer(ids[some], weights[some], vectors[some], longest)
    for few in lists or []:
        yield few.table()


def _dealing(n_keys: int, places: int, n_classes: int, at_once: int) -> tuple[int, int]:
    """Groups of keys and slices of classes; few keys still keep ``at_once`` tasks busy."""
    groups = max(-(-n_keys // TASK_KEYS), -(-places // TASK_PLACES), min(-(-n_keys // KEYS_AT_ONCE), at_once))
    return groups, max(-(-n_classes // TASK_CLASSES), min(-(-n_classes // (8 * CLASSES_AT_ONCE)), at_once // groups))


def top_n(
    model: FactorModel, n: int, side: str = "user", keys: DataFrame | None = None, exclude: DataFrame | None = None
) -> DataFrame:
    """Top n of the other side for every key of ``side`` ('user' or 'movie').

    Returns (key, rank, other, score): the n highest dot products, ties by the
    smaller other id, ranks 1..n.  ``keys`` (a frame with the key column)
    restricts the keys; keys without factors yield no rows.  ``exclude`` (a
    frame of user_id and movie_id) names pairs to leave out of the lists.

    Exact, and bounded per key even when many rows share one factor vector
    (rows with identical training data get identical factors):

    1. Identical vectors of the other side form one class, with its
       multiplicity and its smallest member ids.  A key needs n members, and
       one more for each of its excluded pairs.
    2. Every task holds some keys and is sent the classes, the longest vectors
       first. It keeps a list of the best classes for each key, as many as the
       key needs, so only these leave it. A key whose list can't be improved by
       vectors of the length reached is not scored any more.
    3. The kept classes of a key, merged over tasks, are cut where their
       multiplicities reach the need (ties with the last one stay) and expanded to their member ids; excluded pairs go and the n best
       (score, id) win.
    """
    key, other = ("user_id", "movie_id") if side == "user" else ("movie_id", "user_id")
    key_f, other_f = (model.userFactors, model.itemFactors) if side == "user" else (model.itemFactors, model.userFactors)
    key_f = key_f.select(F.col("id").alias("_k"), "features")
    if keys is not None:
        wanted = keys.select(F.col(key).cast("long").alias("_k")).where(F.col("_k").isNotNull()).distinct()
        key_f = key_f.join(wanted, "_k", "left_semi")
    key_f = key_f.withColumn("_need", F.lit(int(n)).cast("long"))
    if exclude is not None:
        exclude = exclude.select(F.col(key).alias("_k"), F.col(other).alias("_o")).distinct()
        left_out = exclude.groupBy("_k").agg(F.count(F.lit(1)).alias("_out"))
        key_f = key_f.join(left_out, "_k", "left").select(
            "_k", "features", (F.col("_need") + F.coalesce("_out", F.lit(0))).alias("_need"))
    other_f = other_f.select(F.col("id").alias("_o"), "features")
    classes = other_f.groupBy("features").agg(F.min("_o").alias("_c"), F.count(F.lit(1)).alias("_m"))

    n_keys, most, places = key_f.agg(F.count(F.lit(1)), F.max("_need"), F.sum("_need")).first()
    n_classes = classes.count()
    if n_keys == 0 or n_classes == 0:
        schema = f"{key} long, rank int, {other} long, score double"
        return key_f.sparkSession.createDataFrame([], schema)
    members = other_f.join(classes.select("features", "_c"), "features").select("_c", "_o")
    in_class = Window.partitionBy("_c").orderBy("_o")
    smallest = members.withColumn("_r", F.row_number().over(in_class)).where(F.col("_r") <= most)

    groups, slices = _dealing(n_keys, places, n_classes, key_f.sparkSession.sparkContext.defaultParallelism)

    def dealt(rows: DataFrame, id_col: str, weight: str, is_key: bool) -> DataFrame:
        own = F.pmod(F.xxhash64(id_col), F.lit(groups if is_key else slices)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), F.lit((slices if is_key else groups) - 1)))
        length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        placed = rows.select(F.lit(is_key).alias("_is_key"), length.alias("_length"), F.col(id_col).alias("id"),
                             F.col(weight).alias("weight"), "features", own.alias("_own"), copies.alias("_copy"))
        group, part = ("_own", "_copy") if is_key else ("_copy", "_own")
        return placed.withColumn("_task", F.col(group) * slices + F.col(part)).drop("_own", "_copy")

    met = dealt(key_f, "_k", "_need", True).unionByName(dealt(classes, "_c", "_m", False))
    met = met.repartitionById(groups * slices, F.col("_task")).sortWithinPartitions(F.desc("_is_key"), F.desc("_length"))
    cand = met.select("_is_key", "id", "weight", "features").mapInArrow(
        _best_classes, "_k long, _need long, _c long, _s double, _m long")

    by_score = Window.partitionBy("_k").orderBy(F.desc("_s"), F.asc("_c"))
    running = by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.withColumn("_before", F.sum("_m").over(running) - F.col("_m"))
    within = F.when(F.col("_before") < F.col("_need"), F.col("_s"))
    cut = cand.withColumn("_last", F.min(within).over(Window.partitionBy("_k")))
    chosen = cut.where(F.col("_s") >= F.col("_last")).select("_k", "_need", "_c", "_s")
    expanded = chosen.join(smallest, "_c").where(F.col("_r") <= F.col("_need"))
    if exclude is not None:
        expanded = expanded.join(exclude, ["_k", "_o"], "left_anti")
    ranked = expanded.withColumn(
        "rank", F.row_number().over(Window.partitionBy("_k").orderBy(F.desc("_s"), F.asc("_o")))
    ).where(F.col("rank") <= n)
    return ranked.select(
        F.col("_k").alias(key), F.col("rank").cast("int"), F.col("_o").alias(other), F.col("_s").alias("score")
    )


def save_model(model: FactorModel, path: str) -> str:
    """Write the factor tables below ``path``, replacing a model saved there before."""
    model.userFactors.write.mode("overwrite").parquet(f"{path}/userFactors")
    model.itemFactors.write.mode("overwrite").parquet(f"{path}/itemFactors")
    return path


def load_model(path: str) -> FactorModel:
    spark = SparkSession.active()
    users, movies = (spark.read.parquet(f"{path}/{name}") for name in ("userFactors", "itemFactors"))
    first = users.select(F.size("features")).first()
    return FactorModel(users, movies, first[0] if first else 0)
