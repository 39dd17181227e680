"""Gradient-boosted trees for several classes at once.

One model serves all classes: a row has a score per class, and its probabilities are the
exponentials of its scores divided by their sum. Each round adds one regression tree per class,
fitted to membership minus probability. All classes' trees of a round grow together, level by level;
a level takes one pass that sums gradients per node, feature and bin.

Scores are kept with the rows and written anew every few rounds, so a pass only evaluates the trees
added since, and lost executors cost a few rounds at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.passes import matrix, summed
from marquee.session import shared_dir

BINS = 256
ROUNDS_KEPT = 10
LOSSES = ["round", "train_loss", "test_loss", "train_accuracy", "test_accuracy"]


@dataclass
class Round:
    """A complete tree per class: ``x[feature] > threshold`` goes right, the last level leads to ``value``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def leaves(self, x: np.ndarray, level: int) -> np.ndarray:
        """For each class and row, the node of ``level`` that the row is in, from 0."""
        at = np.zeros((len(self.feature), len(x)), np.int64)
        rows, own = np.arange(len(x)), np.arange(len(self.feature))[:, None]
        for _ in range(level):
            at = 2 * at + 1 + (x[rows, self.feature[own, at]] > self.threshold[own, at])
        return at - (2**level - 1)

    def scores(self, x: np.ndarray, depth: int) -> np.ndarray:
        return np.take_along_axis(self.value, self.leaves(x, depth), 1).T


@dataclass
class Booster:
    """Scores of a row: the logarithms of the classes' shares, plus ``rate`` times its leaf values."""

    classes: list[int]
    start: np.ndarray
    depth: int
    rate: float
    rounds: list[Round] = field(default_factory=list)

    def add_scores(self, x: np.ndarray, scores: np.ndarray, rounds: list[Round]) -> np.ndarray:
        for trees in rounds:
            scores = scores + self.rate * trees.scores(x, self.depth)
        return scores

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        """``df`` plus ``scores`` and ``probabilities``, arrays in the order of ``classes``."""

        @F.arrow_udf("array<double>")
        def score(rows: pa.Array) -> pa.Array:
            x = matrix(rows) if len(rows) else np.zeros((0, 1))
            return pa.array(list(self.add_scores(x, np.tile(self.start, (len(x), 1)), self.rounds)), pa.list_(pa.float64()))

        scored = df.withColumn("scores", score(F.col(features).cast("array<double>")))
        powers = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
        total = F.aggregate("_powers", F.lit(0.0), lambda a, b: a + b)
        return scored.withColumn("_powers", powers).withColumn("_total", total).withColumn(
            "probabilities", F.transform("_powers", lambda p: p / F.col("_total"))).drop("_powers", "_total")


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _edges(train: DataFrame, width: int) -> np.ndarray:
    """Up to ``BINS`` - 1 candidate thresholds per feature (quantiles of the rows), padded by infinity."""
    columns = [F.col("features")[k].alias(f"f{k}") for k in range(width)]
    shares = np.linspace(0, 1, BINS + 1)[1:-1].tolist()
    found = [np.unique(q) for q in train.select(*columns).approxQuantile([f"f{k}" for k in range(width)], shares, 0.001)]
    most = max(map(len, found))
    return np.array([np.append(q, np.full(most - len(q), np.inf)) for q in found])


def _best_splits(sums: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per class and node the best feature and threshold, and the sums on both sides.

    ``sums`` has axes class, node, feature, bin and (gradient, curvature, rows). Without a division that
    lowers the squared error, all rows go left.
    """
    left = np.cumsum(sums, axis=3)[:, :, :, :-1]
    whole = sums.sum(axis=3)[:, :, :, None]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[..., 0] ** 2 / left[..., 2] + right[..., 0] ** 2 / right[..., 2]
    gain = np.where((left[..., 2] > 0) & (right[..., 2] > 0), gain, -np.inf).reshape(*sums.shape[:2], -1)
    best = gain.argmax(axis=2)
    feature, edge = np.divmod(best, left.shape[3])
    none = np.isneginf(gain.max(axis=2))
    own, node = np.ogrid[: sums.shape[0], : sums.shape[1]]
    sides = np.stack((left[own, node, feature, edge], right[own, node, feature, edge]), 2)
    sides[none] = np.stack((whole[..., 0, 0, :], 0 * whole[..., 0, 0, :]), 2)[none]
    return feature, np.where(none, np.inf, edges[feature, edge]), sides


def fit_boosting(
    split: DataFrame, label: str, rounds: int = 100, depth: int = 3, rate: float = 0.01
) -> tuple[Booster, list[tuple]]:
    """Fit on the 'train' rows of ``split`` (features, ``label``, split) and follow the loss on both sides.

    Returns the model and, per round from 0, the values named in ``LOSSES``: mean negative logarithm of the
    true class's probability, and the share of rows whose likeliest class is the true one (ties: the smaller).
    Classes are those of the train rows; another one has probability 0. Without test rows their values are None.
    """
    shared_dir(split.sparkSession)  # makes sure a checkpoint folder is set
    train = F.col("split") == "train"
    shares = split.where(train).groupBy(label).count().orderBy(label).collect()
    if not shares:
        raise ValueError("no rows to train on")
    classes = [r[label] for r in shares]
    counts = np.array([r["count"] for r in shares], float)
    model = Booster(classes, np.log(counts / counts.sum()), depth, rate)
    width = split.select(F.size("features")).first()[0]
    edges = _edges(split.where(train), width)
    n_bins, size = edges.shape[1] + 1, len(classes)

    # Equal rows have equal scores throughout, so they are kept once with their number.
    place = F.array_position(F.lit(classes), F.col(label)).cast("int") - 1
    rows = split.groupBy(F.col("features").cast("array<double>").alias("x"), place.alias("y"), train.alias("train")).agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    rows = rows.withColumn("scores", F.lit(model.start.tolist())).checkpoint().persist()
    recent: list[Round] = []

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        x, y, own, n, scores = (batch.column(c) for c in ("x", "y", "train", "n", "scores"))
        x = matrix(x)
        return x, y.to_numpy(), own.to_numpy(zero_copy_only=False), n.to_numpy(), model.add_scores(x, matrix(scores), recent)

    def losses(batch: pa.RecordBatch) -> np.ndarray:
        _, y, own, n, scores = read(batch)
        p = softmax(scores)
        with np.errstate(divide="ignore"):
            lost = -np.log(np.where(y >= 0, p[np.arange(len(y)), y], 0.0))
        right = p.argmax(axis=1) == y
        return np.array([(n[side] * of[side]).sum() for side in (own, ~own) for of in (np.ones(len(y)), lost, right)])

    def gradients(batch: pa.RecordBatch, trees: Round, level: int) -> np.ndarray:
        x, y, own, n, scores = (part[batch.column("train").to_numpy(zero_copy_only=False)] for part in read(batch))
        p = softmax(scores)
        node = trees.leaves(x, level)
        bins = [np.searchsorted(edges[k], x[:, k]) for k in range(width)]
        made = np.zeros((size, 2**level, width, n_bins, 3))
        for c in range(size):
            values = (n * ((y == c) - p[:, c]), n * p[:, c] * (1 - p[:, c]), n)
            for k in range(width):
                at = node[c] * n_bins + bins[k]
                for v, value in enumerate(values):
                    made[c, :, k, :, v] = np.bincount(at, value, 2**level * n_bins).reshape(-1, n_bins)
        return made.ravel()

    followed = []
    for number in range(rounds + 1):
        trees = Round(np.zeros((size, 2**depth - 1), int), np.full((size, 2**depth - 1), np.inf), np.zeros((size, 2**depth)))
        for level in range(depth if number < rounds else 1):
            n_sums = size * 2**level * width * n_bins * 3
            found = summed(rows, lambda batch: np.concatenate(
                (gradients(batch, trees, level), losses(batch) if level == 0 else [])), n_sums + 6 * (level == 0))
            if level == 0:
                n, lost, right, n_test, lost_test, right_test = found[n_sums:].tolist()
                followed.append((number, lost / n, lost_test / n_test if n_test else None, right / n, right_test / n_test if n_test else None))
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            trees.feature[:, nodes], trees.threshold[:, nodes], sides = _best_splits(
                found[:n_sums].reshape(size, 2**level, width, n_bins, 3), edges)
        if number == rounds:
            break
        sides = sides.reshape(size, 2**depth, 3)
        trees.value[:] = (size - 1) / size * sides[..., 0] / np.maximum(sides[..., 1], 1e-12)
        model.rounds.append(trees)
        recent.append(trees)
        if len(recent) == ROUNDS_KEPT and number + 1 < rounds:
            rows, before = _rescored(rows, model, list(recent)), rows
            before.unpersist()
            recent.clear()
    rows.unpersist()
    return model, followed


def _rescored(rows: DataFrame, model: Booster, recent: list[Round]) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.add_scores(matrix(batch.column("x")), matrix(batch.column("scores")), recent)
                yield batch.set_column(4, "scores", pa.array(list(scores), pa.list_(pa.float64())))

    return rows.mapInArrow(score, rows.schema).checkpoint().persist()
