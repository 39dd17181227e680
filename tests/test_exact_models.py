"""Models fitted by passes over the table, against plain NumPy versions on small inputs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from marquee.operators import boosting, full_tree, network
from marquee.plans import classifier_jobs as cj
from marquee.session import read_table


def plain_boosting(x, y, rounds, depth, rate):
    """Scores and losses of softmax boosting with every value as a candidate threshold."""
    classes = np.unique(y)
    scores = np.tile(np.log([np.mean(y == c) for c in classes]), (len(y), 1))
    losses = []

    def leaf_values(rows, g, h, level):
        if level == depth:
            return {tuple(rows): (len(classes) - 1) / len(classes) * g[rows].sum() / h[rows].sum()}
        best = (-np.inf, None)
        for k in range(x.shape[1]):
            for v in np.unique(x[rows, k])[:-1]:
                left, right = rows[x[rows, k] <= v], rows[x[rows, k] > v]
                gain = g[left].sum() ** 2 / len(left) + g[right].sum() ** 2 / len(right)
                if gain > best[0] + 1e-12:
                    best = (gain, (left, right))
        if best[1] is None:
            return leaf_values(rows, g, h, depth)
        return leaf_values(best[1][0], g, h, level + 1) | leaf_values(best[1][1], g, h, level + 1)

    for _ in range(rounds + 1):
        p = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        losses.append(-np.log(p[np.arange(len(y)), np.searchsorted(classes, y)]).mean())
        scores = scores.copy()
        for c in range(len(classes)):
            for rows, value in leaf_values(np.arange(len(y)), (y == classes[c]) - p[:, c], p[:, c] * (1 - p[:, c]), 0).items():
                scores[list(rows), c] += rate * value
    return losses


def test_boosting_equals_a_plain_version(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 3)).round(2)
    y = (x[:, 0] + 0.5 * rng.normal(size=60) > 0).astype(int) + (x[:, 1] > 0.3)
    rows = [(a.tolist(), int(b), "train") for a, b in zip(x, y)]
    split = spark.createDataFrame(rows + [([0.0, 0.0, 0.0], 7, "test")], "features array<double>, species int, split string")
    model, followed = boosting.fit_boosting(split, "species", rounds=12, depth=2, rate=0.3)
    assert np.allclose([r[1] for r in followed], plain_boosting(x, y, 12, 2, 0.3), atol=1e-9)
    assert followed[-1][2] == np.inf and followed[-1][4] == 0  # a class that was never trained
    p = np.array([r["probabilities"] for r in model.transform(split.where("split = 'train'")).collect()])
    assert np.isclose(-np.log(p[np.arange(60), y]).mean(), followed[-1][1])


def test_boosting_losses_fall(spark, sf001):
    rows = cj.boosting_round_losses(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(101))
    assert all(b["train_loss"] < a["train_loss"] for a, b in zip(rows, rows[1:]))
    assert rows[-1]["train_accuracy"] > 0.8 and rows[-1]["test_accuracy"] > 0.8


def test_gradient_of_the_network():
    rng = np.random.default_rng(1)
    net = network.Network.start(5, 7, 3, seed=2)
    x, y = rng.normal(size=(20, 5)), rng.integers(0, 3, 20)
    flat = net.flat()
    _, gradient, _ = net.loss(x, y)
    for k in rng.choice(len(flat), 25, replace=False):
        moved = np.eye(1, len(flat), k)[0] * 1e-6
        change = net.shaped(flat + moved).loss(x, y)[0] - net.shaped(flat - moved).loss(x, y)[0]
        assert change / 2e-6 == pytest.approx(gradient[k], abs=1e-5)


def test_penalty_shrinks_the_weights(spark, sf001):
    weak, strong = cj.mlp_weight_penalty(spark, sf001).orderBy("alpha").collect()
    assert strong["squared_weights"] < weak["squared_weights"] and weak["log_loss"] < strong["log_loss"]
    assert min(weak["test_accuracy"], strong["test_accuracy"]) > 0.7


def plain_tree(rows, path=""):
    """(path, n_0, n_1, feature, threshold) of all nodes; ``rows`` are (features, label)."""
    n_1 = sum(label for _, label in rows)
    counts, best = (len(rows) - n_1, n_1), None
    if all(counts):
        for k in range(len(rows[0][0])):
            ordered = sorted(rows, key=lambda r: r[0][k])
            ones = 0
            for i, (one, other) in enumerate(zip(ordered, ordered[1:]), 1):
                ones += one[1]
                if one[0][k] < other[0][k]:
                    sides = (i - ones, ones), (counts[0] - i + ones, counts[1] - ones)
                    gain = sum(Fraction(a * a + b * b, a + b) for a, b in sides)
                    if best is None or gain > best[0]:
                        best = gain, k, one[0][k], (one[0][k] + other[0][k]) / 2
    if best is None:
        return [(path, *counts, None, None)]
    _, k, value, threshold = best
    left, right = [r for r in rows if r[0][k] <= value], [r for r in rows if r[0][k] > value]
    return [(path, *counts, k, threshold), *plain_tree(left, path + "L"), *plain_tree(right, path + "R")]


@pytest.mark.parametrize("slot_rows", [50_000, 60])
def test_full_tree_equals_a_plain_search(spark, monkeypatch, slot_rows):
    monkeypatch.setattr(full_tree, "SLOT_ROWS", slot_rows)
    rng = np.random.default_rng(9)
    x = np.column_stack((rng.permutation(1000) / 7, rng.integers(0, 4, 1000), rng.normal(size=1000).round(1)))
    y = ((x[:, 0] > 70) ^ (rng.random(1000) < 0.02)).astype(int)
    rows = [(a.tolist(), int(b)) for a, b in zip(x, y)] + [([1.0, 1.0, 1.0], 0), ([1.0, 1.0, 1.0], 1)]
    got = full_tree.full_tree(spark.createDataFrame(rows, "features array<double>, label int")).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_tree(rows))


@pytest.mark.parametrize("small", [0, 40, 300])
def test_large_and_small_nodes_divide_alike(spark, monkeypatch, small):
    monkeypatch.setattr(full_tree, "SMALL_NODE", small)
    monkeypatch.setattr(full_tree, "LARGEST_SMALL", small)
    monkeypatch.setattr(full_tree, "SLOT_ROWS", 60)
    rng = np.random.default_rng(3)
    x = np.column_stack((rng.normal(size=400), rng.integers(0, 3, 400), rng.normal(size=400).round(1)))
    y = ((x[:, 0] > 0.4) ^ (rng.random(400) < 0.03)).astype(int)
    rows = [(a.tolist(), int(b)) for a, b in zip(x, y)] * 2 + [([1.0, 1.0, 1.0], 0), ([1.0, 1.0, 1.0], 1)]
    got = full_tree.full_tree(spark.createDataFrame(rows, "features array<double>, label int")).collect()
    assert sorted(tuple(r) for r in got) == sorted(plain_tree(rows))


def test_small_nodes_need_no_pass_of_their_own(spark, monkeypatch):
    passes, divisions = [], full_tree._divisions
    monkeypatch.setattr(full_tree, "_divisions", lambda rows: passes.append(1) or divisions(rows))
    rows = [([float(k)], k % 2) for k in range(64)]  # every division takes off a single row or so
    got = full_tree.full_tree(spark.createDataFrame(rows, "features array<double>, label int"))
    assert got.count() == 127 and len(passes) == 1


def test_small_trees(spark):
    one = spark.createDataFrame([([1.0], 1), ([2.0], 1)], "features array<double>, label int")
    assert [tuple(r) for r in full_tree.full_tree(one).collect()] == [("", 0, 2, None, None)]
    assert full_tree.full_tree(one.limit(0)).count() == 0


def test_full_tree_of_the_measurements(spark, sf001):
    rows = [(r["features"], r["label"]) for r in read_table(spark, sf001, "measurements").collect()]
    assert sorted(tuple(r) for r in cj.full_tree_nodes(spark, sf001).collect()) == sorted(plain_tree(rows))
