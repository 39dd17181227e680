"""A neural network with one hidden layer of rectified linear units and a penalty on its weights.

Each evaluation is one pass: back-propagation runs on batches of rows inside the tasks and its
gradients are summed over the table. The weights are found by limited-memory BFGS steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.passes import matrix, summed


@dataclass
class Network:
    """Weights and biases of both layers; class scores are the outputs of the second."""

    layers: list[np.ndarray]

    @classmethod
    def start(cls, n_features: int, hidden: int, n_classes: int, seed: int) -> Network:
        rng, sizes, layers = np.random.default_rng(seed), (n_features, hidden, n_classes), []
        for inputs, outputs in zip(sizes, sizes[1:]):
            bound = np.sqrt(6 / (inputs + outputs))
            layers += [rng.uniform(-bound, bound, (inputs, outputs)), np.zeros(outputs)]
        return cls(layers)

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def shaped(self, flat: np.ndarray) -> Network:
        ends = np.cumsum([layer.size for layer in self.layers])
        return Network([part.reshape(layer.shape) for part, layer in zip(np.split(flat, ends[:-1]), self.layers)])

    def squared_weights(self) -> float:
        """Sum over the weights of both layers, without the biases."""
        return float(sum((layer**2).sum() for layer in self.layers[::2]))

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray, int]:
        """Summed log-loss of the rows, its gradient, and how many rows are classified rightly."""
        w, a, v, b = self.layers
        inner = x @ w + a
        hidden = np.maximum(inner, 0)
        scores = hidden @ v + b
        top = scores.max(axis=1, keepdims=True)
        logs = scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
        rows = np.arange(len(y))
        lost, right = -logs[rows, y].sum(), int((scores.argmax(axis=1) == y).sum())
        error = np.exp(logs)
        error[rows, y] -= 1
        back = (error @ v.T) * (inner > 0)
        gradient = Network([x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]).flat()
        return lost, gradient, right


def evaluate(network: Network, rows: DataFrame, label: str = "label") -> tuple[float, np.ndarray, int, int]:
    """Summed loss, gradient, rightly classified rows and all rows, in one pass over features and ``label``."""

    def add(batch: pa.RecordBatch) -> np.ndarray:
        lost, gradient, right = network.loss(matrix(batch.column(0)), batch.column(1).to_numpy())
        return np.concatenate((gradient, [lost, right, batch.num_rows]))

    size = len(network.flat())
    sums = summed(rows.select(F.col("features").cast("array<double>"), F.col(label).cast("int")), add, size + 3)
    return float(sums[size]), sums[:size], int(sums[size + 1]), int(sums[size + 2])


def fit_network(
    train: DataFrame, network: Network, alpha: float, label: str = "label", max_iter: int = 1000, tolerance: float = 1e-5
) -> Network:
    """Minimise the mean log-loss plus alpha / (2n) times the sum of squared weights, from ``network`` on.

    Ends when no part of the gradient exceeds ``tolerance``, when ten steps together lower the objective by
    less than a thousandth (the units' kinks make for ever smaller steps), or after ``max_iter`` steps. ``train`` is read once per step and should be persisted.
    """
    weights = network.shaped(np.zeros(len(network.flat()))).layers
    penalised = np.concatenate([np.full(layer.size, float(k % 2 == 0)) for k, layer in enumerate(weights)])

    def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
        lost, gradient, _, n = evaluate(network.shaped(flat), train, label)
        n = max(n, 1)
        return (lost + alpha / 2 * (penalised * flat**2).sum()) / n, (gradient + alpha * penalised * flat) / n

    at = network.flat()
    value, gradient = objective(at)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    values = [value]
    for _ in range(max_iter):
        if np.abs(gradient).max() <= tolerance or len(values) > 10 and value > 0.999 * values[-11]:
            break
        direction = -_inverse_curvature(steps, gradient)
        slope = direction @ gradient
        if slope >= 0:
            steps, direction, slope = [], -gradient, -(gradient @ gradient)
        length = 1.0 if steps else min(1.0, 1 / np.abs(gradient).sum())
        while length > 1e-10:
            new_value, new_gradient = objective(at + length * direction)
            if new_value <= value + 1e-4 * length * slope:
                break
            length /= 2
        else:
            break
        moved, turned = length * direction, new_gradient - gradient
        if moved @ turned > 1e-12 * (turned @ turned):
            steps = [*steps[-9:], (moved, turned)]
        at, value, gradient = at + moved, new_value, new_gradient
        values.append(value)
    return network.shaped(at)


def _inverse_curvature(steps: list[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray) -> np.ndarray:
    """``gradient`` times the inverse curvature that the last steps and changes of the gradient suggest."""
    shares = []
    for moved, turned in reversed(steps):
        share = (moved @ gradient) / (moved @ turned)
        shares.append(share)
        gradient = gradient - share * turned
    if steps:
        moved, turned = steps[-1]
        gradient = gradient * ((moved @ turned) / (turned @ turned))
    for (moved, turned), share in zip(steps, reversed(shares)):
        gradient = gradient + (share - (turned @ gradient) / (moved @ turned)) * moved
    return gradient
