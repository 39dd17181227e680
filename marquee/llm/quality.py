"""A text quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning needs no negative examples. With the share p of good
texts estimated, the risk of calling unlabelled text bad is corrected by the good
texts known to be in it; the corrected part is kept from turning negative, which
would mean overfitting. The model is a logistic one over binned statistics of a
text's characters, words and repetition, so it depends on no vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import by_text, schema_with
from marquee.llm.words import byte_set, mixed, split_words, window_hashes

#: Shares of a text's bytes that fall into each set.
BYTE_SETS = {
    "capitals": byte_set((0x41, 0x5A)),
    "digits": byte_set((0x30, 0x39)),
    "stops": np.isin(np.arange(256), [ord(x) for x in ".,;:?'\""]),
    "signs": np.isin(np.arange(256), [ord(x) for x in "!#$%&*+/<=>@[]\\^_`{|}~()-"]),
    "lines": np.arange(256) == 0x0A,
}
FEATURES = [*BYTE_SETS, "words", "word_bytes", "distinct_words", "repeated_pairs", "repeated_phrases", "ended_words", "bare_words"]
#: Edges between the bins of a feature: half at quantiles, half evenly spaced.
EDGES = 16
_LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _repeats(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which values were already seen in the same text."""
    return pd.Series(mixed(values + texts.astype(np.uint64))).duplicated().to_numpy()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; null and empty texts give zeros."""
    words = split_words(texts)
    own = words.texts
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    counts = np.diff(words.first)

    def within(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[np.minimum(first[1:], len(flags))] - sums[first[:-1]]

    share = lambda part, whole: part / np.maximum(whole, 1)
    columns = [share(within(table[words.buffer], begins) - (name == "lines"), sizes) for name, table in BYTE_SETS.items()]
    pair = np.concatenate((words.hashes[1:] == words.hashes[:-1], [False]))[: len(own)]
    phrases = np.zeros(len(own), bool)
    found = _repeats(window_hashes(words.hashes, 3), own[:-2] if len(own) > 2 else own[:0])
    phrases[: len(found)] = found
    ended = BYTE_SETS["stops"][words.buffer[words.ends - 1]] if len(own) else np.zeros(0, bool)
    bare = ~_LETTERS[words.buffer[words.starts]] if len(own) else np.zeros(0, bool)
    columns += [
        np.log1p(counts),
        share(within(words.ends - words.starts, words.first), counts),
        share(within(~_repeats(words.hashes, own), words.first), counts),
        share(within(pair, words.first), counts),
        share(within(phrases, words.first), counts),
        share(within(ended, words.first), counts),
        share(within(bare, words.first), counts),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


@dataclass
class QualityModel:
    """Bin edges per feature, a weight per bin and a bias."""

    edges: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        at = [np.searchsorted(self.edges[k], features[:, k], "right") + k * (EDGES + 1) for k in range(features.shape[1])]
        return np.stack(at, axis=1) if features.shape[1] else np.zeros((len(features), 0), np.int64)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[self.bins(features)].sum(axis=1) + self.bias)))


def fit_model(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, decay: float = 2e-3) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss by Adam's steps."""
    prior = min(max(prior, 0.01), 0.99)
    pool = np.concatenate((positive, unlabelled))
    edges = np.zeros((len(FEATURES), EDGES))
    if len(pool):
        inner = np.linspace(0, 1, EDGES // 2 + 2)[1:-1]
        low, high = np.quantile(pool, [0.001, 0.999], axis=0)
        edges = np.sort(np.concatenate((np.quantile(pool, inner, axis=0), low + np.outer(inner, high - low))), axis=0).T
    model = QualityModel(edges, np.zeros(len(FEATURES) * (EDGES + 1)), float(np.log(prior / (1 - prior))), prior)
    if not len(positive) or not len(unlabelled):
        return model
    good, free = model.bins(positive), model.bins(unlabelled)
    # A bin's weight is the sum of the steps up to it, so that neighbouring bins support each other.
    rises, bias = np.zeros((len(FEATURES), EDGES + 1)), 0.0
    mean, power = np.zeros(rises.size + 1), np.zeros(rises.size + 1)

    def slope(bins: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        each = np.bincount(bins.ravel(), np.repeat(by_row, bins.shape[1]), rises.size).reshape(rises.shape)
        return np.append(each[:, ::-1].cumsum(axis=1)[:, ::-1], by_row.sum()) / len(by_row)

    for step in range(1, steps + 1):
        weights = rises.cumsum(axis=1).ravel()
        z_good, z_free = weights[good].sum(axis=1) + bias, weights[free].sum(axis=1) + bias
        p_good, p_free = 1 / (1 + np.exp(-z_good)), 1 / (1 + np.exp(-z_free))
        bent_good, bent_free = slope(good, p_good * (1 - p_good)), slope(free, p_free * (1 - p_free))
        as_bad = p_free.mean() - prior * p_good.mean()
        gradient = (bent_free - prior * bent_good if as_bad > 0 else 0) - prior * bent_good
        gradient[:-1] += decay * rises.ravel()
        mean = 0.9 * mean + 0.1 * gradient
        power = 0.999 * power + 0.001 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
        rises, bias = rises - move[:-1].reshape(rises.shape), bias - move[-1]
    return QualityModel(edges, rises.cumsum(axis=1).ravel(), float(bias), prior)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel:
    """Fit on at most ``sample`` documents labelled good and as many whose labels are not looked at.

    ``labels`` has doc_id and quality (1 good, 0 bad). The share of good texts is estimated
    as their share among the labels. Both samples are drawn by a hash of doc_id, so they do
    not depend on how the tables are stored. Without labels every text scores 0.5.
    """
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    order = F.xxhash64("doc_id", F.lit("quality"))
    good = labels.where("quality = 1").select("doc_id").orderBy(order).limit(sample)
    free = docs.select("doc_id").orderBy(order).limit(sample)
    # Both lists are bounded by ``sample``, so broadcasting them is safe at any size.
    wanted = good.withColumn("good", F.lit(True)).unionByName(free.withColumn("good", F.lit(False)))
    rows = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select("good", "text")

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = text_features(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("good"), pa.FixedSizeListArray.from_arrays(pa.array(made.ravel()), made.shape[1]).cast(pa.list_(pa.float32()))],
            ["good", "features"])

    found = rows.mapInArrow(lambda batches: by_text(batches, measure), "good boolean, features array<float>").toPandas()
    features = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)), np.float32)
    known = found["good"].to_numpy(bool)
    return fit_model(features[known], features[~known], 0.5 if share is None else share)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the chance that each whole text is good; an own column of that name is replaced."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = pa.array(model.score(text_features(batch.column("text"))).astype(float))
        return pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "score"])

    rows = docs.drop("score")
    schema = schema_with(rows, "score double")
    return rows.mapInArrow(lambda batches: by_text(batches, score), schema)
