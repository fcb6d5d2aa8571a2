"""A quality classifier: a support vector machine on Naive Bayes features.

A document's features are its distinct words and word pairs, hashed into a fixed number of
buckets. Each is scaled by the log of how much more often it occurs in good documents than in bad
ones, and a linear model with hinge loss is fitted by dual coordinate descent. A logistic curve, fitted on
labelled rows that the model has not seen, turns its output into a probability.

The model learns from a sample of the labelled rows, at most ``max_rows`` of them, chosen by a hash of their
id. It has one weight per bucket, whatever the corpus.

Defined results for odd input: NULL and empty texts get the score of the curve at zero features; if only one class
is labelled, or none, all scores are that class's share (0.5 without any); repeated rows are documents of their own; an empty
table gives an empty table. Columns of the input whose names clash with those added here are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloflux.llm import words as W
from veloflux.llm.storage import extended

BUCKETS = 1 << 18


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 8000, cost: float = 0.1, epochs: int = 12) -> Model:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and their documents' texts."""
    wanted = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Bounded by max_rows, so it can go to every task and no text is shuffled.
    sample = F.broadcast(wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    found = documents.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", "text")
    rows = found.mapInArrow(_features, "doc_id long, quality int, features array<int>").toArrow().sort_by("doc_id")
    goal = np.where(rows["quality"].to_numpy() == 1, 1.0, -1.0)
    if len(set(goal)) < 2:
        share = 0.5 if not len(goal) else float(np.clip((goal > 0).mean(), 0.001, 0.999))
        return Model(np.zeros(BUCKETS, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    features = [np.array(f, np.int64) for f in rows["features"].to_pylist()]
    unseen = np.arange(len(goal)) % 5 == 0
    weights, bias = _descend([f for f, u in zip(features, unseen) if not u], goal[~unseen], cost, epochs)
    tested = unseen if unseen.any() and len(set(goal[unseen])) == 2 else np.ones(len(goal), bool)
    margins = np.array([weights[f].sum() / np.sqrt(max(len(f), 1)) + bias for f, t in zip(features, tested) if t])
    return Model(weights.astype(np.float32), bias, *_curve(margins, goal[tested]))


def predict(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """``documents`` with score, the probability of good quality, and predicted, 1 from ``threshold`` on."""
    documents = documents.drop("score", "predicted")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, slope, shift = shared.value
        for batch, texts in W.slices(batches):
            owner, found = _distinct_features(texts)
            sums = np.bincount(owner, weights=weights[found], minlength=batch.num_rows)
            sizes = np.bincount(owner, minlength=batch.num_rows)
            margin = sums / np.sqrt(np.maximum(sizes, 1)) + bias
            chance = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -500, 500)))
            columns = {name: batch.column(name) for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"score": chance, "predicted": (chance >= threshold).astype(np.int32)})

    return documents.mapInArrow(score, extended(documents, "score double, predicted int"))


def _distinct_features(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of the distinct words and word pairs of each text."""
    words = W.find_words(texts)
    hashes = W.run_hashes(texts.data, words.starts, words.ends, fold=False)
    owner, pairs = W.windows(hashes, words.first, 2)
    buckets = (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)
    both = np.unique(np.concatenate([W.owners(words.first), owner]) * BUCKETS + buckets)
    return both // BUCKETS, both % BUCKETS


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in W.slices(batches):
        owner, found = _distinct_features(texts)
        first = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(first), pa.array(found.astype(np.int32)))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "quality": batch.column("quality"), "features": lists})


def _descend(features: list[np.ndarray], goal: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Weights per bucket (log-count ratio included) and bias; every document's feature vector is scaled to unit length."""
    good, bad = np.ones(BUCKETS), np.ones(BUCKETS)
    for buckets, y in zip(features, goal):
        (good if y > 0 else bad)[buckets] += 1
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    values = [ratio[f] / np.sqrt(max(len(f), 1)) for f in features]
    limits = np.where(goal > 0, 0.5 / (goal > 0).mean(), 0.5 / (goal < 0).mean()) * cost
    norms = [v @ v + 1 for v in values]
    weights, bias, alpha, order = np.zeros(BUCKETS), 0.0, np.zeros(len(goal)), np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(goal)):
            gap = goal[i] * (weights[features[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - gap / norms[i], 0.0), limits[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * goal[i]
                weights[features[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def _curve(margins: np.ndarray, goal: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method with a small penalty."""
    x, y, at = np.stack([margins, np.ones(len(margins))]), (goal > 0).astype(float), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(at @ x, -500, 500)))
        slope = x @ (chance - y) + 0.01 * at
        at = at - np.linalg.solve((x * (chance * (1 - chance) + 1e-6)) @ x.T + 0.01 * np.eye(2), slope)
    return float(at[0]), float(at[1])
