"""Toxicity scores from a linear model over character n-grams.

The features of a text are the hashed character n-grams it contains. Each is scaled by its
naive Bayes log-count ratio between toxic and other training texts, and a logistic model is
fitted on the scaled features. Training takes a bounded sample of the labelled rows; scoring
is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.batches import add_columns

HASH_BITS = 21
TRAIN_ROWS = 2500          # sampled for each class
STEPS, RATE = 300, 0.05


@dataclass(frozen=True)
class Settings:
    """What is chosen by cross-validation on the training rows."""

    orders: tuple[int, ...] = (5, 6, 7, 8)  # characters in an n-gram; words are set off by single spaces
    features: int = 6000                    # the n-grams that tell the classes apart best
    penalty: float = 3.0
    toxic_weight: float = 3.0


def gram_hashes(text: str, orders: tuple[int, ...]) -> Iterable[np.ndarray]:
    """Hashes of a text's n-grams, one array for each order."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
    data = data.astype(np.uint64) + np.uint64(1)
    rolled = np.zeros(len(data), np.uint64)
    for k in range(min(max(orders), len(data))):
        rolled = rolled[:len(data) - k] * np.uint64(0x100000001B3) + data[k:]
        if k + 1 in orders:
            yield (rolled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class Model:
    """place: the feature of each hash, or -1; weight: what each feature adds when a text has it."""

    place: np.ndarray
    weight: np.ndarray
    bias: float
    orders: tuple[int, ...]

    def features(self, text: str) -> np.ndarray:
        found = [places[places >= 0] for places in (self.place[h] for h in gram_hashes(text, self.orders))]
        return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[self.features(text)].sum(), -30, 30))))


def fit(texts: list[str], toxic: list[bool], settings: Settings = Settings()) -> Model:
    """The model for some labelled texts. With no toxic or no other text, it is the smoothed share of toxic ones."""
    labels = np.array(toxic, float)
    counts = np.ones((2, 1 << HASH_BITS), np.float32)
    for text, label in zip(texts, toxic):
        grams = [*gram_hashes(text, settings.orders)]
        if grams:
            counts[int(label), np.unique(np.concatenate(grams))] += 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if labels.sum() in (0, len(labels)):
        return Model(np.full(1 << HASH_BITS, -1, np.int32), np.zeros(1), bias, settings.orders)
    ratio = np.log(counts[1] / (labels.sum() + 2)) - np.log(counts[0] / ((1 - labels).sum() + 2))
    seen = counts.sum(axis=0) - 2
    worth = np.where(seen >= 3, np.abs(ratio) * np.sqrt(seen), 0)
    best = np.argsort(-worth, kind="stable")[:settings.features]
    best = best[worth[best] > 0]
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[best] = np.arange(len(best))
    model = Model(place, np.zeros(len(best) + 1), bias, settings.orders)
    held = [model.features(t) for t in texts]
    column = np.concatenate(held).astype(np.int64)
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    scaled = ratio[best][column]
    importance = np.where(labels > 0, settings.toxic_weight, 1.0)
    weights = np.zeros(len(best) + 1)  # the last is the bias
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        z = np.bincount(row, scaled * weights[column], len(held)) + weights[-1]
        error = importance * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels)
        slope = np.bincount(column, scaled * error[row], len(weights)) + settings.penalty * weights
        slope[-1] = error.sum()
        slope /= len(held)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(place, np.append(ratio[best] * weights[:-1], 0), float(weights[-1]), settings.orders)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Model:
    """Fits the model on up to ``rows`` labelled documents of each class that are not held out.

    ``labels`` has doc_id and toxic (0 or 1; null rows are left out, and a document labelled twice counts as
    toxic if one label says so). The sample is drawn by hash of the id, so it is the same on every run.
    """
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [usable.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for side in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]))  # at most 2 * rows ids
    found = docs.select("doc_id", "text").join(sample, "doc_id").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit([r["text"] or "" for r in found], [bool(r["toxic"]) for r in found])


def score_texts(docs: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def column(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t or "") for t in texts.to_pylist()], pa.float64())

    return add_columns(docs, text, {out: ("double", column)})


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and prediction of each document, and whether training could have seen it."""
    scored = score_texts(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"))
