"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The features of a text are its words, pairs of neighbouring words and pairs with
one word between them, hashed into ``BUCKETS`` places; each counts once.  The
weights are fitted by follow-the-regularised-leader steps, which give every
coordinate a rate of its own and set most weights to zero.  Fitting reads a
bounded sample of labelled rows in one task; the few weights left go to every
task that scores.

Defined results: null and empty texts get the score of the bias alone, as do
texts of unknown words; repeated rows get equal scores; without labelled rows
every text scores 0.5; an empty table gives no scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labelled import labelled_sample
from reelrank.llm.texts import pieces, word_hashes

BUCKETS = 1 << 20
BIAS = BUCKETS
TRAINING_ROWS = 16_000
#: Features of fewer sampled texts than this are left out of fitting.
LEAST_ROWS = 3


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all n-grams and skip-grams of some texts, and the row of each; repeats included."""
    words, rows = word_hashes(data, offsets)
    shift, places, owners = np.uint64(64 - 20), [words >> np.uint64(44)], [rows]
    with np.errstate(over="ignore"):
        for apart, factor in ((1, np.uint64(0x9E3779B97F4A7C15)), (2, np.uint64(0xC2B2AE3D27D4EB4F))):
            together = rows[apart:] == rows[:-apart]
            places.append(((words[:-apart] * factor + words[apart:]) * factor >> shift)[together])
            owners.append(rows[apart:][together])
    return np.concatenate(places).astype(np.int64), np.concatenate(owners)


class FollowTheLeader:
    """Logistic regression with per-coordinate rates and an L1 penalty, one example at a time."""

    def __init__(self, alpha: float = 4.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / rate

    def learn(self, places: np.ndarray, label: int) -> None:
        w, n = self.weights(places), self.n[places]
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        self.z[places] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[places] = n + error * error


def fit_weights(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, epochs: int = 10) -> dict[int, float]:
    """Non-zero weights by feature place, fitted on about ``training_rows`` labelled documents at most."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for first, end, data, offsets in pieces(batch.column(0)):
                places, rows = features(data, offsets)
                own = np.unique(rows << 21 | places)
                cuts = np.searchsorted(own, np.arange(end - first + 1) << 21)
                examples += [((own[a:b] & (BUCKETS - 1)).astype(np.int32), labels[first + i])
                             for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
        held = np.zeros(BUCKETS, dtype=np.int32)
        for places, _ in examples:
            held[places] += 1
        examples = [(np.append(places[held[places] >= LEAST_ROWS], BIAS), label) for places, label in examples]
        model, order = FollowTheLeader(), np.random.default_rng(7)
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                model.learn(*examples[i])
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["place", "weight"])

    sample = labelled_sample(docs, labels, training_rows).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    rows = sample.select("text", "label").mapInArrow(fit, "place long, weight double").collect()
    return {r.place: r.weight for r in rows}


def toxicity_score(text: Column, weights: dict[int, float]) -> Column:
    """The score of a text, from 0 to 1, as a column."""
    bias = weights.get(BIAS, 0.0)
    kept = np.array([k for k in weights if k != BIAS], dtype=np.int64)
    values = np.array([weights[k] for k in kept.tolist()], dtype=np.float32)

    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(BUCKETS, dtype=np.float32)
        table[kept] = values
        total = np.full(len(texts), bias)
        for first, end, data, offsets in pieces(texts):
            places, rows = features(data, offsets)
            known = np.flatnonzero(table[places])
            own = np.unique(rows[known] << 21 | places[known])
            total[first:end] += np.bincount(own >> 21, table[own & (BUCKETS - 1)], minlength=end - first)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return F.arrow_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", toxicity_score(F.col("text"), weights).alias("score"))
