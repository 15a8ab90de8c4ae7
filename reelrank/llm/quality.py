"""Quality scores from random-indexing word vectors and a two-layer network.

Every word has a fixed sparse random vector.  A word's own vector is the sum of
the random vectors of its neighbours over the whole corpus, so words used alike
get vectors alike.  A document is described by the mean of its word vectors and
by the mean products of neighbouring ones, which tell running text from lists,
noise and repetition.  A small network turns that into a probability, whose
temperature is set on rows kept apart from fitting.

Words are hashed into ``WORDS`` places, so the vectors are a few megabytes for
any corpus.  Runs of signs count as words.  Defined results: null and empty
texts have the zero description and a score like any other; repeated rows get
equal scores; without labelled rows every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.llm.labelled import labelled_sample
from reelrank.llm.texts import LETTERS_AND_SIGNS, mixed, pieces, word_hashes

WORDS = 1 << 15
WIDTH = 32
SLICE = 1 << 10
TRAINING_ROWS = 20_000


def index_vectors() -> np.ndarray:
    """Four places of +1 or -1 in each word's fixed random vector."""
    draws = mixed(np.arange(WORDS * 4)).reshape(WORDS, 4)
    out = np.zeros((WORDS, WIDTH), dtype=np.int16)
    for column in draws.T:
        np.add.at(out, (np.arange(WORDS), (column % np.uint64(WIDTH)).astype(int)), np.where(column >> np.uint64(63), 1, -1))
    return out


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, rows = word_hashes(data, offsets, LETTERS_AND_SIGNS)
    return (hashes >> np.uint64(49)).astype(np.uint16), rows


def corpus_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words, from two neighbours on either side of every word of the corpus."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two places without a vector go between texts, so that no word has neighbours in another one.
        index = np.vstack([index_vectors(), np.zeros((1, WIDTH), dtype=np.int16)])
        sums = np.zeros((WIDTH, WORDS))
        for batch in batches:
            for *_, data, offsets in pieces(batch.column(0)):
                words, rows = _words(data, offsets)
                at = np.arange(len(words)) + 2 * rows + 2
                spaced = np.full(len(words) + 2 * len(offsets) + 2, WORDS)
                spaced[at] = words
                near = index[spaced]
                around = near[:-4] + near[1:-3] + near[3:-1] + near[4:]
                for total, values in zip(sums, around[at - 2].T.astype(float), strict=True):
                    total += np.bincount(words, values, minlength=WORDS)
        total = sums.T.astype(np.int64)
        parts = [total[i:i + SLICE].tobytes() for i in range(0, WORDS, SLICE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(sums.as_buffer(), dtype=np.int64)
                totals[k] = totals[k] + part if k in totals else part
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array([v.tobytes() for v in totals.values()], pa.binary())], ["slice", "sums"])

    schema = "slice int, sums binary"
    sums = docs.select("text").mapInArrow(neighbours, schema).repartition("slice").mapInArrow(added, schema).collect()
    vectors = np.zeros((WORDS, WIDTH))
    for row in sums:
        vectors[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["sums"], dtype=np.int64).reshape(SLICE, WIDTH)
    vectors -= vectors.sum(axis=0) / max(1.0, np.abs(vectors).sum()) * np.abs(vectors).sum(axis=1, keepdims=True)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def describe(vectors: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean word vector, and mean products of words one and two apart, of each text."""
    count = len(offsets) - 1
    out = np.zeros((count, 3 * WIDTH), dtype=np.float32)
    words, rows = _words(data, offsets)
    if len(words):
        v = vectors[words]
        own, first = np.unique(rows, return_index=True)
        for row, a, b in zip(own.tolist(), first.tolist(), np.append(first[1:], len(rows)).tolist(), strict=True):
            text = v[a:b]
            out[row, :WIDTH] = text.sum(axis=0) / len(text)
            for k, apart in enumerate((1, 2), start=1):
                out[row, k * WIDTH:(k + 1) * WIDTH] = np.einsum("ij,ij->j", text[apart:], text[:-apart]) / len(text)
    return out


class Network:
    """One hidden layer and a calibrated logistic output over standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.temperature, self.centre, self.scale = 1.0, x.mean(axis=0), x.std(axis=0) + 1e-6
        x = self._scaled(x)
        self.parts = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        apart = draw.random(len(y)) < 0.2
        fit = np.flatnonzero(~apart)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts]
        step = 0
        for epoch in range(epochs):
            order = draw.permutation(fit)
            for start in range(0, len(order), 64):
                rows, step = order[start:start + 64], step + 1
                for p, g, (m, s) in zip(self.parts, self._gradients(x[rows], y[rows]), moments, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.003 * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
        if apart.sum() >= 20:
            logits, known = self._logits(x[apart]), y[apart]
            loss = lambda t: np.logaddexp(0, np.where(known == 1, -logits, logits) / t).mean()
            self.temperature = min(np.geomspace(0.5, 5, 60), key=loss)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.parts
        return np.maximum(x @ w + b, 0) @ v + c

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w, b, v, c = self.parts
        h = np.maximum(x @ w + b, 0)
        error = (1 / (1 + np.exp(-np.clip(h @ v + c, -30, 30))) - y) / len(y)
        back = np.outer(error, v) * (h > 0)
        return [x.T @ back + 1e-4 * w, back.sum(axis=0), h.T @ error + 1e-4 * v, error.sum(keepdims=True)]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(self._scaled(x)) / self.temperature, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, Network | None]:
    """Word vectors of the whole corpus, and a network fitted on about ``training_rows`` labelled rows at most.

    Only the descriptions of the sampled rows, some hundred numbers each, are collected.
    """
    vectors = corpus_vectors(docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for *_, data, offsets in pieces(batch.column(1)) for x in describe(vectors, data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary()), batch.column(2)], ["doc_id", "x", "label"])

    sample = labelled_sample(docs, labels, training_rows).mapInArrow(described, "doc_id long, x binary, label int")
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.x))
    if not rows:
        return vectors, None
    x = np.stack([np.frombuffer(r.x, dtype=np.float32) for r in rows])
    return vectors, Network(x.astype(float), np.array([r.label for r in rows], dtype=float))


def score_quality(docs: DataFrame, vectors: np.ndarray, network: Network | None) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text); scores go from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.full(batch.num_rows, 0.5)
            for first, end, data, offsets in pieces(batch.column(1)):
                if network:
                    out[first:end] = network.probabilities(describe(vectors, data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
