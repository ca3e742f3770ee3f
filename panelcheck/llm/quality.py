"""Text quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

Only the text counts; the model is small and of fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcheck.llm.hashing import SpanHasher, text_bytes

#: Word buckets, vector length, non-zero entries of an index vector, and neighbours on either side.
BUCKETS, SIZE, ENTRIES, WINDOW = 1 << 15, 64, 8, 2
#: Vector length after pooling, then the network's width and training steps.
POOLED = SIZE + 2
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 64, 0.003, 1e-4
#: Words looked up at a time, so that a very long text needs no more memory than others.
BLOCK = 100_000
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 2 if 48 <= b < 58 else 1 if b >= 128 or chr(b).isalpha() else 3 for b in range(256)], np.int8)


def words(text: str | None) -> np.ndarray:
    """Buckets of a text's runs of letters, digits and other signs, in order."""
    data = text_bytes(text)
    kind = np.concatenate([[0], _KIND[data], [0]])
    edges = np.flatnonzero(np.diff(kind))
    if not len(edges):
        return edges
    starts, ends = edges[:-1], edges[1:]
    solid = kind[starts + 1] > 0
    return (SpanHasher(data)(starts[solid], ends[solid]) % np.uint64(BUCKETS)).astype(np.int64)


def word_vectors(documents: list[np.ndarray], seed: int = 1) -> np.ndarray:
    """Each word's own sparse random vector plus those of its neighbours, scaled to length one."""
    random = np.random.default_rng(seed)
    index = np.zeros((BUCKETS, SIZE), np.float32)
    at = random.permuted(np.tile(np.arange(SIZE), (BUCKETS, 1)), axis=1)[:, :ENTRIES]
    np.put_along_axis(index, at, random.choice(np.array([-1, 1], np.float32), (BUCKETS, ENTRIES)), axis=1)
    out = index.copy()
    for doc in documents:
        for start in range(0, len(doc), BLOCK):
            part = doc[start : start + BLOCK]
            near = np.zeros((len(part), SIZE), np.float32)
            for k in range(1, WINDOW + 1):
                near[k:] += index[part[:-k]]
                near[:-k] += index[part[k:]]
            own, place = np.unique(part, return_inverse=True)
            order = np.argsort(place, kind="stable")
            first = np.flatnonzero(np.diff(place[order], prepend=-1))
            out[own] += np.add.reduceat(near[order], first, axis=0)
    return out / np.linalg.norm(out, axis=1, keepdims=True).clip(1e-6)


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pool(self, text: str | None) -> np.ndarray:
        """The mean of a text's word vectors, then its shares of immediate repeats and of distinct words; else zeros."""
        found = words(text)
        total = sum((self.vectors[found[i : i + BLOCK]].sum(axis=0) for i in range(0, len(found), BLOCK)), np.zeros(SIZE))
        repeats = [np.count_nonzero(found[1:] == found[:-1]), np.count_nonzero(np.bincount(found, minlength=1))]
        return np.concatenate([total, repeats]) / max(len(found), 1)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def scores(self, texts: list) -> np.ndarray:
        pooled = np.array([self.pool(t) for t in texts]).reshape(-1, POOLED)
        return sigmoid(self.logits(pooled) / self.temperature)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def train(texts: list[str], labels: np.ndarray, seed: int = 1) -> QualityModel:
    """Trains on four fifths of the rows; the rest sets the temperature that makes the scores probabilities."""
    random = np.random.default_rng(seed)
    model = QualityModel(word_vectors([words(t) for t in texts], seed), np.zeros(POOLED), np.ones(POOLED), [])
    pooled = np.array([model.pool(t) for t in texts]).reshape(-1, POOLED)
    order = random.permutation(len(texts))
    held, used = np.split(order, [len(order) // 5])
    if len(used):
        model.mean, model.scale = pooled[used].mean(axis=0), pooled[used].std(axis=0) + 1e-3
    model.layers = [random.normal(0, (2 / POOLED) ** 0.5, (POOLED, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.layers]
    step = 0
    for _ in range(EPOCHS):
        random.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // BATCH)) if len(used) else []:
            step += 1
            w1, b1, w2, b2 = model.layers
            x = (pooled[rows] - model.mean) / model.scale
            hidden = np.maximum(x @ w1 + b1, 0)
            error = (sigmoid(hidden @ w2 + b2[0]) - labels[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [x.T @ back + DECAY * w1, back.sum(axis=0), hidden.T @ error + DECAY * w2, error.sum(keepdims=True)]
            for p, g, (m, v) in zip(model.layers, slopes, moments, strict=True):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        z, y = model.logits(pooled[held]), labels[held]
        loss = {t: np.logaddexp(0, np.where(y > 0, -z, z) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = 6000) -> QualityModel:
    """Fits on at most ``most_rows`` labelled documents, picked by a hash of doc_id; NULL labels are left out."""
    rows = labels.filter(F.isnotnull(label) & F.isnotnull("doc_id")).select("doc_id", F.col(label).alias("_label"))
    picked = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(most_rows)
    found = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy("doc_id", "_label", "text").limit(most_rows).collect()
    return train([r.text for r in found], np.array([r._label for r in found], float))


def quality_score(spark: SparkSession, model: QualityModel, text: Column | str) -> Column:
    """Chance that a text has label 1; NULL and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.scores(batch.to_pylist()), pa.float64())

    return score(text)
