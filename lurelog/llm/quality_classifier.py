"""Learned quality scores from the words of a text.

* **Word vectors by random indexing.** Each word has a fixed, nearly empty
  random vector. A word's meaning vector is the sum of those of its neighbours
  over the whole corpus, added up by Spark. Words are hashed into a fixed number
  of rows, so the table has the same size for any corpus.
* **Pooling.** A document is the mean of its words' vectors, with its length
  and the share of different words.
* **Network.** Two dense layers in numpy, trained on a bounded sample of
  labelled documents. A temperature fitted on documents left out of training
  makes the scores usable as probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurelog.sources.work import stage

ROWS = 1 << 14
DIMENSIONS = 32
MAX_TRAINING_ROWS = 20_000
REMEMBERED_WORDS = 300_000
FEATURES = DIMENSIONS + 2

_PARTS = re.compile(r"\w+|[^\w\s]+")


class _WordRows(dict):
    """Table rows of the parts of a word (letters and signs are apart)."""

    def __missing__(self, word: str) -> bytes:
        parts = [xxhash.xxh32_intdigest(p.encode("utf-8", "surrogatepass")) % ROWS for p in _PARTS.findall(word)]
        rows = np.array(parts, np.uint16).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = rows
        return rows


_rows_of = _WordRows().__getitem__


def _random_places() -> np.ndarray:
    """For each row the two places of its random vector; places from
    ``DIMENSIONS`` on count as minus one."""
    return np.random.default_rng(1).integers(0, 2 * DIMENSIONS, (ROWS, 2), dtype=np.int64)


def _context_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    places, width = _random_places(), 2 * DIMENSIONS
    total = np.zeros(ROWS * width, np.int64)
    for frame in frames:
        for text in frame["text"]:
            ids = np.frombuffer(b"".join(map(_rows_of, (text or "").split())), np.uint16).astype(np.int64)
            if len(ids) > 1:
                left, right = ids[:-1], ids[1:]
                hits = np.concatenate([(a * width)[:, None] + places[b] for a, b in ((left, right), (right, left))]).ravel()
                np.add.at(total, hits, 1)
    table = total.reshape(ROWS, 2, DIMENSIONS)
    table = table[:, 0] - table[:, 1]
    used = np.flatnonzero(total.reshape(ROWS, -1).any(axis=1))
    yield pd.DataFrame(table[used], columns=[f"d{i}" for i in range(DIMENSIONS)]).assign(row=used)


def word_vectors(documents: DataFrame) -> np.ndarray:
    """The table of word vectors, ``ROWS`` x ``DIMENSIONS``, each of length one
    or zero. It covers every text; its size doesn't depend on them."""
    columns = [f"d{i}" for i in range(DIMENSIONS)]
    sums = documents.select("text").mapInPandas(_context_sums, ", ".join(f"{c} long" for c in columns) + ", row long")
    found = sums.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    table = np.zeros((ROWS, DIMENSIONS))
    table[found["row"].to_numpy(np.int64)] = found[columns].to_numpy(np.float64)
    lengths = np.linalg.norm(table, axis=1, keepdims=True)
    return (table / np.where(lengths > 0, lengths, 1)).astype(np.float32)


def features(text: str | None, vectors: np.ndarray) -> np.ndarray:
    words = (text or "").split()
    ids = np.frombuffer(b"".join(map(_rows_of, words)), np.uint16)
    pooled = vectors[ids].mean(axis=0, dtype=np.float64) if len(ids) else np.zeros(DIMENSIONS)
    return np.concatenate((pooled, [np.log1p(len(words)) / 10, len(set(words)) / max(len(words), 1)]))


@dataclass
class Network:
    """Two dense layers over standardized features, with a temperature."""

    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.center) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 1) -> Network:
    """Fits the layers on four fifths of the rows and the temperature on the
    rest. Without rows every score is one half."""
    rng = np.random.default_rng(seed)
    size = x.shape[1]
    layers = [rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not len(x):
        return Network(np.zeros(size), np.ones(size), layers)
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-3, layers)
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            step += 1
            z = (x[part] - net.center) / net.scale
            h = np.tanh(z @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3], -50, 50))) - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (1 - h * h)
            for i, slope in enumerate((z.T @ back, back.sum(axis=0), h.T @ error, error.sum(keepdims=True))):
                slope = slope + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(logits / t, y[held])))
    return net


def score_quality(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``; the score, from 0 to
    1, is higher the likelier label 1 is.

    ``labels(doc_id, label)`` holds 0 or 1 for some documents; rows with nulls
    are ignored. At most ``max_training_rows`` of them, a fixed random choice,
    are used for fitting. Only texts are scored: null and empty ones get the
    score of an empty text. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    # A table of fixed size.
    vectors = spark.sparkContext.broadcast(word_vectors(docs))

    def pooled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "x": [features(t, vectors.value) for t in frame["text"]]})

    table = stage(docs.mapInPandas(pooled, "doc_id long, x array<double>"), "features")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("y")).dropna().distinct()
    sample = table.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(max_training_rows).select("x", "y").toPandas()
    net = train(np.array(sample["x"].tolist()).reshape(-1, FEATURES), sample["y"].to_numpy(np.float64))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame["x"].tolist()).reshape(-1, FEATURES)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": net.scores(x)})

    return table.mapInPandas(scored, "doc_id long, score double")
