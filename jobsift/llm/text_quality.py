"""Text quality from a small convolutional network over bytes, written in numpy.

Learned filters slide over the whole text.  Each overlapping chunk keeps the
strongest response of every filter, and a document is described by the largest
and the mean response over its chunks.  A logistic layer turns these into the
probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 6  # bytes that a filter sees
FILTERS = 24
STRIDE = 2
PLACES = 128  # places of a filter in a chunk; chunks overlap by WIDTH - STRIDE bytes
CHUNK = PLACES * STRIDE
_BLOCK = 256  # chunks that are computed together


def _chunks(text: str | None) -> np.ndarray:
    """The text's bytes as overlapping chunks, one a row; the end is filled with zero bytes."""
    data = (text or "").encode("utf-8", "replace")
    n = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(n * CHUNK + WIDTH - STRIDE, np.uint8)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - STRIDE)[::CHUNK]


@dataclass
class QualityModel:
    filters: np.ndarray  # WIDTH x 256 x FILTERS: what each byte adds at each place of a filter
    weights: np.ndarray  # of the largest and of the mean responses
    bias: float

    def _respond(self, chunks: np.ndarray) -> np.ndarray:
        """Responses by chunk, place and filter."""
        stop = chunks.shape[1] - WIDTH + 1
        total = self.filters[0].take(chunks[:, 0:stop:STRIDE], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(chunks[:, k:stop + k:STRIDE], axis=0)
        return total

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Each chunk's strongest response of each filter, squashed to -1 to 1."""
        return np.tanh(np.concatenate([self._respond(chunks[i:i + _BLOCK]).max(axis=1) for i in range(0, len(chunks), _BLOCK)]))

    def score(self, text: str | None) -> float:
        strongest = self.pooled(_chunks(text))
        x = np.concatenate([strongest.max(axis=0), strongest.mean(axis=0)])
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30))))

    def column(self, text: str | Column) -> Column:
        """The probability that a text is good, 0 to 1; a null text is scored as an empty one."""
        @F.pandas_udf("double")
        def rate(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype="float64")

        return rate(text)


def train(texts: list[str | None], good: np.ndarray, epochs: int = 7, rate: float = 0.01, at_once: int = 32) -> QualityModel:
    """Fit filters and weights by gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(11)
    model = QualityModel(rng.normal(0, 0.25, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(2 * FILTERS, np.float32), 0.0)
    if not len(texts):
        return model
    share = min(max(float(np.mean(good)), 0.01), 0.99)
    values = [model.filters, model.weights, np.array([np.log(share / (1 - share))], np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    chunks, step = [_chunks(t) for t in texts], 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), at_once):
            picked = order[start:start + at_once]
            gradients = _gradients(model, [chunks[i] for i in picked], good[picked], float(values[2][0]))
            step += 1
            pace = rate * (1 - epoch / epochs)
            for value, (mean, square), g in zip(values, moments, gradients, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.bias = float(values[2][0])
    return model


def _gradients(model: QualityModel, docs: list[np.ndarray], good: np.ndarray, bias: float) -> list[np.ndarray]:
    """Of filters, weights and bias, for some documents; only the place of a strongest response passes one on."""
    chunks = np.concatenate(docs)
    ends = np.cumsum([len(d) for d in docs])
    starts = ends - [len(d) for d in docs]
    places = np.empty((len(chunks), FILTERS), np.int64)
    strongest = np.empty((len(chunks), FILTERS), np.float32)
    for i in range(0, len(chunks), _BLOCK):
        responses = model._respond(chunks[i:i + _BLOCK])
        places[i:i + _BLOCK] = responses.argmax(axis=1)
        strongest[i:i + _BLOCK] = np.tanh(responses.max(axis=1))
    largest = np.maximum.reduceat(strongest, starts, axis=0)
    mean = np.add.reduceat(strongest, starts, axis=0) / (ends - starts)[:, None]
    x = np.concatenate([largest, mean], axis=1)
    error = (1 / (1 + np.exp(-np.clip(x @ model.weights + bias, -30, 30))) - good) / len(docs)
    back = error[:, None] * model.weights
    doc = np.repeat(np.arange(len(docs)), ends - starts)
    to_chunk = (back[:, FILTERS:] / (ends - starts)[:, None])[doc] + np.where(strongest == largest[doc], back[doc, :FILTERS], 0)
    to_chunk *= 1 - strongest**2
    of_filters = np.zeros_like(model.filters)
    rows, which = np.arange(len(chunks))[:, None], np.broadcast_to(np.arange(FILTERS), places.shape)
    for k in range(WIDTH):
        np.add.at(of_filters[k], (chunks[rows, places * STRIDE + k], which), to_chunk)
    return [of_filters, (x.T @ error).astype(np.float32), np.array([error.sum()], np.float32)]


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 3000, max_chars: int = 20_000) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Learns from about ``max_texts`` labelled documents of at most
    ``max_chars`` characters, chosen by a hash of the id: what reaches the
    driver is bounded by the two.  Rows with a null label are left out.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    n = labels.count()
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < min(1.0, max_texts / max(n, 1)) * 1_000_003)
    rows = (docs.filter(F.length("text") <= max_chars).join(F.broadcast(sample), "doc_id")
            .select("doc_id", "text", "quality").toPandas().sort_values(["doc_id", "text"], kind="stable"))
    return train(rows["text"].tolist(), rows["quality"].to_numpy(np.float32))
