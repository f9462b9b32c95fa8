"""Document quality as one probability from a byte-level convolutional network written in numpy.

The whole text, as UTF-8 bytes, is covered by overlapping chunks. Each learned filter slides over the
bytes of a chunk and keeps its strongest response; the responses are averaged over the chunks and
weighed into one probability. Filters also see the padding after the text, so a short text isn't
marked down for having little to show. Nothing but the text enters a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WIDTH, FILTERS = 5, 16
CHUNK, STEP = 512, 448
PAD = 256  # fills up the last chunk
BATCH_CHUNKS = 256


@dataclass
class ByteNetwork:
    """filters[k, byte, f]: what a byte at place k of the window adds to filter f."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: float


def chunks_of(text: str | None) -> np.ndarray:
    """Overlapping chunks that cover all bytes of the text, one chunk at least."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-(len(data) - CHUNK + STEP) // STEP))
    padded = np.full((n - 1) * STEP + CHUNK, PAD, np.int16)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def _responses(network: ByteNetwork, chunks: np.ndarray) -> np.ndarray:
    places = CHUNK - WIDTH + 1
    total = np.take(network.filters[0], chunks[:, :places], axis=0)
    for k in range(1, WIDTH):
        total += np.take(network.filters[k], chunks[:, k : k + places], axis=0)
    return total


def probability(network: ByteNetwork, text: str | None) -> float:
    """Probability of good quality for one whole text."""
    chunks, pooled = chunks_of(text), np.zeros(FILTERS)
    for at in range(0, len(chunks), BATCH_CHUNKS):
        strongest = _responses(network, chunks[at : at + BATCH_CHUNKS]).max(1)
        pooled += np.maximum(strongest + network.bias, 0).sum(0)
    return float(1 / (1 + np.exp(-(pooled / len(chunks) @ network.output + network.output_bias))))


def train(texts: list[str | None], good: list[int], steps: int = 700, batch: int = 24, rate: float = 0.02, seed: int = 3) -> ByteNetwork:
    """Fit the network to labelled texts by gradient descent on the cross-entropy.

    With no rows to learn from, every text scores 0.5.
    """
    draw = np.random.default_rng(seed)
    filters = draw.normal(0, 0.1, (WIDTH, PAD + 1, FILTERS)).astype(np.float32)
    weights = [filters, np.zeros(FILTERS, np.float32), draw.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    if not texts:
        return ByteNetwork(filters, weights[1], np.zeros(FILTERS), 0.0)
    squares = [np.full_like(w, 1e-6) for w in weights]
    chunked, target = [chunks_of(t) for t in texts], np.array(good, float)
    for _ in range(steps):
        rows = draw.integers(0, len(texts), batch)
        chunks = np.concatenate([chunked[r] for r in rows])
        owner = np.repeat(np.arange(batch), [len(chunked[r]) for r in rows])
        share = 1 / np.bincount(owner)[owner]
        network = ByteNetwork(*weights[:3], float(weights[3][0]))
        responses = _responses(network, chunks)
        where = responses.argmax(1)
        strongest = np.take_along_axis(responses, where[:, None], 1)[:, 0] + network.bias
        active = np.maximum(strongest, 0)
        pooled = np.zeros((batch, FILTERS))
        np.add.at(pooled, owner, active * share[:, None])
        error = 1 / (1 + np.exp(-(pooled @ network.output + network.output_bias))) - target[rows]
        to_filters = (error[owner] * share)[:, None] * network.output * (strongest > 0) / batch
        slopes = [np.zeros_like(filters), to_filters.sum(0), error @ pooled / batch, np.array([error.mean()])]
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (np.take_along_axis(chunks, where + k, 1), np.arange(FILTERS)), to_filters)
        for w, square, slope in zip(weights, squares, slopes):
            square *= 0.99
            square += 0.01 * slope**2
            w -= (rate * slope / (np.sqrt(square) + 1e-4) * (1 if w is not filters else 0.5)).astype(np.float32)
    return ByteNetwork(*weights[:3], float(weights[3][0]))


def is_held_out(key: Column) -> Column:
    """Rows kept out of training: a third of all, by a checksum of the key. Null keys are never trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 2_000, max_chars: int = 50_000) -> ByteNetwork:
    """Train on labelled documents that aren't held out.

    The sample is bounded: `max_rows` labels, picked evenly by a hash of the key, and of those the texts
    of up to `max_chars` characters, each one whole.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    picked = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows).collect()
    quality = {row.doc_id: row.quality for row in picked}
    texts = docs.where(F.col("doc_id").isin(list(quality)) & (F.length("text") <= max_chars)).select("doc_id", "text").limit(2 * max_rows).collect() if picked else []
    texts.sort(key=lambda row: (row.doc_id, row.text))
    return train([row.text for row in texts], [quality[row.doc_id] for row in texts])


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a whole text is of good quality. Null and empty texts score alike."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(network, t) for t in texts], dtype=float)

    return score(text)
