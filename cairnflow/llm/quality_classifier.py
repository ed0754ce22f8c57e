"""Classify text quality from random-indexing word vectors with a small neural network.

Every token has a fixed random index vector. A token's meaning vector is the sum of the index
vectors of its neighbours over all training texts, so tokens used alike lie close together
whatever the language. Tokens are runs of letters, digits or symbols, hashed to a fixed
number of rows. A document is the average of its tokens' vectors, once over all tokens and once
over distinct ones, which tells repetitive text apart. A two-layer network turns that into a
probability, and a temperature fitted on texts it has not seen calibrates it.

Defined results: NULL and empty texts are scored as texts without tokens; equal texts score
equally; labels that are NULL or neither 0 nor 1 are left out; of a document's repeated
labels the highest counts; without labels of both kinds every score is the share of good ones,
or 0.5 without any. A column ``quality`` of the input is replaced, others are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.llm.batches import add_columns, row_slices
from cairnflow.llm.toxicity import held_out
from cairnflow.llm.word_hashes import hash_slices
from cairnflow.session import written

# At most this many labelled texts are learned from, those with the lowest hash of their id.
MAX_LABELLED = 8_000
ROWS, WIDTH, NONZERO, REACH = 1 << 15, 32, 4, 2
HIDDEN, ROUNDS, BATCH, RATE, DECAY = 24, 40, 128, 3e-3, 1e-4
CHUNK_BYTES = 1 << 20
BLOCKS = 32

# Kinds of bytes that make up tokens: 0 separates them.
KIND = np.zeros(256, np.uint8)
KIND[0x21:0x7F] = 3
KIND[0x30:0x3A] = 2
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def token_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row of each token, number of the text it is in)."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    base, size = offsets[0], int(offsets[-1] - offsets[0])
    if size == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.zeros(size + 8, np.uint8)
    data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[base:base + size]
    kind = KIND[data[:size]]
    edge = np.ones(size + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets - base] = True
    edges = np.flatnonzero(edge)
    solid = kind[edges[:-1]] > 0
    starts, lengths = edges[:-1][solid], np.diff(edges)[solid]
    rows = (hash_slices(data, starts, lengths) % np.uint64(ROWS)).astype(np.int64)
    return rows, np.searchsorted(offsets - base, starts, "right") - 1


def index_vectors() -> np.ndarray:
    """A fixed sparse vector of -1, 0 and 1 for every row."""
    rng = np.random.default_rng(1)
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    places = rng.random((ROWS, WIDTH)).argsort(1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), (ROWS, NONZERO)), 1)
    return vectors


def add_contexts(sums: np.ndarray, rows: np.ndarray, texts: np.ndarray, index: np.ndarray) -> None:
    """Add to each token's row the index vectors of the tokens up to ``REACH`` places away in its text."""
    near = np.zeros((len(rows), WIDTH), np.float32)
    for step in range(1, REACH + 1):
        together = (texts[step:] == texts[:-step])[:, None]
        near[step:] += index[rows[:-step]] * together
        near[:-step] += index[rows[step:]] * together
    for k in range(WIDTH):
        sums[:, k] += np.bincount(rows, near[:, k], ROWS)


def word_vectors(texts: DataFrame) -> np.ndarray:
    """One unit vector per row from the contexts in ``texts``; rows never seen stay zero.

    Every task adds up a fixed-size table and sends it on in blocks, which are summed in parallel.
    """
    height = ROWS // BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, index = np.zeros((ROWS, WIDTH), np.float32), index_vectors()
        for batch in batches:
            for start, length in row_slices(batch.column(0), CHUNK_BYTES):
                add_contexts(sums, *token_rows(batch.column(0).slice(start, length)), index)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()),
                                          "sums": [sums[b * height:(b + 1) * height].tobytes() for b in range(BLOCKS)]})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.float32).astype(np.float64) for part in parts["sums"])
        return pa.table({"block": parts["block"][:1], "sums": [total.astype(np.float32).tobytes()]})

    schema = "block int, sums binary"
    tables = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    for part in tables:
        vectors[part.block * height:(part.block + 1) * height] = np.frombuffer(part.sums, np.float32).reshape(height, WIDTH)
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, size, out=np.zeros_like(vectors), where=size > 0)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: its averaged vectors, shares of distinct and of known tokens, and length on a log scale."""
    n = len(texts)
    rows, of = token_rows(texts)
    cells, counts = np.unique(of * ROWS + rows, return_counts=True)
    text, row = cells // ROWS, cells % ROWS
    firsts = np.searchsorted(text, np.arange(n + 1))
    total, distinct = np.bincount(of, minlength=n), np.diff(firsts)
    known = np.bincount(text, counts * vectors[row].any(1), n)

    def average(weights: np.ndarray, size: np.ndarray) -> np.ndarray:
        found = np.zeros((n, WIDTH), np.float32)
        if len(row):
            some = distinct > 0
            found[some] = np.add.reduceat(vectors[row] * weights[:, None], firsts[:-1][some], axis=0)
        return found / np.maximum(size, 1)[:, None]
    size = np.maximum(total, 1)
    return np.c_[average(counts.astype(np.float32), total), average(np.ones(len(row), np.float32), distinct),
                 distinct / size, known / size, np.log1p(total) / 10]


@dataclass
class QualityModel:
    """Word vectors, the scaling of the pooled features, and the network's layers."""

    vectors: np.ndarray
    middle: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.tanh((features - self.middle) / self.spread @ first + first_bias) @ second + second_bias

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(pool(texts, self.vectors)) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(features: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
    """Two layers fitted by Adam on shuffled batches, with weight decay."""
    rng = np.random.default_rng(2)
    width = features.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(ROUNDS):
        order = rng.permutation(len(good))
        for start in range(0, len(order), BATCH):
            x, y = features[order[start:start + BATCH]], good[order[start:start + BATCH]]
            hidden = np.tanh(x @ layers[0] + layers[1])
            error = (sigmoid(hidden @ layers[2] + layers[3]) - y) / len(y)
            back = error[:, None] * layers[2] * (1 - hidden ** 2)
            slopes = [x.T @ back + DECAY * layers[0], back.sum(0), hidden.T @ error + DECAY * layers[2], error.sum(keepdims=True)]
            step += 1
            for w, m, s, g in zip(layers, mean, square, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, good: np.ndarray) -> float:
    """The divisor of the logits under which ``good`` is likeliest."""
    tried = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(good > 0, -1, 1) * logits / t)) for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labels: DataFrame, chosen: Column, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks good (1) or bad (0) and that ``chosen`` admits.

    A fifth of them only sets the temperature.
    """
    picked = (labels.where(F.col("quality").isin(0, 1) & chosen).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "quality")
                     .repartition(docs.sparkSession.sparkContext.defaultParallelism), "labelled-texts")
    vectors = word_vectors(sample)

    def make():
        return lambda texts: [list(pool(texts, vectors))]
    rows = (add_columns(sample, "text", make, "features array<double>", CHUNK_BYTES)
            .select("features", "quality", F.xxhash64("doc_id").alias("name")).collect())
    rows.sort(key=lambda r: r.name)
    features, good = np.array([r.features for r in rows]).reshape(-1, 2 * WIDTH + 3), np.array([r.quality for r in rows], float)
    if len(set(good)) < 2:
        share = good.mean() if len(good) else 0.5
        width = features.shape[1]
        return QualityModel(vectors, np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([60 * share - 30])])
    middle, spread = features.mean(0), features.std(0) + 1e-3
    scaled = (features - middle) / spread
    held = np.arange(len(good)) % 5 == 0
    model = QualityModel(vectors, middle, spread, train_network(scaled[~held], good[~held]))
    model.temperature = fit_temperature(model.logits(features[held]), good[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality``, the probability that the text is good."""
    def make():
        return lambda texts: [model.score(texts)]
    return add_columns(docs, text, make, "quality double", CHUNK_BYTES)


def document_quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: its score, learned without the held-out fifth, and whether it reaches ``threshold``."""
    model = fit_quality(docs, labels, ~held_out(0))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(0).alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= threshold).cast("int").alias("predicted"))
