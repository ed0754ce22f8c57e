"""Classify toxic text by which of two zstandard dictionaries compresses it better.

One dictionary is trained on toxic text and one on ordinary text; both share the
words common to each. Toxic evidence is sparse, a few words in a hundred, and a
long window would drown it. So a window is one word, followed by a fixed carrier
that both dictionaries know, as zstandard finds no match in a block's last bytes.
The bytes that a word saves under the toxic dictionary are its level. How many words of
a text reach each level is calibrated to a probability on labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.llm.batches import add_columns
from cairnflow.session import written

PUNCTUATION = ".,!?;:#$%&*|"
WORD = re.compile(rb"[^\x20\x09-\x0D" + PUNCTUATION.encode() + rb"]{1,32}")
LEVELS = 5

# At most this many labelled texts are learned from, those with the lowest hash of their id.
MAX_LABELLED = 8_000
TOXIC_WORDS, SHARED_WORDS = 400, 1500
# A word belongs to toxic text if it is in at least this share of toxic texts and this many times likelier there.
MIN_SHARE, MIN_TEXTS, MIN_RATIO = 0.01, 3, 8
REMEMBERED = 200_000


@dataclass
class ToxicityModel:
    """Two dictionaries' contents and the weights that turn word levels into a probability."""

    toxic: list[bytes]
    ordinary: list[bytes]
    shared: list[bytes]
    weights: np.ndarray | None = None

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("compressors", "memory")}

    @cached_property
    def memory(self) -> dict[bytes, int]:
        return {}

    @cached_property
    def compressors(self):
        import zstandard as zstd

        def compressor(words: list[bytes]):
            content = b" ".join([b"", *self.shared, *words, b"        "])
            data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            settings = zstd.ZstdCompressionParameters(
                window_log=17, chain_log=16, hash_log=15, search_log=6, min_match=4, target_length=0,
                strategy=zstd.STRATEGY_LAZY2, format=zstd.FORMAT_ZSTD1_MAGICLESS,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            data.precompute_compress(compression_params=settings)
            return zstd.ZstdCompressor(dict_data=data, compression_params=settings).compress
        return compressor(self.ordinary), compressor(self.toxic)

    def level(self, word: bytes) -> int:
        window = b" " + word + b" " + b" ".join(self.shared[-8:]) + b" "
        ordinary, toxic = self.compressors
        return min(max(len(ordinary(window)) - len(toxic(window)), 0), LEVELS)

    def features(self, text: str | None) -> list[float]:
        words = set(WORD.findall((text or "").encode().lower()))
        memory = self.memory
        if len(memory) > REMEMBERED:
            memory.clear()
        for word in [w for w in words if w not in memory]:
            memory[word] = self.level(word)
        counts = Counter(map(memory.__getitem__, words))
        reached = [sum(counts[j] for j in range(i, LEVELS + 1)) for i in range(1, LEVELS + 1)]
        n = len(words) + 1
        return [1.0, math.log(n) / 5, *map(math.log1p, reached), *(min(1.0, 10 * r / n) for r in reached)]

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(np.array([self.features(t) for t in texts]) @ self.weights, -30, 30)))


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, features.T @ (toxic - p) - penalty * weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, chosen: Column, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks toxic (1) or not (0) and that ``chosen`` admits.

    Labels that are NULL are left out. Without labels of both kinds the model scores 0 everywhere.
    """
    picked = (labels.where(F.col("toxic").isin(0, 1) & chosen).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
                     .where(F.length("text") > 0).dropDuplicates(["text"]), "labelled-texts")
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return ToxicityModel([], [], [])
    gap = r"[\x20\x09-\x0D" + PUNCTUATION + "]+"
    words = (sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), gap))).alias("word"))
             .where((F.octet_length("word") > 0) & (F.octet_length("word") <= 32))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    words = written(words.where(F.col("bad") + F.col("good") >= MIN_TEXTS), "labelled-words")
    ratio = (F.col("bad") / totals[1]) / ((F.col("good") + 1) / totals[0])
    is_toxic = (F.col("bad") >= max(MIN_TEXTS, MIN_SHARE * totals[1])) & (ratio > MIN_RATIO)

    def top(rows: DataFrame, count: str, n: int) -> list[bytes]:
        return [r.word.encode() for r in rows.orderBy(F.desc(count), "word").limit(n).collect()][::-1]
    toxic = top(words.where(is_toxic), "bad", TOXIC_WORDS)
    ordinary = top(words.where(~is_toxic), "good", SHARED_WORDS + 2 * TOXIC_WORDS)
    shared, rest = ordinary[-SHARED_WORDS:], ordinary[:-SHARED_WORDS][::-1]
    # Equal sizes keep what both dictionaries know at about the same distance.
    size, filler = sum(map(len, toxic)), []
    while rest and size > 0:
        filler.append(rest.pop(0))
        size -= len(filler[-1])
    model = ToxicityModel(toxic, filler, shared)

    def make():
        return lambda texts: [[model.features(t) for t in texts.to_pylist()]]
    spread = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism * 2)
    rows = add_columns(spread, "text", make, "features array<double>").select("features", "toxic").collect()
    model.weights = fit_weights(np.array([r.features for r in rows]), np.array([r.toxic for r in rows], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1. NULL and empty texts are scored as texts without words."""
    def make():
        return lambda texts: [model.score(texts.to_pylist())]
    return add_columns(docs, text, make, "toxicity double")


def held_out(fold: int) -> Column:
    """Whether a document belongs to the fifth of all documents numbered ``fold``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == fold


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its score, learned without the held-out fifth, and the prediction."""
    model = fit_toxicity(docs, labels, ~held_out(0))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
