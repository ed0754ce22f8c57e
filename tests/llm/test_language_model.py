"""The language model's counts and plain scores against a plain-Python version."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairnflow.llm.maxent_lm import CLASSES, GROUPS, Groups, document_scores, group_scores, score_texts
from cairnflow.llm.word_hashes import mix


def plain_scores(rows):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for i, text in rows}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in own)
    total, space = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    return {i: (len(own), sum(counts[t] > 0 for t in own), total, round(sum(math.log10((counts[t] + 0.5) / space) for t in own), 6))
            for i, own in tokens.items()}


@pytest.mark.parametrize("partitions", [4, 400])
@pytest.mark.parametrize("source", ["odd", "equal", "empty"])
def test_counts_match_a_plain_version(spark, odd_dir, source, partitions):
    docs = {"odd": lambda: spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text"),
            "equal": lambda: spark.createDataFrame([(i, "Same words here") for i in range(12)], "doc_id int, text string"),
            "empty": lambda: spark.createDataFrame([(i, None if i % 2 else "") for i in range(4)], "doc_id int, text string")}[source]()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in document_scores(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == plain_scores([tuple(r) for r in docs.collect()])


def test_context_predicts_the_next_word(spark):
    """Word i is always followed by word 7 i + 1 of 101; only a model of context tells such texts from shuffled ones."""
    def chain(start: int, n: int = 60) -> list[str]:
        words = [start]
        for _ in range(n - 1):
            words.append((7 * words[-1] + 1) % 101)
        return [f"w{w}" for w in words]
    rows = [(i, True, " ".join(chain(i % 101))) for i in range(400)]
    for i in range(20):
        words = chain(3 * i + 1, 50)
        rows += [(1000 + i, False, " ".join(words)), (2000 + i, False, " ".join(random.Random(i).sample(words, len(words))))]
    scored = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id int, learn boolean, text string"), F.col("learn")).collect()}
    for i in range(20):
        right, wrong = scored[1000 + i], scored[2000 + i]
        assert right.base_score == pytest.approx(wrong.base_score)
        assert right.score > right.base_score + 20 and right.score > wrong.score + 20


def test_probabilities_of_all_next_words_sum_to_one():
    words = mix(np.arange(1, 3001, dtype=np.uint64))
    counts = np.arange(1, 3001)[::-1]
    frequent = np.sort(words[:GROUPS])
    known = Groups(frequent, np.zeros(GROUPS))
    known.mass += np.bincount(known.of(words), counts + 0.5, GROUPS)
    weights = np.random.default_rng(0).normal(size=(1 << 12, CLASSES)).astype(np.float32)
    texts = np.stack([np.full(3000, words[5]), words], 1).ravel()
    gain = group_scores(weights, known, texts, np.arange(0, 6001, 2))[1::2]
    assert (10 ** gain * (counts + 0.5)).sum() / (counts + 0.5).sum() == pytest.approx(1, abs=1e-4)
