"""Source divergence against reference SQL, and its pointer sort against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from cairnflow.llm.source_divergence import SOURCE_DIVERGENCE_SQL, slices, sort_pointers, source_divergence, word_pointers
from tests.oracle import spark_rows


def reference(path: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{path}')")
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


def test_pointers_sort_like_words():
    rng = random.Random(3)
    words = ["".join(rng.choice("abé") for _ in range(rng.choice([1, 2, 7, 8, 9, 16, 17, 40]))) for _ in range(3000)]
    words += rng.choices(words, k=3000) + ["x" * 70_000] * 2
    texts = pa.array([" ".join(words[:10]), "", "123 !", *words[10:]])
    data, starts, lengths, rows = word_pointers(texts)
    order, fresh = sort_pointers(data, starts, lengths)
    assert slices(data, starts[order], lengths[order]).to_pylist() == sorted(words, key=str.encode)
    assert fresh.sum() == len(set(words)) and rows.max() == len(texts) - 1
    assert len(sort_pointers(*word_pointers(pa.array([""]))[:3])[0]) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}/documents.parquet"
    got = sorted(spark_rows(source_divergence(spark.read.parquet(path)))[1])
    assert got == reference(path) and got


def test_odd_rows(spark, scratch_dir):
    rows = [(None, None, None), ("Cat dog", "en", "a"), ("ΑΣ Straße", "en", None), ("", "fr", "a"), ("1 2", "fr", "b")]
    rows += [("Cat cat CAT é", "en", s) for s in "abc" for _ in range(5)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int")
    docs.write.parquet(f"{scratch_dir}/docs")
    got = sorted(spark_rows(source_divergence(docs))[1])
    assert got == reference(f"{scratch_dir}/docs/*.parquet")
    assert ("fr", "a", "pair", "b", 0, 1) in got
    assert source_divergence(docs.limit(0)).count() == 0
