"""Lists too large to send to every task: results stay the same and texts stay where they are."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cairnflow.llm import decontamination
from cairnflow.llm.bloom import MAX_BLOCKS, blocks_for, keep_possible


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def leaks(spark, folder):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontamination.document_leaks(docs, items)


@pytest.fixture()
def expected(spark, odd_dir):
    return sorted(map(tuple, leaks(spark, odd_dir).collect()), key=repr)


def test_leaks_without_broadcast(spark, odd_dir, expected, no_broadcast, capsys):
    found = leaks(spark, odd_dir)
    assert sorted(map(tuple, found.collect()), key=repr) == expected and any(r[-1] for r in expected)
    found.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput[^\n]*", capsys.readouterr().out)
    assert any("_near" in columns for columns in moved)
    assert not any("_words" in columns or "text" in columns for columns in moved)


def test_filter_keeps_all_hits_and_few_others(spark):
    listed = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    rows = spark.range(200_000).select("id", F.concat(F.lit("k"), "id").alias("word"))
    kept = [r.id for r in keep_possible(rows, F.col("word"), listed, "key").collect()]
    assert set(range(20_000)) <= set(kept) and len(kept) == len(set(kept)) < 20_000 + 0.1 * 180_000
    assert keep_possible(rows, F.col("word"), listed.limit(0), "key").count() == 0
    assert blocks_for(10**9) == MAX_BLOCKS
