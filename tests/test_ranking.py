from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cairnflow.functions import ranking
from cairnflow.functions.ranking import first_rows, number_rows


def _data(spark):
    # one hot key with most rows, a few small keys, a NULL key, and repeated order values
    return spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 == 9, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 3).cast("string"))).alias("key"),
        (F.col("id") % 97).alias("v"), F.col("id"))


def test_number_rows_equals_row_number(spark):
    df = _data(spark)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = number_rows(df, ["key"], order, "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order)).cast("bigint"))
    assert got.count() == df.count()
    assert got.select("key", "id", "n").exceptAll(want.select("key", "id", "n")).count() == 0


def test_number_rows_global_and_ties(spark):
    df = _data(spark)
    got = number_rows(df, [], [F.col("v").asc()], "n", partitions=5)
    assert sorted(r.n for r in got.select("n").collect()) == list(range(1, 5001))
    bad = got.alias("a").join(got.alias("b"), F.col("a.n") < F.col("b.n")).where(F.col("a.v") > F.col("b.v"))
    assert bad.limit(1).count() == 0


def test_first_rows_paths_agree(spark):
    df = _data(spark)
    order = [F.col("v").asc(), F.col("id").asc()]
    small = first_rows(df, order, 123, "r")
    large = first_rows(df, order, 123, "r", small_cut=10)
    assert small.count() == large.count() == 123
    assert small.select("id", "r").exceptAll(large.select("id", "r")).count() == 0
    assert first_rows(df, order, 0, "r").count() == 0


def test_number_rows_is_a_permutation_after_a_shuffle(spark):
    # Input arriving from a shuffle reaches the range partitioner in a varying order, and a
    # wide column makes the chunk counts read fewer columns than the rows: both reads must
    # still place every row in the same partition.
    df = (spark.range(0, 60000).repartition(9, "id")
          .select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("key"),
                  (F.col("id") % 1000).alias("v"), F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("wide")))
    for _ in range(2):
        rows = number_rows(df, ["key"], [F.col("v").desc()], "n", partitions=6).collect()
        assert len(rows) == 60000
        ranks = {}
        for r in rows:
            ranks.setdefault(r.key, []).append((r.n, -r.v))
        for key, pairs in ranks.items():
            pairs.sort()
            assert [n for n, _ in pairs] == list(range(1, len(pairs) + 1)), key
            assert [v for _, v in pairs] == sorted(v for _, v in pairs), key


@pytest.mark.parametrize("small_group", [100, 10_000], ids=["some groups spread", "all groups small"])
def test_number_rows_shuffles_no_rows_for_a_join(spark, monkeypatch, small_group):
    monkeypatch.setattr(ranking, "SMALL_GROUP", small_group)
    once = _data(spark).drop("id")
    df = once.unionByName(once.where("key IS NULL OR key = 'k1'")).withColumn("v", F.when(F.col("v") > 5, F.col("v")))
    order = [F.col("v").asc_nulls_last()]
    got = number_rows(df, ["key"], order, "n", partitions=7)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(*order)).cast("bigint"))
    assert got.schema["n"].dataType == want.schema["n"].dataType
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_number_rows_of_no_rows(spark):
    for by in ([], ["key"]):
        got = number_rows(_data(spark).where("id < 0"), by, [F.col("v").asc()], "n")
        assert got.columns == ["key", "v", "id", "n"] and got.count() == 0
