from __future__ import annotations

from cairnflow.functions.joins import broadcast_bounded, restrict_to
from cairnflow.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_bound(spark, sf001):
    people = read_table(spark, sf001, "people").select("record_id", "email")
    few = people.orderBy("record_id").limit(5).select("record_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = broadcast_bounded(few, 5).join(people, "record_id")
        beyond = broadcast_bounded(few, 10, limit=5).join(people, "record_id")
        unknown = broadcast_bounded(few, None).join(people, "record_id")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert "BroadcastHashJoin" not in _plan(unknown)
        assert within.count() == beyond.count() == unknown.count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_restrict_to_is_a_semi_join(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "key string")
    for bound in (4, None):
        got = sorted(r.v for r in restrict_to(df, "k", keys, "key", bound).collect())
        assert got == [1, 2]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(restrict_to(df, "k", keys, "key", 4))
        assert "BroadcastHashJoin" not in _plan(restrict_to(df, "k", keys, "key", None))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
