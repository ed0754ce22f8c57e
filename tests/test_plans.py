"""Plan checks over every batch job: the physical plans stay JVM-side and partitioned.

No Python evaluation, no cartesian or nested-loop join, and no window without
a partition key unless its input is bounded: the top ``n`` of a cut, or the
one-row-per-partition chunk table of the distributed row numbering.
"""

from __future__ import annotations

import inspect

import pytest

FORBIDDEN = {"BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "FlatMapCoGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"}
PASS_THROUGH = {"Sort", "Project", "Filter", "RepartitionByExpression", "Repartition"}


def _children(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.initialPlan()]
    ch = node.children()
    return [ch.apply(i) for i in range(ch.size())]


def _bounded(node) -> bool:
    """Is this window input bounded by a cut (known maximum row count) or by the partition count?"""
    while True:
        if node.maxRows().isDefined():
            return True
        name = node.nodeName()
        if name == "Aggregate":
            return "_rank_pid" in node.output().toString()
        if name not in PASS_THROUGH or len(_children(node)) != 1:
            return False
        node = _children(node)[0]


def _forbidden(node, found):
    if node.nodeName() in FORBIDDEN:
        found.append(node.nodeName())
    for c in _children(node):
        _forbidden(c, found)
    return found


def _unbounded_windows(node, found):
    if node.nodeName() == "Window" and node.partitionSpec().size() == 0 and not _bounded(node.child()):
        found.append("unpartitioned Window over unbounded input")
    for c in _children(node):
        _unbounded_windows(c, found)
    return found


def test_checks_catch_bad_plans(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cairnflow.sources.tables import read_table
    df = read_table(spark, sf001, "people").select(F.col("record_id").alias("id"))
    ranked = df.withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_windows(ranked._jdf.queryExecution().optimizedPlan(), [])
    cut = df.orderBy("id").limit(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unbounded_windows(cut._jdf.queryExecution().optimizedPlan(), []) == []
    slow = df.select(F.udf(lambda x: x + "!", "string")("id"))
    assert _forbidden(slow._jdf.queryExecution().executedPlan(), []) == ["BatchEvalPython"]
