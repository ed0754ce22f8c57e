"""Row numbering within groups that never gathers a very large group into one task.

A plain ``row_number().over(Window.partitionBy(k))`` sorts every row of a key
in a single task; when one campaign, rep or channel holds a third of the rows,
that task holds a third of the data. ``number_rows`` therefore stores the rows
once (below the session's ``spark.checkpoint.dir``) and counts the groups.
Groups that fit a task's share of the rows are numbered by that plain window.
The few larger ones, fewer than there are partitions, are range-partitioned on
(keys, order) and so spread over many tasks: each numbers its rows locally and
adds the count of the same key's rows in earlier partitions. Either way a row
is shuffled once.

``top_rows`` is for literal limits: Spark pushes a per-task limit below the
shuffle (``WindowGroupLimit``), so each key ships at most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.session import written

_PID = "_rank_pid"
_MID = "_rank_mid"
_FIRST = "_rank_first"
_BEFORE = "_rank_before"

# A group of so few rows is numbered in one task, however small a task's share is.
SMALL_GROUP = 1_000


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group in ``order``.

    Ties in ``order`` are numbered arbitrarily. NULL group keys form their own group.
    """
    by = list(by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not by:
        return _number_spread(df, by, order, name, n)
    rows = written(df, "rows-to-number")
    share = max(rows.count() // n, SMALL_GROUP)
    large = written(rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_rank_n"))
                    .where(F.col("_rank_n") > share).select(*by), "large-groups")
    number = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
    if large.isEmpty():
        return rows.withColumn(name, number)
    # Fewer than n groups can hold more than an n-th of the rows.
    is_large = reduce(and_, [rows[c].eqNullSafe(large[c]) for c in by])
    small = rows.join(F.broadcast(large), is_large, "left_anti").withColumn(name, number)
    return small.unionByName(_number_spread(rows.join(F.broadcast(large), is_large, "left_semi"), by, order, name, n))


def _number_spread(df: DataFrame, by: list[str], order: Sequence[Column], name: str, n: int) -> DataFrame:
    """``number_rows`` for at most ``n`` groups, each spread over as many of ``n`` partitions as its rows fill."""
    sort = [F.col(c).asc_nulls_first() for c in by] + list(order)
    ranged = (df.repartitionByRange(n, *sort)
              .sortWithinPartitions(*sort)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    # The chunk counts and the rows below both read these partitions, and range bounds
    # come from a sample of the input: two separate evaluations could place a row in
    # different partitions. The numbered partitions are therefore written once to the
    # checkpoint folder, and both reads see the same rows in the same places.
    ranged = ranged.checkpoint(eager=True)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    if by:
        before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (ranged.groupBy(*by, _PID)
              .agg(F.min(_MID).alias(_FIRST), F.count(F.lit(1)).alias("_rank_n"))
              .withColumn(_BEFORE, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)))
              .drop("_rank_n"))
    chunk_cols = [F.col(f"c.{c}").alias(f"_rank_key_{i}") for i, c in enumerate(by)]
    chunks = chunks.alias("c").select(*chunk_cols, F.col(f"c.{_PID}").alias("_rank_cpid"),
                                      F.col(f"c.{_FIRST}"), F.col(f"c.{_BEFORE}"))
    cond = F.col(_PID) == F.col("_rank_cpid")
    for i, c in enumerate(by):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rank_key_{i}"))
    # A partition adds at most one chunk to those of the groups: fewer than 2 n rows at any data size.
    joined = ranged.join(F.broadcast(chunks), cond, "inner")
    out = joined.withColumn(name, (F.col(_MID) - F.col(_FIRST) + 1 + F.col(_BEFORE)).cast("bigint"))
    drop = [_PID, _MID, _FIRST, _BEFORE, "_rank_cpid"] + [f"_rank_key_{i}" for i in range(len(by))]
    return out.drop(*drop)


def top_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str,
             limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per group, numbered from 1 in ``name``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= limit)


# Largest cut gathered through a top-k into one task; larger cuts are numbered distributed.
SMALL_CUT = 200_000


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str,
               small_cut: int = SMALL_CUT) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in ``name``.

    Up to ``small_cut`` rows, each task keeps its own top ``n`` and only those
    are merged and numbered in one task (a bounded gather). Beyond it, rows
    are numbered with ``number_rows`` and filtered, so no task holds the cut.
    """
    if n <= 0:
        return df.where(F.lit(False)).withColumn(name, F.lit(None).cast("bigint"))
    if n <= small_cut:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return number_rows(df, [], order, name).where(F.col(name) <= n)
