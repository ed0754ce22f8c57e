"""Look back along a key's rows in order without gathering a key into one task.

A plain ``lag`` over a key sorts all its rows in one task. Here a key's rows are cut into chunks by a
column that never falls along the order, such as the day. Each chunk is looked through by itself, and
its first row takes what the chunks before it hand on: one row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, by: str, chunk: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``, a struct of the row before's ``value``; NULL on a key's first row.

    ``by``, ``chunk`` and the ``order`` columns must not be NULL. ``df`` is read twice.
    """
    boxed = F.struct(F.col(value).alias(value))
    ends = df.groupBy(by, chunk).agg(F.max_by(boxed, F.struct(*order)).alias("_end"))
    before = ends.select(by, chunk, F.lag("_end").over(Window.partitionBy(by).orderBy(chunk)).alias("_handed_on"))
    own = F.lag(boxed).over(Window.partitionBy(by, chunk).orderBy(*order))
    return df.withColumn(name, own).join(before, [by, chunk]).withColumn(name, F.coalesce(name, "_handed_on")).drop("_handed_on")


def with_total_before(df: DataFrame, by: str, chunk: str, order: Sequence[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the key's earlier rows. The same rules hold."""
    sums = df.groupBy(by, chunk).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(by, chunk, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_handed_on"))
    own = F.sum(amount).over(Window.partitionBy(by, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn(name, own).join(before, [by, chunk]).withColumn(name, F.coalesce(name, F.lit(0)) + F.col("_handed_on")).drop("_handed_on")
