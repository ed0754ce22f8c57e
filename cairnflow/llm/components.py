"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.session import scratch, written

# Links that one task reduces at a time, some 100 MB while it works.
LINKS_PER_TASK = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node it reaches) for every node of the links that is not itself the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while len(a):
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while not np.array_equal(up := low[low], low):
            low = up
        apart = low[a] != low[b]
        a, b = a[apart], b[apart]
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[moved], nodes[low[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for batch in batches:
        parts.append((batch.column("a").to_numpy(), batch.column("b").to_numpy()))
        size += len(batch)
        if size > LINKS_PER_TASK:
            parts, size = [forest(*map(np.concatenate, zip(*parts)))], 0
    if parts:
        node, low = forest(*map(np.concatenate, zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], ["a", "b"])


def components(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(node, component) for every linked node of ``edges`` (a, b, both bigint); a component is named by its smallest node.

    Every task reduces its own links to a forest, in which each node has one
    parent, a root. The links left are then dealt to as few tasks as can hold
    them and reduced again; one task settles them. While there are more, all nodes are
    tied to the smallest neighbour, larger ones first, which shortens paths geometrically.
    """
    schema = "a bigint, b bigint"
    with scratch() as write:
        edges = write(edges.where("a != b").mapInArrow(_contract, schema), "links")
        while True:
            tasks = max(1, -(-edges.count() // links_per_task))
            edges = write(edges.coalesce(tasks).mapInArrow(_contract, schema), "links")
            if tasks == 1:
                break
            ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
            unsettled = (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                         .where("up > 1 or up = 1 and down = 1").limit(1))
            if not unsettled.take(1):
                break
            both = edges.union(edges.select("b", "a"))
            smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
            large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
            low = large.groupBy("a").agg(F.min("b").alias("low"))
            edges = write(large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
                            .where("a != b").distinct(), "links")
        roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
        return written(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots), "components")
