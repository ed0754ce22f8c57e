"""Connected groups of a graph, however long its chains, by joins and small aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the group's smallest node.

    Each round hangs nodes below smaller neighbours, first the larger neighbours of every node and
    then the smaller ones, until only stars are left. Chains halve, so rounds grow with the logarithm
    of the longest. No node's neighbours are ever gathered: a round is an aggregate and a join. Every
    round is kept in the checkpoint folder.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("_m"))
        lower = links.join(least, "a")
        links = (least.select("a", F.col("_m").alias("b")).union(lower.where("b != _m").select(F.col("b").alias("a"), F.col("_m").alias("b")))
                 .distinct().checkpoint())
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
