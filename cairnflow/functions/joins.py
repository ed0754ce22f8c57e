"""Broadcast a join side only behind a proven bound on its row count.

Adaptive execution measures a shuffle before it broadcasts, but by then the
large side's shuffle has already been written: a join of a few hundred
candidates per rep against the whole people table would still shuffle
people. Where a side is bounded by construction (a per-rep cut times the
number of reps, or a channel's headroom), the caller states that bound and
the side is broadcast when the bound is small enough; otherwise the planner
chooses the join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest proven row bound that is still broadcast (narrow rows of ids and a few fields).
BROADCAST_ROWS = 1_000_000


def broadcast_bounded(df: DataFrame, max_rows: int | None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows and ``max_rows <= limit``."""
    if max_rows is not None and 0 <= max_rows <= limit:
        return F.broadcast(df)
    return df


def restrict_to(df: DataFrame, key: str, keys: DataFrame, keys_col: str, max_keys: int | None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys[keys_col]`` (a semi join).

    With a small proven bound on ``keys`` the key list is broadcast, so the
    large ``df`` is filtered where it is read and never shuffled.
    """
    k = keys.select(F.col(keys_col).alias("_restrict_key")).where(F.col("_restrict_key").isNotNull()).distinct()
    k = broadcast_bounded(k, max_keys)
    return df.join(k, df[key] == k["_restrict_key"], "left_semi")


def materialize_bounded(df: DataFrame, max_rows: int | None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` written once to the checkpoint folder when it is proven small.

    A small side that several joins use (a key list and the rows themselves)
    would otherwise be computed once per use, each time scanning the large
    tables it came from. Past the limit it is returned unchanged.
    """
    if max_rows is not None and 0 <= max_rows <= limit:
        return df.checkpoint(eager=True)
    return df
