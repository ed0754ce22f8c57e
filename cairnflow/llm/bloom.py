"""A blocked Bloom filter as a table: one 64-bit word per block, small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY, ROOM_PER_KEY = 4, 12
# At most this many words, about 50 MB in a task. A list that needs more lets more false positives
# through; whoever uses the filter removes those by an exact join anyway.
MAX_BLOCKS = 1 << 20


def _mask(key: Column) -> Column:
    """A few bits of one 64-bit word, drawn from a second hash of the key."""
    second = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        bit = F.shiftright(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    return mask


def blocks_for(keys: int) -> int:
    """How many words a filter of ``keys`` keys takes."""
    return min(max(keys * ROOM_PER_KEY // 64, 64), MAX_BLOCKS)


def keep_possible(rows: DataFrame, key: Column, listed: DataFrame, listed_key: str, always: Column | None = None) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``listed``, or that ``always`` admits: all true hits and a few others.

    ``listed`` is read twice, once to size the filter, so it should be a written table.
    """
    blocks = blocks_for(listed.count())

    def block(k: Column) -> Column:
        return F.pmod(F.xxhash64(k), F.lit(blocks)).cast("int")
    words = F.broadcast(listed.groupBy(block(F.col(listed_key)).alias("_block")).agg(F.bit_or(_mask(F.col(listed_key))).alias("_bits")))
    hit = F.col("_bits").bitwiseAND(_mask(key)) == _mask(key)
    if always is None:
        return rows.join(words, (block(key) == F.col("_block")) & hit).drop("_block", "_bits")
    return rows.join(words, block(key) == F.col("_block"), "left").where(always | hit).drop("_block", "_bits")
