"""Group documents whose word shingles overlap, exactly and without comparing all pairs.

1. One pass reduces each text to its set of shingle hashes, names the set by a hash
   of its own (so exact copies are one node), and counts shingles in a table of bounded size.
2. Sorted by hash, each shingle of a set makes a pair with the next one. Two sets of Jaccard
   similarity t share at least (2 t - 1) n of their n pairs, since a shingle that only one of them
   holds breaks two pairs of its own set and one of the other. So they share one among the first
   n - ceil((2 t - 1) n) + 1 of either, in any common order. Texts with a few phrases in common, of which
   a large corpus is full, hardly ever share a pair. Pairs with a rare shingle go first, so a passage that many
   documents quote brings nobody together. Each task already ties its nodes that share such a
   pair, so a pair sends one row per task however many documents hold it.
3. The connected families of that relation hold every similar pair. A signature tree
   links the sets of each family. Large families are split into blocks of bounded size;
   what the blocks leave apart is then compared across them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cairnflow.llm.batches import CHUNK_BYTES, broadcast_up_to, release_memory, row_slices
from cairnflow.llm.components import components
from cairnflow.llm.signature_tree import link_sets
from cairnflow.llm.word_hashes import ODD_1, mix, shingle_sets
from cairnflow.session import scratch, written

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Sets compared in one task.
BLOCK = 1000
# Counters of how common shingles are, half a byte each: the bits that the count needs, up to 15. Shingles
# share them by hash: with more of them the order gets coarser; any order gives the same result, only more work.
COUNTERS, RANGES = 1 << 26, 64
COUNTED_AT_ONCE = 500_000
FILTER_WORDS = 1 << 20
# Pairs gathered before a task sorts and combines them, and about how many are then combined in one bucket.
GATHERED, BUCKETED = 400_000, 2_000_000

# Up to so many names of documents, every task holds them all, and texts need not be moved to meet them.
NAMES_AT_HAND = 1_000_000


def node_of(tokens: np.ndarray) -> int:
    """A set's own 64-bit name."""
    parts = np.array([np.bitwise_xor.reduce(mix(tokens)), tokens.sum(), len(tokens)], np.uint64)
    return int(mix(parts[:1] + parts[1:2] * ODD_1 + parts[2:])[0].view(np.int64))


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of equal values in a sorted array."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    return starts, np.diff(np.r_[starts, len(values)])


def stars(tokens: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct token with its smallest node, and the (node, smallest node) pairs that the tokens tie."""
    order = np.lexsort((nodes, tokens))
    tokens, nodes = tokens[order], nodes[order]
    starts, lengths = runs_of(tokens)
    hubs = np.repeat(nodes[starts], lengths)
    tied = nodes != hubs
    a, b = nodes[tied], hubs[tied]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    fresh = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)]
    return tokens[starts], nodes[starts], np.stack([a[fresh], b[fresh]], 1)


def pack_tokens(tokens: np.ndarray) -> np.ndarray:
    """The upper 48 bits of each hash as a row of six bytes, to move less; two shingles rarely agree in so many."""
    return (tokens >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]


def unpack_tokens(packed: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(packed), 8), np.uint8)
    whole[:, :6] = packed
    return whole.view(np.uint64).ravel()


def _sets(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start, length in row_slices(batch.column(column), CHUNK_BYTES // 4):
            part = batch.slice(start, length)
            yield part, shingle_sets(part.column(column), SHINGLE_WORDS)
    release_memory()


def pack_gaps(cells: np.ndarray) -> bytes:
    """Sorted distinct numbers as the gaps between them, one byte each; 255 carries on."""
    gaps = np.diff(cells, prepend=0)
    ends = np.cumsum(gaps // 255 + 1) - 1
    out = np.full(ends[-1] + 1, 255, np.uint8)
    out[ends] = gaps % 255
    return out.tobytes()


def unpack_gaps(packed: bytes) -> np.ndarray:
    gaps = np.frombuffer(packed, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps < 255]


def name_sets(docs: DataFrame, text: str) -> DataFrame:
    """The other columns of ``docs`` as ``_doc``, with ``node`` and ``n_shingles``; and rows of
    ``part`` and ``cells`` that tell which counters the shingles of some documents raise."""
    docs = docs.select(F.struct(F.lit(True).alias("_"), *[c for c in docs.columns if c != text]).alias("_doc"), F.col(text).alias("_text"))
    schema = StructType([StructField("_doc", docs.schema["_doc"].dataType), *StructType.fromDDL("node bigint, n_shingles bigint, part int, cells binary")])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(schema["_doc"].dataType)

        def raised(gathered: list[np.ndarray]) -> pa.RecordBatch:
            cells = np.unique(np.concatenate(gathered) % np.uint64(COUNTERS)).astype(np.int64)
            cuts = np.searchsorted(cells, np.arange(RANGES + 1) * (COUNTERS // RANGES))
            parts = [i for i in range(RANGES) if cuts[i] < cuts[i + 1]]
            packed = [pack_gaps(cells[cuts[i]:cuts[i + 1]] - i * (COUNTERS // RANGES)) for i in parts]
            none = pa.nulls(len(parts), pa.int64())
            return pa.RecordBatch.from_arrays([pa.nulls(len(parts), kind), none, none, pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], schema.names)
        gathered, size = [], 0
        for part, sets in _sets(batches, "_text"):
            yield pa.RecordBatch.from_arrays([part.column("_doc"), pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                                              pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int32()),
                                              pa.nulls(len(sets), pa.binary())], schema.names)
            for s in sets:
                gathered.append(s)
                size += len(s)
                if size > COUNTED_AT_ONCE:
                    yield raised(gathered)
                    gathered, size = [], 0
        if size:
            yield raised(gathered)
    return docs.mapInArrow(run, schema)


def count_shingles(named: DataFrame) -> np.ndarray:
    """The counters, two in a byte."""
    def add(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // RANGES, np.int32)
        for batch in batches:
            for cells in batch.column("cells"):
                total[unpack_gaps(cells.as_py())] += 1
        bits = np.minimum(np.frexp(total.astype(np.float32))[1], 15).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([keys[0].as_py()], pa.int32()), pa.array([(bits[::2] | bits[1::2] << 4).tobytes()], pa.binary())], ["part", "counts"])
    counted = named.where(F.col("part").isNotNull()).select("part", "cells").groupBy("part").applyInArrow(add, "part int, counts binary").toArrow()
    counters = np.zeros((RANGES, COUNTERS // RANGES // 2), np.uint8)
    for part, counts in zip(counted.column("part").to_pylist(), counted.column("counts")):
        counters[part] = np.frombuffer(counts.as_buffer(), np.uint8)
    return counters.ravel()


def commonness(tokens: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    cell = (tokens % np.uint64(COUNTERS)).astype(np.int64)
    return counters[cell >> 1] >> (4 * (cell & 1)).astype(np.uint8) & 15


def leading_pairs(tokens: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Hashes of the pairs of neighbours in a sorted set, of which similar sets share at least one."""
    common = commonness(tokens, counters)
    rank = np.minimum(common, np.roll(common, -1)).astype(np.uint64)
    pairs = rank << np.uint64(60) | mix(tokens * ODD_1 + np.roll(tokens, -1)) >> np.uint64(4)
    first = len(tokens) - -(-(2 * SIMILAR_PERCENT - 100) * len(tokens) // 100) + 1
    return np.partition(pairs, first - 1)[:first] if first < len(pairs) else pairs


def families(docs: DataFrame, text: str, counters: np.ndarray, buckets: int) -> DataFrame:
    """(node, component) of all sets that share a leading pair with another, directly or through others."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(counters)
    entry = np.dtype([("pair", "<u4"), ("node", "<i8")])

    def lead(batches):
        counters = shared.value

        def combined(pairs: list[np.ndarray], nodes: list[int]) -> Iterator[pa.RecordBatch]:
            if not pairs:
                return
            spread = np.repeat(np.array(nodes, np.int64), [len(p) for p in pairs])
            pair, hub, ties = stars(np.concatenate(pairs), spread)
            bucket = (pair % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            starts, lengths = runs_of(bucket[order])
            # Half of each hash does, as pairs only meet in their bucket: a chance match brings sets together that are then compared.
            packed = np.empty(len(pair), entry)
            packed["pair"], packed["node"] = (pair >> np.uint64(24)).astype(np.uint32)[order], hub[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[order][starts], pa.int32()), pa.array([packed[s:s + n].tobytes() for s, n in zip(starts, lengths)], pa.binary()),
                 pa.array([ties.tobytes(), *[None] * (len(starts) - 1)], pa.binary())], ["bucket", "entries", "ties"])

        pairs, nodes, size = [], [], 0
        for _, sets in _sets(batches, "_text"):
            for s in sets:
                if len(s):
                    pairs.append(leading_pairs(s, counters).copy())  # a view would keep all pairs
                    nodes.append(node_of(s))
                    size += len(pairs[-1])
            if size > GATHERED:
                yield from combined(pairs, nodes)
                pairs, nodes, size = [], [], 0
        yield from combined(pairs, nodes)
        pairs.clear()
        release_memory()

    def tie(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), entry)
        within = np.frombuffer(b"".join(table.column("ties").drop_null().to_pylist()), np.int64).reshape(-1, 2)
        ties = np.concatenate([stars(entries["pair"], entries["node"])[2], within])
        return pa.table({"a": ties[:, 0], "b": ties[:, 1]})

    with scratch() as write:
        led = docs.select(F.col(text).alias("_text")).mapInArrow(lead, "bucket int, entries binary, ties binary")
        ties = write(led.groupBy("bucket").applyInArrow(tie, "a bigint, b bigint"), "ties")
        shared.destroy()  # the ties are written, and each run's counters would stay in the driver's memory
        return components(ties)


def member_sets(docs: DataFrame, text: str, members: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The columns of ``members`` and ``tokens``, one row per distinct set."""
    word = F.pmod(F.col("node"), F.lit(FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright("node", 40).bitwiseAND(F.lit(63)).cast("int"))
    # A filter of bounded size keeps most other sets from being shuffled; the join drops the rest.
    bits = members.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.uint64)
    table[bits.column("word").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        table = shared.value
        for _, sets in _sets(batches, "_text"):
            chosen = {}
            for s in sets:
                if len(s):
                    node = node_of(s)
                    if int(table[node % FILTER_WORDS]) >> (node >> 40 & 63) & 1:
                        chosen[node] = pack_tokens(s).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(chosen), pa.int64()), pa.array(list(chosen.values()), pa.binary())], ["node", "tokens"])
    sets = docs.select(F.col(text).alias("_text")).mapInArrow(run, "node bigint, tokens binary")
    found = write(sets.join(members, "node").dropDuplicates(["node"]), "member-sets")
    shared.destroy()
    return found


def _link(sets: DataFrame, block: list[str]) -> DataFrame:
    """Links among the sets of each block. ``known`` marks sets already linked and ``asks`` those that still compare."""
    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        tokens = [unpack_tokens(np.frombuffer(t, np.uint8).reshape(-1, 6)) for t in table.column("tokens").to_pylist()]
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        found = link_sets(tokens, SIMILAR_PERCENT, table.column("known").to_numpy(), None if asks.all() else asks)
        return pa.table({"a": pa.array([nodes[i] for i, _ in found], pa.int64()), "b": pa.array([nodes[j] for _, j in found], pa.int64())})
    return sets.select(*block, "node", "tokens", "known", "asks").groupBy(*block).applyInArrow(link, "a bigint, b bigint")


def linked_sets(sets: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links that connect all similar sets of each family, whose number of sets is ``size``."""
    total = sets.agg(F.count_if(F.col("size") <= BLOCK), F.max("size")).first()
    alone = sets.withColumns({"known": F.col("node"), "asks": F.lit(True)})
    small = alone.where(F.col("size") <= BLOCK).withColumn("block", F.pmod(F.xxhash64("component"), F.lit(-(-(total[0] or 1) // BLOCK))))
    links = _link(small, ["block"])
    if (total[1] or 0) <= BLOCK:
        return links

    # Blocks of large families are linked first, then one set of each group that results.
    large = alone.where(F.col("size") > BLOCK).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    large = write(large.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))), "large-families")
    found = write(_link(large, ["component", "block"]), "links")

    def grouped(found: DataFrame) -> DataFrame:
        group = components(found).select("node", F.col("component").alias("group"))
        return large.drop("known").join(group, "node", "left").withColumn("known", F.coalesce("group", "node")).drop("group")
    heads = grouped(found).where(F.col("node") == F.col("known"))
    found = write(found.union(_link(heads.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))), ["component", "block"])), "links")
    # Sets outside their family's largest group may still be linked to any block, so they visit all.
    groups = write(grouped(found), "linked-families")
    largest = groups.groupBy("component", "known").count().groupBy("component").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    apart = groups.join(largest, "component").where(F.col("known") != F.col("largest")).drop("largest")
    apart = apart.withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), F.lit(1 << 30)))
    counts = apart.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    apart = apart.join(counts, "component").withColumn("part", F.col("part") % F.col("parts"))
    guests = apart.withColumn("host", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True))
    hosts = (groups.join(counts, "component").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"host": F.col("block").cast("int"), "asks": F.lit(False)}))
    columns = ["component", "host", "part", "node", "tokens", "known", "asks"]
    visits = guests.select(columns).unionByName(hosts.select(columns))
    return links.union(found).union(_link(visits, ["component", "host", "part"]))


def group_similar(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``group``: equal for documents that similar documents connect, else NULL.

    Texts are compared by their sets of five-word shingles, A-Z lower-cased; a
    shorter text is one shingle. NULL, empty and white texts have no shingles and
    no group. Repeated rows fall in one group. The text stays behind and other columns pass through.
    """
    docs = docs.drop("n_shingles", "group")
    with scratch() as write:
        counted = write(name_sets(docs, text), "counted-shingles")
        counters = count_shingles(counted)
        named = written(counted.where(F.col("_doc").isNotNull()).drop("part", "cells"), "shingle-sets")
    leading = (named.agg(F.sum("n_shingles")).first()[0] or 0) * 2 * (100 - SIMILAR_PERCENT) // 100
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), leading // BUCKETED)
    members = families(docs, text, counters, buckets)
    members = members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component")
    with scratch() as write:
        groups = components(linked_sets(member_sets(docs, text, write(members, "members"), write), write))
    return named.join(groups, "node", "left").select("_doc.*", "n_shingles", F.coalesce("component", "node").alias("group")).drop("_")


def keep_one(docs: DataFrame, order: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, that with the smallest ``order``; documents without shingles all stay."""
    # Rows are named by content, so the documents themselves are neither copied nor numbered.
    named = docs.withColumn("_name", F.xxhash64(order, text))
    with scratch() as write:
        groups = write(group_similar(named.select("_name", F.col(order).alias("_order"), text), text), "document-groups").where(F.col("group").isNotNull())
        first = groups.groupBy("group").agg(F.min(F.struct("_order", "_name"))["_name"].alias("_first"))
        dropped = written(groups.join(first, "group").where("_name != _first").select("_name").distinct(), "dropped-copies")
        repeated = written(groups.groupBy("_name").count().where("count > 1").select("_name").join(dropped, "_name", "left_anti"), "repeated-rows")
    kept = named.join(broadcast_up_to(dropped, NAMES_AT_HAND), "_name", "left_anti")
    if repeated.take(1):
        repeated = broadcast_up_to(repeated, NAMES_AT_HAND)
        once = kept.join(repeated, "_name", "left_semi")
        # Of equal names any one row stays; the rows themselves may hold types that cannot be compared.
        once = once.groupBy("_name").agg(F.first(F.struct(*docs.columns)).alias("_row")).select("_name", "_row.*")
        kept = kept.join(repeated, "_name", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def document_groups(docs: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set and the smallest doc_id that similar documents connect it to."""
    grouped = written(group_similar(docs.select("doc_id", "text")), "document-groups")
    lowest = grouped.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("lowest"))
    return grouped.join(lowest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
