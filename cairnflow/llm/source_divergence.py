"""Audit how the words of each source differ from those of its language and of every other source.

Words are counted by sorting pointers, not by building a string for each word: a shard's
texts lie in one Arrow buffer, a pointer marks each word's start, and the pointers are sorted eight
bytes at a time, where only runs that are still equal are sorted on. Each run of equal words
then yields its occurrences and its documents per source. Spark adds up the shards.

Defined results: NULL text, language and source count as ''. A source without words is
compared like any other. Rows are documents, also where their ids are NULL or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnflow.llm.batches import row_slices
from cairnflow.llm.word_hashes import LOWER
from cairnflow.session import written

MIN_DOCS, TOP_TERMS, UNIT = 10, 10, 1_000_000_000
SHARD_BYTES = 8 << 20
# Counts compared at a time: terms times sources. Small blocks spread one large language over many tasks.
MATRIX_CELLS = 1 << 16

# Letters: A to Z in either case, and every character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

COUNTS_SCHEMA = "lang string, source string, term string, docs bigint, n bigint"
PAIRS_SCHEMA = "lang string, source string, item string, value bigint"


def word_pointers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes with A-Z lower-cased and eight spare zeros, start of each word, its length, its text's number)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    base, size = offsets[0], int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:-8] = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[base:base + size]]
    solid = np.zeros(size + 2, bool)
    solid[1:-1] = LETTER[data[:size]]
    cuts = np.zeros(size + 1, bool)
    cuts[offsets - base] = True  # a word never reaches into the next text
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cuts))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cuts))
    return data, starts, ends - starts, np.searchsorted(offsets - base, starts, "right") - 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order that sorts the words, whether each word in that order differs from the one before).

    Equal words keep the order of their pointers.
    """
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    def keys(rows: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[rows] - depth, 0, 8)
        part = eight[np.minimum(starts[rows] + depth, len(eight) - 1)].astype(np.uint64)
        spare = (8 - left).astype(np.uint64) * np.uint64(8)
        return np.where(left > 0, part >> np.minimum(spare, np.uint64(63)) << np.minimum(spare, np.uint64(63)), np.uint64(0))

    first = keys(np.arange(len(starts)), 0)
    order = np.argsort(first, kind="stable")
    first = first[order]
    fresh = np.r_[True, first[1:] != first[:-1]][:len(starts)]
    depth, places = 8, np.arange(len(starts))
    while len(places):
        # go on with the runs in which a word has more bytes
        runs = np.cumsum(fresh[places])
        longer = np.zeros(runs[-1] + 1, bool)
        longer[runs[lengths[order[places]] > depth]] = True
        keep = longer[runs]
        places, runs = places[keep], runs[keep]
        key = keys(order[places], depth)
        new = np.lexsort((key, runs))
        order[places], key = order[places][new], key[new]
        fresh[places[1:]] |= (key[1:] != key[:-1]) & (runs[1:] == runs[:-1])
        depth += 8
    return order, fresh


def slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes at each pointer as an Arrow string array."""
    offsets = np.r_[0, np.cumsum(lengths)]
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at].tobytes()))


def count_shard(texts: pa.Array, groups: np.ndarray, n_groups: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, documents, occurrences) of the words of ``texts``, whose groups are numbered."""
    data, starts, lengths, rows = word_pointers(texts)
    order, fresh = sort_pointers(data, starts, lengths)
    run, row = np.cumsum(fresh) - 1, rows[order]
    new_document = fresh | np.r_[True, row[1:] != row[:-1]][:len(row)]
    cell, place = np.unique(run * n_groups + groups[row], return_inverse=True)
    docs, n = np.bincount(place, new_document, len(cell)), np.bincount(place, minlength=len(cell))
    first = order[fresh][cell // n_groups]
    return slices(data, starts[first], lengths[first]), cell % n_groups, docs.astype(np.int64), n.astype(np.int64)


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: in how many documents it is, and how often.

    Each source also has a row with the term '' and no counts, so that none is lost for want of words.
    """
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in row_slices(batch.column("text"), SHARD_BYTES):
                part = batch.slice(start, length)
                lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
                width = len(source.dictionary)
                pairs, groups = np.unique(np.asarray(lang.indices, np.int64) * width + np.asarray(source.indices), return_inverse=True)
                terms, of, in_docs, n = count_shard(part.column("text"), groups, len(pairs))
                empty = np.arange(len(pairs))
                of = pairs[np.r_[of, empty]]
                none = np.zeros(len(pairs), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(of // width)), source.dictionary.take(pa.array(of % width)),
                     pa.concat_arrays([terms, pa.array([""] * len(pairs))]),
                     pa.array(np.r_[in_docs, none]), pa.array(np.r_[n, none])], ["lang", "source", "term", "docs", "n"])
    return (filled.mapInArrow(run, COUNTS_SCHEMA).groupBy("lang", "source", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))


def share(count: str, total: str, terms: str) -> Column:
    """A smoothed share of ``total`` in billionths, at least 1, in whole numbers of any size."""
    return F.expr(f"1 + ({UNIT} * (cast({count} as decimal(20, 0)) + 2)) div (cast({total} as decimal(20, 0)) + 2 * {terms})")


def _compare_sources(groups: pa.Table, terms: pa.Table) -> pa.Table:
    """The summed divergence of every two sources over one block of terms."""
    names = groups["source"].combine_chunks()
    rare = np.asarray(groups["absent"].fill_null(0), np.int64)
    term, column = terms["term"].combine_chunks().dictionary_encode(), np.asarray(pc.index_in(terms["source"], names), np.int64)
    shares = np.tile(rare, (len(term.dictionary), 1))
    shares[np.asarray(term.indices, np.int64), column] = np.asarray(terms["p"], np.int64)
    sums = [((shares - own) ** 2 // np.maximum(shares + own, 1)).sum(0) for own in (shares[:, [k]] for k in range(len(names)))]
    left, right = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": groups["lang"].combine_chunks().take(pa.array(left)), "source": names.take(pa.array(left)),
                     "item": names.take(pa.array(right)), "value": np.array(sums, np.int64).reshape(len(names), -1)[left, right]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its distance from each other source, and the terms that set it apart.

    Terms in at least ``min_docs`` documents of a language count. Part 'pair' has one row per
    other source, part 'term' the ``top_terms`` that are likelier in the source than in its
    language; value is the divergence, and rank orders the largest first, ties by item.
    """
    counts = written(term_counts(docs), "term-counts")
    terms = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    kept = written(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("v"), F.sum("n").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("v") * F.count(F.lit(1)).over(Window.partitionBy("lang")) / MATRIX_CELLS))
    groups = (counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["v", "total", "total_lang"])
              .withColumn("blocks", blocks.cast("int")).withColumn("absent", F.when(F.col("v") > 0, share("0", "total", "v"))))
    groups = written(groups, "source-totals")
    kept = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "v"))

    replicas = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    cells = kept.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"))
    pairs = (replicas.groupBy("lang", "block").cogroup(cells.groupBy("lang", "block")).applyInArrow(_compare_sources, PAIRS_SCHEMA)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))
    typical = (kept.withColumn("q", share("n_lang", "total_lang", "v")).where("p > q")
               .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"),
                       F.lit("term").alias("part")))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(
        typical.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


# Reference SQL (DuckDB) with the default limits.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT lang, source, doc, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
t AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
l AS (SELECT lang, count(*) AS v, sum(n) AS total FROM t GROUP BY ALL),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT w.lang, w.source, w.term, count(*) AS n FROM w SEMI JOIN t USING (lang, term) GROUP BY ALL),
m AS (
  SELECT g.lang, g.source, t.term, coalesce(c.n, 0) AS n, t.n AS n_lang, l.v, l.total AS total_lang,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
  FROM g JOIN t USING (lang) JOIN l USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (
  SELECT lang, source, term, n, CAST(1 + 1000000000 * (n + 2) // (total + 2 * v) AS HUGEINT) AS p,
         CAST(1 + 1000000000 * (n_lang + 2) // (total_lang + 2 * v) AS HUGEINT) AS q FROM m),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
             FROM p x JOIN p y USING (lang, term) GROUP BY ALL) s
    ON s.lang = a.lang AND s.source = a.source AND s.other = b.source),
terms AS (SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 10
"""
