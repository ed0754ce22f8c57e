"""A hashed maximum-entropy language model over words, with a class-factored softmax.

The probability of a word is that of its class in context, times that of its group
within the class in context, times its share of the group. Corpus counts make the groups: each
of the most frequent words has one that no other frequent word is in, and the rest are
dealt by hash. Both softmaxes start from the corpus shares and add hashed features of the
context: the word before, the pair before, and the word two places back with the one
between skipped. A word's share of its group has no context, so its maximum-entropy
solution is the smoothed corpus count. A word never seen keeps the plain count
model's probability, which makes everything sum to one.

Tasks train on their own documents, and each feature's weights are averaged by how often tasks met it.
Counts are merged by hash bucket: the most frequent words are known to every
task, and the rest are looked up where their bucket lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnflow.llm.batches import add_columns, row_slices
from cairnflow.llm.toxicity import held_out
from cairnflow.llm.word_hashes import ODD_1, ODD_2, hash_words
from cairnflow.session import written

CLASSES = 16  # and as many groups in each
GROUPS = CLASSES * CLASSES
# Rows of weights that hashed features share, for each known word; at most 8 MB in all, as every task holds them.
ROWS_PER_WORD, MIN_ROWS, MAX_ROWS = 8, 1 << 12, 1 << 17
PIECE = 64  # rows of weights that travel together
# A task learns from about this many words, so that the weights it sends stay well below the size of its texts.
TASK_TOKENS = 2_000_000
COMMON = 1 << 18  # words that every task knows, those with the highest counts
STEP = 0.8
BATCH = 1 << 12
SLICE_BYTES = 1 << 20
GATHERED = 4_000_000
TEXT_END = np.uint64(0x5EED0000)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by an end token, and where each text starts."""
    words, firsts = hash_words(texts)
    ends = np.arange(len(texts)) + firsts[1:]
    tokens = np.full(len(words) + len(texts), TEXT_END, np.uint64)
    own = np.ones(len(tokens), bool)
    own[ends] = False
    tokens[own] = words
    return tokens, np.r_[0, ends + 1]


def hashed_groups(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(40)).astype(np.int64) % GROUPS


@dataclass
class Groups:
    """The group of every word, and how much of the corpus each group holds."""

    frequent: np.ndarray  # sorted hashes; the place of each is its group
    mass: np.ndarray

    def of(self, tokens: np.ndarray) -> np.ndarray:
        groups = hashed_groups(tokens)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
            groups = np.where(self.frequent[at] == tokens, at, groups)
        return groups

    @cached_property
    def shares(self) -> np.ndarray:
        """Logarithms of the corpus shares: of the classes, then of the groups within each class."""
        mass = np.maximum(self.mass, 0.5).reshape(CLASSES, CLASSES)
        mass = np.vstack([mass.sum(1), mass])
        return np.log(mass / mass.sum(1, keepdims=True)).astype(np.float32)


def context_features(tokens: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    """A hash of each context feature of each token; what lies before a text counts as its start."""
    place = np.arange(len(tokens)) - np.repeat(firsts[:-1], np.diff(firsts))
    def back(n: int) -> np.ndarray:
        out = np.zeros(len(tokens), np.uint64)
        out[n:] = tokens[:-n] if n < len(tokens) else out[n:]
        return np.where(place >= n, out, np.uint64(0))
    one, two = back(1), back(2)
    return [one, one * ODD_1 + two * ODD_2, two * ODD_1]


def choices(features: list[np.ndarray], groups: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The two choices that lead to each token's group: (choice made, where it is made, rows of weights of its features)."""
    shift = np.uint64(65 - rows.bit_length())
    kinds, inner = np.divmod(groups, CLASSES)
    for chosen, node in ((kinds, np.zeros_like(kinds)), (inner, kinds + 1)):
        salt = node.astype(np.uint64) * ODD_2
        yield chosen, node, np.stack([((f + salt) * ODD_1) >> shift for f in features]).astype(np.uint32)


def choice_shares(weights: np.ndarray, priors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The softmax over the branches of each choice. Weights stay small, so no sum overflows."""
    sums = priors
    for row in rows:
        sums += weights.take(row, axis=0)
    # (1 + x / 1024) ** 1024, several times faster than the exponential; shares add up to one either way.
    sums *= np.float32(1 / 1024)
    sums += np.float32(1)
    for _ in range(10):
        np.square(sums, out=sums)
    sums /= (sums @ np.ones(CLASSES, np.float32))[:, None]
    return sums


def group_scores(weights: np.ndarray, known: Groups, tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """log10 of how much likelier each token's group is in its context than in the corpus."""
    groups, features = known.of(tokens), context_features(tokens, firsts)
    out = np.empty(len(tokens))
    for at in range(0, len(tokens), BATCH):
        some, gain = groups[at:at + BATCH], 0.0
        for chosen, node, rows in choices([f[at:at + BATCH] for f in features], some, len(weights)):
            gain = gain + np.log10(choice_shares(weights, known.shares.take(node, axis=0), rows)[np.arange(len(some)), chosen])
        out[at:at + BATCH] = gain
    mass = np.maximum(known.mass, 0.5)
    return out + np.log10(known.mass.sum() / mass)[groups] if known.mass.any() else np.zeros(len(tokens))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, length in row_slices(batch.column("_text"), SLICE_BYTES):
            yield batch.slice(start, length)


def count_words(texts: DataFrame, buckets: int) -> DataFrame:
    """(bucket, hashes, counts): the sorted distinct words of each bucket, packed."""
    def count(batches):
        def packed(gathered: list[np.ndarray]) -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(gathered), return_counts=True)
            bucket = ((words >> np.uint64(5)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            words, counts, bucket = words[order], counts[order], bucket[order]
            cuts = np.flatnonzero(np.r_[True, np.diff(bucket) > 0, True])
            return pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]]), pa.array([words[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                 pa.array([counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["bucket", "hashes", "counts"])
        gathered, size = [], 0
        for part in _slices(batches):
            gathered.append(tokens_of(part.column("_text"))[0])
            size += len(gathered[-1])
            if size > GATHERED:
                yield packed(gathered)
                gathered, size = [], 0
        if gathered:
            yield packed(gathered)

    def merge(table: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
        words, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place, weights=counts).astype(np.int64)
        return pa.table({"bucket": table.column("bucket")[:1], "hashes": pa.array([words.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary())})
    schema = "bucket int, hashes binary, counts binary"
    return texts.mapInArrow(count, schema).groupBy("bucket").applyInArrow(merge, schema)


def _corpus(words: DataFrame, buckets: int) -> tuple[int, int, Groups, np.ndarray, np.ndarray]:
    """All tokens, distinct words, the groups, and the most frequent words with their counts."""
    most = -(-COMMON // buckets)

    def summarise(batches):
        tokens, distinct, top, times = np.zeros(GROUPS), np.zeros(GROUPS), [], []
        for batch in batches:
            for hashes, counts in zip(batch.column("hashes").to_pylist(), batch.column("counts").to_pylist()):
                hashes, counts = np.frombuffer(hashes, np.uint64), np.frombuffer(counts, np.int64)
                groups = hashed_groups(hashes)
                tokens += np.bincount(groups, counts, GROUPS)
                distinct += np.bincount(groups, minlength=GROUPS)
                chosen = np.argsort(-counts, kind="stable")[:most]
                top.append(hashes[chosen])
                times.append(counts[chosen])
        if top:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                tokens, distinct, np.concatenate(top), np.concatenate(times))], ["tokens", "words", "top", "times"])
    table = words.mapInArrow(summarise, "tokens binary, words binary, top binary, times binary").toArrow()
    joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    tokens, distinct = (joined(name, np.float64).reshape(-1, GROUPS).sum(0) for name in ("tokens", "words"))
    top, times = joined("top", np.uint64), joined("times", np.int64)
    order = np.argsort(top)
    top, times = top[order], times[order]
    # The most frequent words move from the group of their hash to one of their own.
    chosen = np.sort(np.argsort(-times, kind="stable")[:GROUPS])
    mass = tokens + 0.5 * distinct
    np.subtract.at(mass, hashed_groups(top[chosen]), times[chosen] + 0.5)
    mass[:len(chosen)] += times[chosen] + 0.5
    return int(tokens.sum()), int(distinct.sum()), Groups(top[chosen], mass), top, times


def train_weights(texts: DataFrame, known: Groups, size: int, tasks: int) -> np.ndarray:
    """One pass of gradient updates over all texts: each task updates its own ``size`` rows, and what the ``tasks`` learned is averaged."""
    shared = texts.sparkSession.sparkContext.broadcast(known)
    pieces = size // PIECE

    def train(batches):
        known = shared.value
        weights, squares, met = np.zeros((size, CLASSES), np.float32), np.ones(size, np.float32), np.zeros(size, np.float32)
        for part in _slices(batches):
            tokens, firsts = tokens_of(part.column("_text"))
            groups, features = known.of(tokens), context_features(tokens, firsts)
            for at in range(0, len(tokens), BATCH):
                for chosen, node, rows in choices([f[at:at + BATCH] for f in features], groups[at:at + BATCH], size):
                    error = -choice_shares(weights, known.shares.take(node, axis=0), rows)
                    error[np.arange(len(chosen)), chosen] += 1
                    for row in rows:
                        order = np.argsort(row)
                        row = row[order]
                        cuts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                        slope, touched = np.add.reduceat(error[order], cuts, axis=0), row[cuts]
                        squares[touched] += np.einsum("ij,ij->i", slope, slope)
                        weights[touched] += STEP * slope / np.sqrt(squares[touched])[:, None]
                        met[touched] += np.diff(np.r_[cuts, len(row)])
        weights = weights.astype(np.float16)  # ample for an average
        used = np.flatnonzero(met.reshape(pieces, PIECE).any(1))
        for some in np.array_split(used, -(-len(used) // 256)) if len(used) else ():
            yield pa.RecordBatch.from_arrays([
                pa.array(some, pa.int32()), pa.array([weights[p * PIECE:(p + 1) * PIECE].tobytes() for p in some], pa.binary()),
                pa.array([met[p * PIECE:(p + 1) * PIECE].tobytes() for p in some], pa.binary())], ["piece", "learned", "met"])

    def average(batches):
        sums = {}  # this task's share of the pieces, whatever the number of tasks that trained
        for batch in batches:
            for piece, learned, met in zip(*(batch.column(i).to_pylist() for i in range(3))):
                total = sums.setdefault(piece, (np.zeros((PIECE, CLASSES), np.float32), np.zeros(PIECE, np.float32)))
                times = np.frombuffer(met, np.float32)
                total[0][:] += np.frombuffer(learned, np.float16).reshape(PIECE, CLASSES) * times[:, None]
                total[1][:] += times
        for piece, (learned, met) in sums.items():
            mean = learned / np.maximum(met, 1)[:, None]
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([mean.tobytes()], pa.binary())], ["piece", "weights"])
    learned = (texts.coalesce(tasks).mapInArrow(train, "piece int, learned binary, met binary").repartition("piece")
               .mapInArrow(average, "piece int, weights binary").toArrow())
    weights = np.zeros((pieces, PIECE, CLASSES), np.float32)
    for piece, mean in zip(learned.column("piece").to_pylist(), learned.column("weights").to_pylist()):
        weights[piece] = np.frombuffer(mean, np.float32).reshape(PIECE, CLASSES)
    return weights.reshape(size, CLASSES)


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Score each text by a model of those that ``training`` selects.

    Adds ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by counts alone) and
    ``score`` (by the model). NULL and empty texts are one end. The text stays
    behind, other columns pass through, and repeated rows score alike.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    learned = docs.where(training).select(F.col(text).alias("_text"))
    words = written(count_words(learned, buckets), "word-counts")
    total, distinct, known, common, times = _corpus(words, buckets)
    size = min(max(1 << (ROWS_PER_WORD * distinct).bit_length(), MIN_ROWS), MAX_ROWS)
    weights = train_weights(learned, known, size, -(-total // TASK_TOKENS) or 1)
    space = total + 0.5 * (distinct + 1)
    shared = spark.sparkContext.broadcast((weights, known, common, times))

    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c != text and c not in new]
    rows = docs.select(F.struct(F.lit(True).alias("_"), *kept).alias("_doc"), F.col(text).alias("_text"))
    schema = "n_tokens bigint, n_known bigint, base double, gain double, rare binary"

    def score(texts: pa.Array) -> list:
        weights, known, common, times = shared.value
        tokens, firsts = tokens_of(texts)
        gain = group_scores(weights, known, tokens, firsts)
        found = np.zeros(len(tokens), bool)
        base = np.zeros(len(tokens))
        if len(common):
            at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
            found = common[at] == tokens
            base[found] = np.log10((times[at[found]] + 0.5) / space)
        sums = lambda x: np.add.reduceat(x, firsts[:-1])
        left = np.flatnonzero(~found)
        cuts = np.searchsorted(left, firsts)
        pairs = np.stack([tokens[left], gain[left].astype(np.float64).view(np.uint64)], 1)
        return [np.diff(firsts), sums(found.astype(np.int64)), sums(base), sums(np.where(found, gain, 0.0)),
                [pairs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]]

    scored = written(add_columns(rows, "_text", lambda: score, schema, SLICE_BYTES).drop("_text")
                     .withColumn("_row", F.monotonically_increasing_id()), "scored-texts")

    def deal(batches):
        for batch in batches:
            rare = batch.column("rare").to_pylist()
            pairs = np.frombuffer(b"".join(rare), np.uint64).reshape(-1, 2)
            owner = np.repeat(batch.column("_row").to_numpy(), [len(r) // 16 for r in rare])
            bucket = ((pairs[:, 0] >> np.uint64(5)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            packed = np.column_stack([pairs, owner.view(np.uint64)])[order]
            cuts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0, True]) if len(order) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts[:-1]], pa.int32()),
                                              pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["bucket", "asked"])

    def look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(asked.column("asked").to_pylist()), np.uint64).reshape(-1, 3)
        tokens, gain, owner = packed[:, 0], packed[:, 1].copy().view(np.float64), packed[:, 2].copy().view(np.int64)
        times = np.zeros(len(tokens), np.int64)
        if len(counts):
            words = np.frombuffer(counts.column("hashes")[0].as_py(), np.uint64)
            at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
            times = np.where(words[at] == tokens, np.frombuffer(counts.column("counts")[0].as_py(), np.int64)[at], 0)
        row, place = np.unique(owner, return_inverse=True)
        sums = lambda x: np.bincount(place, weights=x, minlength=len(row)).astype(np.float64)  # whole numbers if empty
        return pa.table({"_row": row, "known": sums(times > 0).astype(np.int64), "base_": sums(np.log10((times + 0.5) / space)),
                         "gain_": sums(np.where(times > 0, gain, 0.0))})
    dealt = scored.where(F.octet_length("rare") > 0).select("_row", "rare").mapInArrow(deal, "bucket int, asked binary")
    rare = (dealt.groupBy("bucket").cogroup(words.groupBy("bucket")).applyInArrow(look_up, "_row bigint, known bigint, base_ double, gain_ double")
            .groupBy("_row").agg(F.sum("known").alias("known"), F.sum("base_").alias("base_"), F.sum("gain_").alias("gain_")))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    base = F.col("base") + zero("base_")
    return scored.drop("rare").join(rare, "_row", "left").select(
        "_doc.*", "n_tokens", (F.col("n_known") + zero("known")).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain") + zero("gain_")).alias("score")).drop("_")


def document_scores(docs: DataFrame) -> DataFrame:
    """Per document: its log10 probability, by counts and by the model, learned without the held-out fifth."""
    fold = held_out(1)
    return score_texts(docs.select("doc_id", fold.alias("held_out"), "text"), ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
