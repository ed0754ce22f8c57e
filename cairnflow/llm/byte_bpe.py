"""Byte-level BPE: encode texts to token ids and decode them back.

Pre-tokenisation uses no regex. Each code point gets a class that also tells
what follows it, and a small automaton over those classes decides where a piece
begins. An automaton step is a function from state to state, and composing such
functions is associative, so a long text is cut into equal lanes, all lanes are
composed side by side for every possible start state, and the lanes' functions
are then chained. The resulting slices are merged by rank, each distinct piece once.

The split is the one of the public byte-level vocabularies: contractions, then
letters, numbers or other characters with at most one leading space, then white space.
"""

from __future__ import annotations

import base64
import os
import struct
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnflow.llm.batches import add_columns

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Code points that count as white space (the Unicode property of that name).
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings that an apostrophe pulls into a piece of its own.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")

# What a code point is, together with what follows it.
LETTER, NUMBER, OTHER, SPACE_INSIDE, SPACE_LEADING, SPACE_ALONE, APOSTROPHE_1, APOSTROPHE_2, TEXT_END = range(9)
# What the piece being read is.
START, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins) for each class and state."""
    step, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHER)):
        step[kind] = state
        begins[kind, [state, AFTER_SPACE]] = False
    step[LETTER, [ONE_LEFT, TWO_LEFT]] = START, ONE_LEFT
    begins[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    step[SPACE_INSIDE] = IN_SPACES
    begins[SPACE_INSIDE, IN_SPACES] = False
    step[SPACE_LEADING] = AFTER_SPACE
    step[SPACE_ALONE] = START
    for kind, state in ((APOSTROPHE_1, ONE_LEFT), (APOSTROPHE_2, TWO_LEFT)):
        step[kind] = state
        step[kind, [IN_OTHER, AFTER_SPACE]] = IN_OTHER  # not at a piece's start, so an ordinary character
        begins[kind, [IN_OTHER, AFTER_SPACE]] = False
    step[TEXT_END] = START
    return step.ravel(), begins.ravel()


STEP, BEGINS = _automaton()
LANE = 256


@cache
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_INSIDE for every code point."""
    import regex

    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for m in regex.finditer(pattern, every):
            classes[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    classes[SPACES] = SPACE_INSIDE
    return classes


def classify(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The automaton's input for joined texts; ``ends`` are the positions of the separators between them."""
    kinds = code_point_classes()[points]
    kinds[ends] = SPACE_INSIDE
    space = kinds == SPACE_INSIDE
    before_text = np.flatnonzero(space[:-1] & ~space[1:])
    kinds[before_text] = np.where(points[before_text] == 0x20, SPACE_LEADING, SPACE_ALONE)
    quotes = np.flatnonzero(points == 0x27)
    if len(quotes):
        padded = np.r_[points, 0, 0]
        first, second = padded[quotes + 1], padded[quotes + 2]
        for ending in CONTRACTIONS:
            fits = first == ord(ending[0])
            if len(ending) == 2:
                fits &= second == ord(ending[1])
            kinds[quotes[fits]] = APOSTROPHE_1 if len(ending) == 1 else APOSTROPHE_2
    kinds[ends] = TEXT_END
    return kinds


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions where pieces begin, by composing the automaton's steps lane by lane."""
    lanes = -(-len(kinds) // LANE)
    rows = np.full(lanes * LANE, TEXT_END, np.uint8)
    rows[:len(kinds)] = kinds
    rows = np.ascontiguousarray(rows.reshape(lanes, LANE).T) << 3
    whole = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))  # each lane as a function of its start state
    for row in rows:
        whole = STEP[row[:, None] + whole]
    state, states = START, np.empty(lanes, np.uint8)
    for i, function in enumerate(whole.tolist()):
        states[i] = state
        state = function[state]
    begins = np.empty((LANE, lanes), bool)
    for i, row in enumerate(rows):
        at = row + states
        begins[i] = BEGINS[at]
        states = STEP[at]
    return np.flatnonzero(begins.T.ravel()[:len(kinds)])


class Vocabulary:
    """Merge ranks read from a file's text, with a bounded memory of merged pieces."""

    def __init__(self, lines: bytes, remembered: int = 400_000):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.remembered = remembered
        self.memory: dict[bytes, bytes] = {}
        size = max(self.ranks.values()) + 1
        self.lengths = np.zeros(size, np.uint8)
        by_id = [b""] * size
        for token, i in self.ranks.items():
            by_id[i] = token
            self.lengths[i] = len(token)
        self.starts = np.r_[0, np.cumsum(self.lengths, dtype=np.int64)[:-1]]
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def merge(self, piece: bytes) -> bytes:
        """The ids of one piece, as little-endian 32-bit integers."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return whole.to_bytes(4, "little")
        if len(piece) > 200:
            parts = self.merge_long(piece)
        else:
            get, none = ranks.get, len(ranks) + 1
            cuts = list(range(len(piece) + 1))
            pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
            while (best := min(pairs)) < none:
                i = pairs.index(best)
                del cuts[i + 1], pairs[i]
                if i:
                    pairs[i - 1] = get(piece[cuts[i - 1]:cuts[i + 1]], none)
                if i < len(pairs):
                    pairs[i] = get(piece[cuts[i]:cuts[i + 2]], none)
            parts = [piece[a:b] for a, b in zip(cuts, cuts[1:])]
        return struct.pack(f"<{len(parts)}I", *[ranks[p] for p in parts])

    def merge_long(self, piece: bytes) -> list[bytes]:
        """The same merges through a heap, so that a piece of any length takes n log n steps."""
        import heapq

        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, a, stop = heapq.heappop(heap)
            middle = end[a]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[a], end[middle] = stop, 0
            if stop < n:
                before[stop] = a
                if (r := ranks.get(piece[a:end[stop]])) is not None:
                    heapq.heappush(heap, (r, a, end[stop]))
            if (p := before[a]) >= 0 and (r := ranks.get(piece[p:stop])) is not None:
                heapq.heappush(heap, (r, p, stop))
        parts, at = [], 0
        while at < n:
            parts.append(piece[at:end[at]])
            at = end[at]
        return parts

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The packed ids and token lengths of each text."""
        joined = "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(classify(points, ends))
        width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        at = np.r_[0, np.cumsum(width, dtype=np.int64)][np.r_[starts, len(points)]]
        data, cuts = joined.encode(), at.tolist()
        if len(self.memory) > self.remembered:
            self.memory.clear()
        memory = self.memory
        pieces = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        found = list(map(memory.get, pieces))
        for i, hit in enumerate(found):
            if hit is None:
                piece = pieces[i]
                if piece not in memory:
                    memory[piece] = self.merge(piece)
                found[i] = memory[piece]
        # Each separator is a piece of its own; the texts lie between them.
        stops = np.searchsorted(starts, ends).tolist()
        ids = [b"".join(found[a:b]) for a, b in zip([0, *(s + 1 for s in stops)], stops)]
        return ids, [self.lengths[np.frombuffer(i, "<u4")].tobytes() for i in ids]

    def decode(self, ids: bytes, lengths: bytes | None = None) -> bytes:
        """The bytes of packed ids; the running sum of the lengths, looked up if not kept, tells where each token goes."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        sizes = self.lengths[tokens] if lengths is None else np.frombuffer(lengths, np.uint8)
        offsets = np.cumsum(sizes, dtype=np.int64)
        shift = np.repeat(self.starts[tokens] - offsets + sizes, sizes)
        return self.bytes[shift + np.arange(offsets[-1])].tobytes()


@cache
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """The rank file's bytes, from any path that Spark reads; by default in the folder TOKENIZER_DIR."""
    path = path or f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], RANKS_FILE))}"
    if path.startswith("file://"):
        with open(path.removeprefix("file://"), "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_text(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers) and ``id_lengths`` (bytes each token stands for).

    NULL and empty texts have no tokens; special tokens' strings are ordinary
    text. A text of any length is encoded whole. Other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks))

    def make():
        vocabulary = _vocabulary(shared.value)
        return lambda texts: vocabulary.encode([t or "" for t in texts.to_pylist()])
    return add_columns(docs, text, make, "ids binary, id_lengths binary", chunk_bytes=1 << 20)


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for. ``id_lengths``, if kept, saves a look-up."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(encoded.sparkSession, ranks))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        return pa.array([None if i is None else vocabulary.decode(i, n)
                         for i, n in zip(ids.to_pylist(), lengths.to_pylist())], pa.binary())
    kept = F.col("id_lengths") if "id_lengths" in encoded.columns else F.lit(None).cast("binary")
    return encoded.withColumn("decoded", decode("ids", kept))


def digest_tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and of the bytes they decode to."""
    return decode_ids(encode_text(docs.select("doc_id", "text"), ranks=ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
