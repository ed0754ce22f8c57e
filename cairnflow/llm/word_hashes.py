"""Hash every word of a batch of texts at once, with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
WHITE = np.zeros(256, bool)
WHITE[[*range(0x09, 0x0E), 0x20]] = True
ODD_1, ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * ODD_1
    h = (h ^ (h >> np.uint64(29))) * ODD_2
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting beats a hash table at these sizes."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def hash_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each slice of ``data``, which ends with eight spare bytes."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    left, at = lengths, starts.copy()
    hashes = left.astype(np.uint64)
    rows = np.arange(len(starts))
    while len(rows):
        keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
        part = eight[at] & (~np.uint64(0) >> (np.uint64(64) - keep))
        part = (hashes[rows] ^ part) * ODD_1
        hashes[rows] = part ^ (part >> np.uint64(32))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return mix(hashes)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash of each word, with A-Z lower-cased; index of each text's first word, and the end).

    Words lie between ASCII white space. NULL has none.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    base, end = offsets[0], offsets[-1]
    if base == end:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.zeros(end - base + 8, np.uint8)
    data[:-8] = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[base:end]]
    solid = np.zeros(end - base + 2, bool)
    solid[1:-1] = ~WHITE[data[:-8]]
    cuts = np.zeros(end - base + 1, bool)
    cuts[offsets - base] = True  # a word never reaches into the next text
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cuts))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cuts))
    return hash_slices(data, starts, ends - starts), np.searchsorted(starts, offsets - base)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words in a row; fewer words make one shingle, none make none."""
    words, firsts = hash_words(texts)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = runs * ODD_1 + words[i:i + len(runs)]
    runs = mix(runs)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= size:
            sets.append(distinct(runs[a:b - size + 1]))
        elif b > a:
            h = np.array([b - a], np.uint64)
            for word in words[a:b]:
                h = mix(h * ODD_2 + word)
            sets.append(h)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
