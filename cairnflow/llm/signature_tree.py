"""Link similar sets by a tree of signatures.

A signature is a bitmap with one bit per token. A tree node holds the OR of the
signatures below it and the range of their sizes, which bound the overlap of any
two sets from two nodes. The tree is joined with itself from the root down, and a
pair of nodes that cannot reach the similarity is dropped with all it holds. So is a
pair of sets that earlier links already connect: only components are asked for.
"""

from __future__ import annotations

import numpy as np

WORDS = 64
FANOUT = 16
PAIRS_AT_ONCE = 20_000


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(sets), WORDS * 64), bool)
    for row, tokens in zip(bits, sets):
        row[(tokens % np.uint64(WORDS * 64)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class Tree:
    """Levels of (signatures, smallest size, largest size, most tokens that share a bit), leaves first."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        marks = signatures(sets)
        slack = sizes - np.bitwise_count(marks).sum(axis=1).astype(np.int64)
        self.levels = [(marks, sizes, sizes, slack)]
        while len(marks) > 1:
            starts = np.arange(0, len(marks), FANOUT)
            _, low, high, slack = self.levels[-1]
            marks = np.bitwise_or.reduceat(marks, starts, axis=0)
            self.levels.append((marks, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), np.maximum.reduceat(slack, starts)))


def possible(level: tuple, other: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below ``a`` may reach the similarity with some set below ``b``."""
    (marks, low, high, slack), (marks_b, low_b, high_b, slack_b) = level, other
    fits = (100 * high[a] >= percent * low_b[b]) & (100 * high_b[b] >= percent * low[a])
    kept = np.flatnonzero(fits)
    a, b = a[kept], b[kept]
    overlap = np.bitwise_count(marks[a] & marks_b[b]).sum(axis=1).astype(np.int64) + np.minimum(slack[a], slack_b[b])
    fits[kept] = (100 + percent) * overlap >= percent * (low[a] + low_b[b])
    return fits


class Groups:
    """Union-find over 0..n-1."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def roots(self) -> np.ndarray:
        while (up := self.parent[self.parent]).tolist() != self.parent.tolist():
            self.parent = up
        return self.parent


def link_sets(sets: list[np.ndarray], percent: int, connected: np.ndarray | None = None,
              asking: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that together connect every component among ``sets``.

    ``connected`` numbers sets that are known to be linked, which need no further
    comparison. With ``asking``, only pairs with an asking set matter.
    """
    n = len(sets)
    if n < 2:
        return []
    # Sets that share their smallest token are likely similar, so they go next to each other.
    order = sorted(range(n), key=lambda i: (sets[i][0], len(sets[i])))
    sets = [sets[i] for i in order]
    groups = Groups(n)
    if connected is not None:
        first: dict = {}
        for i, name in enumerate(connected[order].tolist()):
            groups.parent[i] = first.setdefault(name, i)
    asks = None if asking is None else asking[order]
    tree, links = Tree(sets), []

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        roots = groups.roots()
        new = roots[a] != roots[b]
        if asks is not None:
            new &= asks[a] | asks[b]
        a, b = a[new], b[new]
        near = np.argsort(b - a, kind="stable")
        for i, j in zip(a[near].tolist(), b[near].tolist()):
            ri, rj = groups.find(i), groups.find(j)
            if ri != rj:
                x, y = sets[i], sets[j]
                shared = np.isin(x, y, assume_unique=True, kind="sort").sum() if len(x) else 0
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    groups.parent[max(ri, rj)] = min(ri, rj)
                    links.append((order[i], order[j]))

    def descend(height: int, a: np.ndarray, b: np.ndarray) -> None:
        level = tree.levels[height]
        for at in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
            fits = possible(level, level, x, y, percent)
            x, y = x[fits], y[fits]
            if height == 0:
                compare(x, y)
                continue
            below = len(tree.levels[height - 1][0])
            step = np.arange(FANOUT)
            for part in range(0, len(x), PAIRS_AT_ONCE // FANOUT ** 2):
                i, j = x[part:part + PAIRS_AT_ONCE // FANOUT ** 2], y[part:part + PAIRS_AT_ONCE // FANOUT ** 2]
                i = np.repeat(i[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
                j = np.tile(j[:, None] * FANOUT + step, (1, FANOUT)).ravel()
                real = (i < below) & (j < below) & ((i < j) if height == 1 else (i <= j))
                descend(height - 1, i[real], j[real])

    descend(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return links
