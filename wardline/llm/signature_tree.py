"""Trees of token bitmaps that find the similar pairs among sets of hashed shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

FANOUT = 8
# Node pairs whose bitmaps are compared at once; bounds memory.
PAIRS_AT_ONCE = 1 << 15


@dataclass
class Level:
    """The nodes of one level: OR-combined bitmaps, set-size ranges, and shingles lost to shared bits."""

    bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray


class SignatureTree:
    """A tree over sets, given as sorted arrays of distinct 64-bit hashes, none of them empty.

    Sets are ordered by their lowest hash, which similar sets tend to share,
    so nodes hold similar sets and their combined bitmaps stay sparse.
    """

    def __init__(self, sets: Sequence[np.ndarray], n_bits: int):
        lowest = np.array([s[0] for s in sets])
        self.order = np.argsort(lowest, kind="stable")
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        bits = np.zeros((len(sets), n_bits // 8), np.uint8)
        for row, hashes in zip(bits, self.sets):
            flags = np.zeros(n_bits, bool)
            flags[(hashes % np.uint64(n_bits)).astype(np.int64)] = True
            row[:] = np.packbits(flags)
        words = bits.view(np.uint64)
        hidden = sizes - np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        self.levels = [Level(words, sizes, sizes, hidden)]
        while len(self.levels[-1].smallest) > 1:
            below = self.levels[-1]
            starts = np.arange(0, len(below.smallest), FANOUT)
            self.levels.append(
                Level(
                    np.bitwise_or.reduceat(below.bits, starts, axis=0),
                    np.minimum.reduceat(below.smallest, starts),
                    np.maximum.reduceat(below.largest, starts),
                    np.maximum.reduceat(below.hidden, starts),
                )
            )


def bitmap_width(sizes: Sequence[int]) -> int:
    """A power of two about eight times the median set size, from 512 to 32,768 bits."""
    wanted = 8 * float(np.median(sizes))
    return int(2 ** np.clip(np.ceil(np.log2(max(wanted, 1))), 9, 15))


def _survivors(left: Level, right: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs may hold a pair of sets that reaches the similarity.

    Sets of sizes p and q reach t only with (p + q) * t / (1 + t) shingles in
    common. Two nodes can share at most their common bits plus the shingles
    hidden behind shared bits, and the sizes must be within t of each other.
    """
    fits = (100 * left.largest[i] >= percent * right.smallest[j]) & (
        100 * right.largest[j] >= percent * left.smallest[i]
    )
    keep = np.flatnonzero(fits)
    out = []
    for start in range(0, len(keep), PAIRS_AT_ONCE):
        part = keep[start : start + PAIRS_AT_ONCE]
        a, b = i[part], j[part]
        common = np.bitwise_count(left.bits[a] & right.bits[b]).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(left.hidden[a], right.hidden[b])
        needed = percent * (left.smallest[a] + right.smallest[b])
        out.append(part[(100 + percent) * most >= needed])
    return np.concatenate(out) if out else keep


def candidate_pairs(left: SignatureTree, right: SignatureTree, percent: int) -> Iterator[tuple[int, int]]:
    """Walk both trees from their roots; yield positions of sets that the bitmaps cannot rule out."""
    depth = max(len(left.levels), len(right.levels))
    stack = [(depth - 1, np.array([0]), np.array([0]))]
    while stack:
        level, i, j = stack.pop()
        a, b = (t.levels[min(level, len(t.levels) - 1)] for t in (left, right))
        keep = _survivors(a, b, i, j, percent)
        i, j = i[keep], j[keep]
        if level == 0:
            yield from zip(i.tolist(), j.tolist())
            continue
        for start in range(0, len(i), PAIRS_AT_ONCE // FANOUT**2):
            part = slice(start, start + PAIRS_AT_ONCE // FANOUT**2)
            stack.append((level - 1, *_children(left, right, level, i[part], j[part])))


def _children(
    left: SignatureTree, right: SignatureTree, level: int, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The child pairs of node pairs; a tree that is shallower waits at its root."""

    def below(tree: SignatureTree, nodes: np.ndarray) -> np.ndarray:
        if level >= len(tree.levels):
            return np.where(np.arange(FANOUT) == 0, nodes[:, None], -1)
        found = nodes[:, None] * FANOUT + np.arange(FANOUT)
        return np.where(found < len(tree.levels[level - 1].smallest), found, -1)

    a = np.repeat(below(left, i), FANOUT, axis=1).ravel()
    b = np.tile(below(right, j), (1, FANOUT)).ravel()
    real = (a >= 0) & (b >= 0)
    if left is right:
        real &= a <= b
    return a[real], b[real]


def spanning_links(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None, percent: int
) -> list[tuple[int, int]]:
    """Links (position in left, position in right) that connect all sets which links connect.

    A pair links when 100 * intersection >= percent * union, on exact sets.
    Pairs that earlier links already connect are skipped, so a dense group of
    n sets gives n - 1 links. With right None, pairs within left are searched.
    """
    n_bits = bitmap_width([len(s) for s in [*left, *(right or [])]])
    first = SignatureTree(left, n_bits)
    second = first if right is None else SignatureTree(right, n_bits)
    shift = 0 if right is None else len(left)
    parent = list(range(len(left) + (len(right) if right is not None else 0)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for i, j in candidate_pairs(first, second, percent):
        a, b = root(i), root(j + shift)
        if a == b:
            continue
        x, y = first.sets[i], second.sets[j]
        common = len(np.intersect1d(x, y, assume_unique=True))
        if 100 * common >= percent * (len(x) + len(y) - common):
            parent[a] = b
            links.append((int(first.order[i]), int(second.order[j])))
    return links
