"""Similar sets among a group of sets, found with a tree of bitmaps.

Each leaf of the tree is a set, hashed into a bitmap. A node holds the combined
bitmap of the sets below it and the range of their sizes. Two nodes are compared
by the most elements that any set of one could share with any set of the other;
where even that is too few for the wanted Jaccard similarity, all pairs below
them are ruled out at once. Pairs of leaves that remain are compared exactly.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
BITS = 1 << 13
SIMILARITY = (3, 4)  # a Jaccard similarity of at least 3/4


def similar(a: np.ndarray, b: np.ndarray, similarity: tuple[int, int] = SIMILARITY) -> bool:
    """Whether two sorted arrays of distinct values have at least this Jaccard similarity, a fraction."""
    part, of = similarity
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return of * shared >= part * (len(a) + len(b) - shared)


class _Level:
    """The nodes of one level; node ``i`` covers the sets from ``first[i]`` to ``last[i]``."""

    def __init__(self, bitmaps, least, most, hidden, first, last):
        self.bitmaps, self.least, self.most, self.hidden = bitmaps, least, most, hidden
        self.first, self.last = first, last

    def above(self) -> _Level:
        at = np.arange(0, len(self.least), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, at),
            np.minimum.reduceat(self.least, at),
            np.maximum.reduceat(self.most, at),
            np.maximum.reduceat(self.hidden, at),
            self.first[at],
            np.append(self.first[at[1:]], self.last[-1]),
        )

    def possible(self, i: slice, j: slice, similarity: tuple[int, int]) -> np.ndarray:
        """Which pairs of nodes of two ranges may have similar sets below them."""
        common = np.bitwise_count(self.bitmaps[i, None] & self.bitmaps[None, j]).sum(axis=2, dtype=np.int64)
        # Elements that share a bit are not seen in the bitmap.
        shared = common + np.minimum(self.hidden[i, None], self.hidden[None, j])
        shared = np.minimum(shared, np.minimum(self.most[i, None], self.most[None, j]))
        return sum(similarity) * shared >= similarity[0] * (self.least[i, None] + self.least[None, j])


def similar_links(
    sets: list[np.ndarray], groups: np.ndarray | None = None, similarity: tuple[int, int] = SIMILARITY
) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets connected by similarity.

    ``sets`` are sorted arrays of distinct hashes. Sets with equal ``groups`` are
    taken as connected already. Of the similar pairs only those are returned that
    join two parts, fewer than there are sets; every other similar pair lies
    within a part.
    """
    if len(sets) == 2 and groups is None:
        return [(0, 1)] if similar(*sets, similarity) else []
    order = np.argsort([len(s) for s in sets], kind="stable")
    part = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1][order]
    sizes = np.array([len(sets[i]) for i in order])
    bitmaps = np.zeros((len(sets), BITS // 8), np.uint8)
    for row, i in enumerate(order):
        bits = np.zeros(BITS, bool)
        bits[sets[i] % np.uint64(BITS)] = True
        bitmaps[row] = np.packbits(bits)
    bitmaps = bitmaps.view(np.uint64)
    hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    places = np.arange(len(sets))
    levels = [_Level(bitmaps, sizes, sizes, hidden, places, places + 1)]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].above())
    links = []

    def joined(level: _Level, i: int, j: int) -> bool:
        left, right = part[level.first[i] : level.last[i]], part[level.first[j] : level.last[j]]
        return left[0] == right[0] and (left == left[0]).all() and (right == right[0]).all()

    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        depth, i, j = pairs.pop()
        if joined(levels[depth], i, j):
            continue
        if depth == 0:
            if similar(sets[order[i]], sets[order[j]], similarity):
                links.append((int(order[i]), int(order[j])))
                part[part == part[j]] = part[i]
            continue
        below = levels[depth - 1]
        left = slice(i * FANOUT, min((i + 1) * FANOUT, len(below.least)))
        right = slice(j * FANOUT, min((j + 1) * FANOUT, len(below.least)))
        rows, columns = np.nonzero(below.possible(left, right, similarity))
        rows, columns = rows + left.start, columns + right.start
        found = [(depth - 1, a, b) for a, b in zip(rows.tolist(), columns.tolist()) if a < b or (a == b and depth > 1)]
        # The last pair is looked at first: a node with itself, which connects most.
        pairs += sorted(found, key=lambda pair: pair[1] - pair[2])
    return links
