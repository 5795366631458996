"""Patterns of lengths that fill bins, from the histogram of lengths alone.

The configuration linear program asks how often each pattern (a multiset of
lengths that fits one bin) is used so that every item is covered with as few
bins as possible. It is solved by multiplicative weights: lengths that are still
short of cover gain weight, and a knapsack over one bin finds the pattern that is
worth most at the present weights, alone or around a given item. The solution is rounded to whole bins as
far as items remain, the program is solved again for what is left, and the last
items are placed by best fit. The work depends on the capacity, not on the number of items.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

ROUNDS = 24
PASSES = 12
LEARNING_RATE = 0.5
# A pattern may be worth this much less than the best one.
TOLERANCE = 0.1


class Pattern(NamedTuple):
    """``bins`` bins that each hold ``items``, pairs of a length and its count."""

    bins: int
    items: tuple[tuple[int, int], ...]


def _knapsack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most value that fits into each room, and the last item taken for it.

    ``values[n]`` is the value of one item of length ``n``, minus infinity where
    there is none; the capacity is the largest index. No item is 0.
    """
    best, last = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for room in range(1, len(values)):
        totals = best[:room][::-1] + values[1 : room + 1]
        at = int(totals.argmax())
        best[room], last[room] = (totals[at], at + 1) if totals[at] > best[room - 1] else (best[room - 1], 0)
    return best, last


def _pattern(first: int, last: np.ndarray) -> tuple[tuple[int, int], ...]:
    """An item of length ``first`` and the most valuable ones beside it."""
    items, room = Counter([first]), len(last) - 1 - first
    while room > 0:
        taken = int(last[room])
        if taken:
            items[taken] += 1
        room -= taken or 1
    return tuple(sorted(items.items(), reverse=True))


def _fractional_cover(counts: np.ndarray) -> dict[tuple, float]:
    """How often to use each pattern, so that no length is used more than it occurs.

    Each round prices the lengths anew and takes the best pattern around every
    length, longest first, as far as its items go.
    """
    present = counts > 0
    lengths = np.arange(len(counts))
    # Of two patterns that fill a bin, the one with longer items is worth more:
    # short ones are easy to place later.
    worth = lengths * (1 + 0.1 * lengths / len(counts))
    covered = np.zeros(len(counts))
    uses: dict[tuple, float] = defaultdict(float)
    for _ in range(ROUNDS):
        weights = worth * np.exp(-LEARNING_RATE * (covered - covered[present].min()))
        best, last = _knapsack(np.where(present, weights, -np.inf))
        left = counts.astype(float)
        for length in np.flatnonzero(present)[::-1].tolist():
            if weights[length] + best[-1 - length] < (1 - TOLERANCE) * best[-1]:
                continue
            pattern = _pattern(length, last)
            times = min(left[item] / count for item, count in pattern)
            if times > 0:
                uses[pattern] += times
                for item, count in pattern:
                    left[item] -= times * count
        covered += np.where(present, 1 - left / np.maximum(counts, 1), 0)
    return {pattern: times / covered.max() for pattern, times in uses.items()}


def _best_fit(counts: np.ndarray) -> list[Pattern]:
    """Best fit of the longest items first, for all items of a length at once."""
    capacity = len(counts) - 1
    by_room: dict[int, Counter] = defaultdict(Counter)
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r, bins in by_room.items() if r >= length and bins), default=None)
            if room is None:
                each = min(capacity // length, left)
                opened = left // each
                by_room[capacity - each * length][((length, each),)] += opened
                left -= opened * each
                continue
            items, bins = by_room[room].popitem()
            used = min(bins, left)
            if bins > used:
                by_room[room][items] = bins - used
            merged = Counter(dict(items))
            merged[length] += 1
            by_room[room - length][tuple(sorted(merged.items(), reverse=True))] += used
            left -= used
    return [Pattern(bins, items) for groups in by_room.values() for items, bins in groups.items()]


def pack_lengths(counts: np.ndarray) -> list[Pattern]:
    """Patterns that hold ``counts[n]`` items of each length ``n`` in few bins.

    The capacity is the largest index of ``counts``. Every item has its place in
    exactly one pattern.
    """
    left = np.asarray(counts, np.int64).copy()
    packed = []
    for _ in range(PASSES):
        if not left[1:].any():
            break
        before = left.sum()
        for items, uses in sorted(_fractional_cover(left).items(), key=lambda x: -x[1]):
            bins = min(math.ceil(uses), *(int(left[length]) // count for length, count in items))
            if bins:
                packed.append(Pattern(bins, items))
                for length, count in items:
                    left[length] -= bins * count
        if before - left.sum() < before / 50:
            break
    return packed + _best_fit(left)
