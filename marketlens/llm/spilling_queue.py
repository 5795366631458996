"""A priority queue that moves entries to disk when it grows."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

HELD = 1 << 17
_BLOCK = 1 << 10


class SpillingQueue:
    """Tuples in ascending order, with about ``held`` of them in memory.

    The larger half of a full queue goes into a sorted file without a name. It is
    private to the task that holds the queue, like the runs of an external sort,
    and ends with it; a task that is started again starts with an empty queue.
    """

    def __init__(self, held: int = HELD):
        self.held = held
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the next entry of each file, its number and the rest
        self.files = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.held:
            entries = sorted(self.heap)
            self.heap = entries[: self.held // 2]
            self._write(entries[self.held // 2 :])

    def _write(self, entries: list[tuple]) -> None:
        file = tempfile.TemporaryFile()
        for at in range(0, len(entries), _BLOCK):
            pickle.dump(entries[at : at + _BLOCK], file)
        size = file.tell()
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while file.tell() < size:
                    yield from pickle.load(file)

        rest = read()
        self.files += 1
        heapq.heappush(self.runs, (next(rest), self.files, rest))

    def first(self) -> tuple | None:
        """The smallest entry, which stays; None if there is none."""
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            return self.runs[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple:
        """The smallest entry, removed."""
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            entry, number, rest = self.runs[0]
            following = next(rest, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, rest))
            return entry
        return heapq.heappop(self.heap)
