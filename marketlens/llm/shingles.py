"""Sets of word n-grams as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
_MOST_WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_PLACES = np.random.default_rng(11).integers(0, 1 << 63, _MOST_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal ones stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str | None], count: int = WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``count`` words, five at most.

    Words are separated by ASCII white space, A-Z count as a-z. A text with
    fewer words gives one hash of all of them; without words, none.
    """
    encoded = [(text or "").encode().lower() + b"\n" for text in texts]
    data = np.frombuffer(b"\n" + b"".join(encoded), np.uint8)
    powers, inverses = _powers(1 << int(len(data)).bit_length())
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    runs = np.zeros(max(0, len(words) - count + 1), np.uint64)
    for place, factor in enumerate(_PLACES[:count]):
        runs += words[place : place + len(runs)] * factor
    runs = mix(runs)
    bounds = np.searchsorted(starts, np.cumsum([1, *map(len, encoded)]))
    found = []
    for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
        if last - first >= count:
            found.append(np.unique(runs[first : last - count + 1]))
        else:
            own = words[first:last]
            found.append(mix((own * _PLACES[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))[: len(own)])
    return found
