"""Hilbert curve positions of points in a cube, for whole arrays at once."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells``.

    ``cells`` holds unsigned grid coordinates below ``2**bits``, one column per
    dimension; ``bits`` times the number of columns may be 63 at most. Cells
    that follow each other on the curve are neighbours in the cube.
    """
    x = cells.astype(np.uint64).T.copy()
    dims = len(x)
    if bits * dims > 63:
        raise ValueError("positions would not fit a signed 64-bit integer")
    # Undo the reflections and axis swaps of each level, coarsest level first.
    for level in range(bits - 1, 0, -1):
        low = np.uint64((1 << level) - 1)
        for axis in range(dims):
            high = (x[axis] >> np.uint64(level)) & np.uint64(1) == 1
            swap = np.where(high, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    # Gray-code the coordinates across the axes.
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        odd = (x[-1] >> np.uint64(level)) & np.uint64(1) == 1
        flips ^= np.where(odd, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flips
    position = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            position = (position << np.uint64(1)) | ((x[axis] >> np.uint64(level)) & np.uint64(1))
    return position.astype(np.int64)
