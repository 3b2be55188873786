"""Hilbert curve indexing in any number of dimensions (Skilling, AIP Conference Proceedings 707, 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return a sort key, as a row of bytes, for each row of grid coordinates below `2**bits` (`bits` from 1 to 8).

    When the grid's cells are sorted by these keys, consecutive cells are adjacent.
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            # Reflect the curve in the upper half of an axis, and rotate it (swap low bits) in the lower half.
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
