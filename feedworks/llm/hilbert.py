"""Hilbert curve indexing in any number of dimensions. Points with nearby indices are close in space."""

from __future__ import annotations

import numpy as np


def compute_hilbert_indices(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates as a row of big-endian bytes.

    This is a vectorized version of Skilling's transform (Programming the Hilbert curve, 2004). Coordinates must be
    less than ``2**bits``, and at most eight bits per coordinate are supported.
    """
    axes = np.array(coordinates.T, np.uint8, order="C")
    bit_masks = [np.uint8(1 << bit) for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_bit_set = (axis & mask) != 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in bit_masks:
        axes ^= np.where(last_axis & mask, mask - 1, 0)
    interleaved = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(interleaved.T, axis=1)
