"""Hilbert curve indices for vectors, using randomly rotated and shifted curves."""

from __future__ import annotations

import numpy as np

CURVE_DIMENSIONS = 12
BITS_PER_DIMENSION = 5
# Maximum shift of a curve's grid along each axis, as a fraction of the grid width.
MAX_SHIFT = 0.2


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, AIP Conf. Proc. 707, 2004)."""
    axes = cells.T.astype(np.int16, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axis ^= swap_bits
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_bits = np.zeros_like(axes[0])
    for mask in bit_masks:
        flip_bits[(axes[-1] & mask) != 0] ^= mask - 1
    axes ^= flip_bits

    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def curve_keys(unit_vectors: np.ndarray, n_curves: int, seed: int) -> np.ndarray:
    """Return each unit vector's key on each curve. Curves depend only on the seed and the vector dimension."""
    n_dims = unit_vectors.shape[1]
    rng = np.random.default_rng([seed, n_dims])
    keys = np.empty((len(unit_vectors), n_curves), np.int64)
    for curve in range(n_curves):
        basis = np.linalg.qr(rng.normal(size=(n_dims, min(n_dims, CURVE_DIMENSIONS)))).Q
        shift = rng.uniform(0, MAX_SHIFT, basis.shape[1])
        # A projected unit vector is roughly normal with variance 1 / n_dims; tanh makes it near uniform on the grid.
        coords = (1 + np.tanh(unit_vectors @ basis * (0.8 * np.sqrt(n_dims)))) / 2
        cells = ((coords * (1 - MAX_SHIFT) + shift) * (1 << BITS_PER_DIMENSION)).astype(
            np.int16
        )
        keys[:, curve] = hilbert_keys(cells, BITS_PER_DIMENSION)
    return keys
