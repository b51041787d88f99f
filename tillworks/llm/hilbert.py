"""Sort keys from multiple shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 15, 4
# Grid width per axis, in standard deviations; points outside it are clipped to the edge cells.
_GRID_WIDTH = 6.0


def hilbert_index(cells: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell; ``cells`` has one row per axis, with values below ``2 ** num_bits``.

    Uses the transform from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.astype(np.uint8)
    levels = [np.uint8(1 << bit) for bit in range(num_bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_reflected = (axis & level) > 0
            swap_mask = (axes[0] ^ axis) & (level - 1) * ~is_reflected
            axis ^= swap_mask
            axes[0] ^= swap_mask | (level - 1) * is_reflected
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [(level - 1) * (axes[-1] & level > 0) for level in [*levels, np.uint8(1)]]
    )

    index = np.zeros(axes.shape[1:], np.int64)
    for bit in reversed(range(num_bits)):
        for axis in axes:
            index = index << 1 | axis >> bit & 1
    return index


@dataclass(frozen=True)
class Curves:
    """Shifted Hilbert curves. Each curve axis has a ``directions`` column and a ``shifts`` entry, in grid cells."""

    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Draw random projections, scale them to a sample of unit vectors, and shift each grid by up to one cell."""
        rng = np.random.default_rng(seed)
        num_dims = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(num_curves, max(num_dims, _AXES), _AXES))
        )[0][:, :num_dims]
        directions = bases.transpose(1, 2, 0).reshape(num_dims, -1)
        directions *= (
            2**_BITS / _GRID_WIDTH / np.maximum((sample @ directions).std(axis=0), 1e-9)
        )
        centres = (sample @ directions).mean(axis=0)
        return cls(
            directions, 2 ** (_BITS - 1) - centres + rng.uniform(-1, 1, len(centres))
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each unit vector, with one row per curve."""
        cells = np.clip(
            unit_vectors @ self.directions + self.shifts, 0, 2**_BITS - 1
        ).astype(np.uint8)
        return hilbert_index(
            np.ascontiguousarray(cells.T).reshape(_AXES, -1, len(unit_vectors)), _BITS
        )
