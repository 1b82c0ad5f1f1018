"""A fast 64-bit hash for whole NumPy arrays."""

from __future__ import annotations

import numpy as np


def mix(values: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of each value that never joins two values."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))
