"""Vectorized operations on arrays of 64-bit hashes."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search an ascending array, returning a mask of the values found and the first index of each match."""
    indices = sorted_array.searchsorted(values)
    found = (
        sorted_array.take(indices, mode="clip") == values
        if len(sorted_array)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]
