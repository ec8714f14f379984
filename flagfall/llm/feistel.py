"""A keyed permutation of any range [0, n), computed independently for each index (Black and Rogaway, 2002).

A Feistel network permutes the integers of an even bit width. Cycle walking, i.e. reapplying the network until the
result is in range, restricts the permutation to [0, n) and takes fewer than four iterations on average.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from flagfall.llm.hashing import mix64

NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded pseudorandom permutation of the integers from 0 to ``size - 1``."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map indices to their permuted positions."""
        return self._walk(indices, self._encipher)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted positions back to their original indices."""
        return self._walk(positions, self._decipher)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    def _walk(
        self, values: np.ndarray, cipher_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values)
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        results = values.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            results[pending] = cipher_fn(results[pending])
            pending = pending[results[pending] >= self.size]
        return results.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._keys():
            left, right = right, left ^ self._scramble(right, round_key)
        return (left << self._half_bits) | right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, 1 << self._half_bits)
        for round_key in self._keys()[::-1]:
            left, right = right ^ self._scramble(left, round_key), left
        return (left << self._half_bits) | right

    def _scramble(self, half_block: np.ndarray, round_key: np.uint64) -> np.ndarray:
        return mix64(half_block ^ round_key) >> (64 - self._half_bits)

    def _keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, NUM_ROUNDS + 1, dtype=np.uint64)
        )
