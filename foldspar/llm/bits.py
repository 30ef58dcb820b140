"""Bit vectors with vectorized, constant-time rank queries."""

from typing import Self

import numpy as np


class RankBitVector:
    """A bit vector packed into 64-bit words, with a precomputed count of the set bits before each word."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_ones = int(popcounts.sum())

    @classmethod
    def of(cls, flags: np.ndarray) -> Self:
        """Pack a boolean array, padding it so that a rank query at ``len(flags)`` is valid."""
        packed = np.packbits(flags, bitorder="little").tobytes()
        return cls(packed.ljust(8 * (len(flags) // 64 + 1), b"\0"))

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether the bit at each position is set, and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        words = self._words[word_indices]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (words & mask) != 0, self._ones_before[word_indices] + np.bitwise_count(
            words & (mask - 1)
        )
