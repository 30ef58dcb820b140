"""A minimal perfect hash function using about three bits per key (BBHash; Limasset et al., 2017).

Keys are hashed into one bit array per level. A key with no collision sets its bit; colliding keys move on to the
next, smaller level. A key's slot is the rank of its bit (the number of set bits before it), and a lookup probes
fewer than two levels on average.
"""

from typing import NamedTuple, Self

import numpy as np

from foldspar.llm.bits import RankBitVector
from foldspar.llm.words import mix64

BITS_PER_KEY = 2
MAX_LEVELS = 64


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)


class PerfectHash(NamedTuple):
    """The size of each level and their concatenated bit arrays. A key is a row of two unsigned 64-bit integers."""

    sizes: list[int]
    bits: RankBitVector

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a hash function that maps n distinct keys one-to-one onto slots 0 to n - 1."""
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("the keys are not distinct")
            size = max(BITS_PER_KEY * len(keys), 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            RankBitVector.of(np.concatenate([np.empty(0, bool), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, size in enumerate(self.sizes):
            is_set, ranks = self.bits.probe(
                bit_offset + _hash_positions(keys[pending], level, size)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            bit_offset = bit_offset + size
        return slots

    def to_bytes(self) -> bytes:
        """Serialise the level count and sizes as little-endian 64-bit integers, followed by the packed bits."""
        return (
            np.array([len(self.sizes), *self.sizes], "<i8").tobytes() + self.bits.packed
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialise the output of ``to_bytes``."""
        n_levels = int.from_bytes(content[:8], "little")
        return cls(
            np.frombuffer(content, "<i8", n_levels, 8).tolist(),
            RankBitVector(content[8 * (n_levels + 1) :]),
        )
