"""Parity sketches of sets, and exact similarity verification for bounded batches of sets.

A set is a sorted array of distinct 64-bit hashes. Each element flips one bit of the set's sketch. Shared elements
flip the same bits in both sketches, so the Hamming distance between two equal-length sketches is at most the size of
the sets' symmetric difference. When split into blocks, the sketches also differ in at most that many blocks.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cached_property
from typing import NamedTuple

import numpy as np

from foldspar.llm.batches import lengths_to_offsets, concat_ranges
from foldspar.llm.words import GOLDEN_GAMMA, mix64

# Blocks are wide enough that collisions between unrelated sets are rare at any corpus size.
BLOCK_BITS = 1 << 32
# Use more blocks than the pigeonhole principle requires, so a set can exclude its most frequent blocks from the join.
SPARE_BLOCK_SHARE, SPARE_BLOCKS = 0.25, 3
# Bits per element in the compact sketches used for Hamming distance filtering.
FILTER_BITS_PER_ELEMENT = 8


class SketchSpec(NamedTuple):
    """A sketch's size band, block count and slack: the maximum number of blocks in which a similar set can differ."""

    band: int
    n_blocks: int
    slack: int


def plan_sketches(size: int, threshold: Fraction) -> list[SketchSpec]:
    """Return one sketch spec per size band, from the band of the set's smallest possible match up to its own.

    Band b covers sizes with bit length b, and two sets are compared in the band of the smaller one.
    """

    def max_difference(n_shared: int) -> int:
        return (
            n_shared
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
        )

    min_match_size = -(-size * threshold.numerator // threshold.denominator)
    specs = []
    for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
        max_size = (1 << band) - 1
        n_blocks = (
            math.ceil((1 + SPARE_BLOCK_SHARE) * (max_difference(max_size) + 1))
            + SPARE_BLOCKS
        )
        specs.append(SketchSpec(band, n_blocks, max_difference(min(size, max_size))))
    return specs


def block_keys(
    sets: Sequence[np.ndarray], specs: Sequence[SketchSpec]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a join key for every block of every sketch, and the offsets that delimit each sketch's keys.

    Blocks with the same band, index and bits have equal keys. Blocks are never materialised: a key is the XOR of one
    hash per flipped bit, so two flips of the same bit cancel just as they would in the block.
    """
    bands, n_blocks, _ = np.array(specs, np.int64).reshape(-1, 3).T
    sizes = [len(hashes) for hashes in sets]
    offsets = lengths_to_offsets(n_blocks)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    blocks = (
        (elements >> 32) * np.repeat(n_blocks, sizes).astype(np.uint64) >> 32
    ).astype(np.int64)
    keys = mix64(concat_ranges(bands << 48, n_blocks).astype(np.uint64))
    np.bitwise_xor.at(
        keys,
        np.repeat(offsets[:-1], sizes) + blocks,
        mix64(elements % BLOCK_BITS + GOLDEN_GAMMA),
    )
    return keys.view(np.int64), offsets


class Tile:
    """A batch of sets compared pairwise. Pairs are filtered by Hamming distance, then verified exactly."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(hashes) for hashes in sets])

    @cached_property
    def _sketches(self) -> np.ndarray:
        n_words = math.ceil(FILTER_BITS_PER_ELEMENT * self._sizes.mean() / 64)
        sketches = np.zeros(len(self._sets) * n_words, np.uint64)
        elements = np.concatenate(self._sets)
        offsets = np.repeat(np.arange(len(self._sets)) * n_words, self._sizes)
        np.bitwise_xor.at(
            sketches,
            offsets + ((elements >> 6) % n_words).astype(np.int64),
            1 << (elements & 63),
        )
        return sketches.reshape(-1, n_words)

    def candidates(self, i: int, indices: np.ndarray) -> list[int]:
        """Return the ``indices`` that pass the Hamming distance filter against set ``i``, nearest first."""
        distances = np.bitwise_count(self._sketches[indices] ^ self._sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        num, denom = self._threshold.as_integer_ratio()
        is_candidate = distances * (denom + num) <= (
            self._sizes[indices] + self._sizes[i]
        ) * (denom - num)
        return indices[is_candidate][
            np.argsort(distances[is_candidate], kind="stable")
        ].tolist()

    def similarity(self, i: int, j: int) -> Fraction:
        """Return the exact Jaccard similarity of sets ``i`` and ``j``."""
        n_shared = len(np.intersect1d(self._sets[i], self._sets[j], assume_unique=True))
        return Fraction(n_shared, len(self._sets[i]) + len(self._sets[j]) - n_shared)

    def links(self, sides: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and similarity of every similar pair of sets with different labels in ``sides``."""
        for i in range(1, len(self._sets)):
            for j in self.candidates(i, np.flatnonzero(sides[:i] != sides[i])):
                if (similarity := self.similarity(i, j)) >= self._threshold:
                    yield j, i, float(similarity)

    def connect(self, sides: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Merge groups linked by a similar pair from different sides, keeping the smaller group id.

        Pairs within a group are skipped, so a tile of near-duplicates needs about one comparison per set.
        """
        groups = groups.copy()
        for i in range(1, len(self._sets)):
            needs_comparison = (sides[:i] != sides[i]) & (groups[:i] != groups[i])
            for j in self.candidates(i, np.flatnonzero(needs_comparison)):
                if groups[j] != groups[i] and self.similarity(i, j) >= self._threshold:
                    target_group, source_group = sorted((groups[i], groups[j]))
                    groups[groups == source_group] = target_group
        return groups
