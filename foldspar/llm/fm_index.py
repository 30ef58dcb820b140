"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word ids, with vectorized multi-phrase search.

The Burrows-Wheeler transform (BWT) is stored in a wavelet tree, laid out level by level as a wavelet matrix. Levels
run from the least to the most significant bit, so following a symbol's ranks down the levels is a radix sort: it
yields the number of smaller symbols plus the symbol's own rank, which is one step of backward search.
"""

from typing import NamedTuple, Self

import numpy as np

from foldspar.llm.bits import RankBitVector

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    n = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bit_width, n)
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: n - offset] |= symbols[offset:]
    suffixes = np.arange(n)
    ranks = np.zeros(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        keys = keys[order]
        sorted_suffixes = suffixes[tied][order]
        suffixes[tied] = sorted_suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[sorted_suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = ranks[suffixes[tied]] * n + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


class FmIndex(NamedTuple):
    """An FM-index stored as wavelet levels, a bit vector marking sampled suffixes, and the suffix array samples."""

    length: int
    levels: list[RankBitVector]
    is_sampled: RankBitVector
    samples: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> Self:
        """Build the index. ``symbols`` must end with a 0 sentinel that appears nowhere else."""
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1].astype(np.int32)
        levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = (bwt & (1 << bit)) != 0
            levels.append(RankBitVector.of(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        return cls(
            len(symbols),
            levels,
            RankBitVector.of(is_sampled),
            suffixes[is_sampled].astype("<u4"),
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range that matches each phrase ``symbols[start:start + length]``.

        The result has two rows: inclusive starts and exclusive ends. Negative symbols never match.
        """
        ranges = np.repeat([[0], [self.length]], len(starts), axis=1)
        n_unknown = np.cumulative_sum(symbols < 0, include_initial=True)
        ranges[1, n_unknown[starts + lengths] > n_unknown[starts]] = 0
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((ranges[0] < ranges[1]) & (lengths > n_matched))
            query_symbols = symbols[starts[active] + lengths[active] - n_matched - 1]
            rows = ranges[:, active]
            for bit, level in enumerate(self.levels):
                rows = self._descend(
                    level, rows, level.probe(rows)[1], (query_symbols >> bit) & 1
                )
            ranges[:, active] = rows
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled, sample_indices = self.is_sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + n_steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            for level in self.levels:
                is_one, n_ones = level.probe(rows)
                rows = self._descend(level, rows, n_ones, is_one)
        return positions

    def _descend(
        self,
        level: RankBitVector,
        rows: np.ndarray,
        n_ones: np.ndarray,
        is_one: np.ndarray,
    ) -> np.ndarray:
        return np.where(is_one, self.length - level.n_ones + n_ones, rows - n_ones)
