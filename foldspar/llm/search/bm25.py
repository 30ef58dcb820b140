"""BM25 in fixed-point arithmetic, so that scores and ties do not depend on the machine or the summation order."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, log

_WEIGHT_SCALE = 1000
_IMPACT_SCALE = 10**9


class Bm25(NamedTuple):
    """Corpus statistics (non-empty documents, total tokens) and BM25 parameters (k1 in tenths, b in hundredths).

    A document's score is the sum of ``weight`` times ``impact`` over the query's distinct terms.
    """

    n_texts: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return the inverse document frequency in thousandths. It is never negative."""
        return floor(
            _WEIGHT_SCALE * log(float(2 * self.n_texts + 2) / (2 * doc_freq + 1))
        )

    def dampings(self, lengths: np.ndarray) -> np.ndarray:
        """Return k1 times each document's length norm, in thousandths."""
        # Use Python integers, because length times corpus size can overflow 64 bits.
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * self.n_texts) // self.n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    def impact(self, term_freqs: np.ndarray, dampings: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency in millionths."""
        return _IMPACT_SCALE * term_freqs // (1000 * term_freqs + dampings)

    def impact_bound(
        self, max_term_freqs: np.ndarray, min_spacings: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on impact, given the maximum term frequency and minimum length per occurrence."""
        # Use 99 rather than 100 because the length norm is rounded down, by less than 1.
        base_norm = 99 - self.b_percent
        per_length = self.b_percent * self.n_texts / self.n_terms
        norm_per_count = np.maximum(
            np.minimum(base_norm / max_term_freqs, base_norm)
            + per_length * min_spacings,
            0,
        )
        return np.ceil(_IMPACT_SCALE / (1000 + self.k1_tenths * norm_per_count)).astype(
            np.int64
        )
