"""Adaptive prediction by partial matching: each byte is coded using only the preceding bytes of its document.

This needs no training and no shuffle, and measures how repetitive a text is. The coding scheme is that of ``ppm``.
The trie's state at any byte is a count over earlier positions, so the positions are sorted by node and all bytes
of a batch are coded in one vectorized pass per context length.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldspar.functions.columns import ColumnLike
from foldspar.llm.batches import Batches, map_batches, slice_text_batches
from foldspar.llm.frames import select_id_and_text, column_type_ddl
from foldspar.llm.ppm import (
    ESCAPE_METHODS,
    N_SYMBOLS,
    validate_ppm_params,
    code_lengths,
    find_leaves,
)

type Weighting = Callable[[np.ndarray], np.ndarray]

# Small slices keep the sorts in the CPU cache.
_SLICE_BYTES = 1 << 16


class _NodeVisits:
    """Index of the positions at which each node of one trie level is visited. ``nodes`` maps position to node id."""

    def __init__(self, keys: np.ndarray) -> None:
        self.in_order = np.argsort(keys, kind="stable")
        is_first = np.diff(keys[self.in_order], prepend=-1) != 0
        self._firsts = np.maximum.accumulate(np.arange(len(keys)) * is_first)
        self._visits = self._firsts * len(keys) + self.in_order
        self.nodes = self._by_position(self._firsts)

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` at every position, grouped by node."""
        prefix_sums = np.cumulative_sum(
            values[self.in_order], dtype=np.int64, include_initial=True
        )
        return self._by_position(prefix_sums[:-1] - prefix_sums[self._firsts])

    def last_before(self, nodes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each (node, position) pair, return the last earlier position at which the node was visited."""
        return self.in_order[
            np.searchsorted(self._visits, nodes * len(self._visits) + positions) - 1
        ]

    def _by_position(self, sorted_values: np.ndarray) -> np.ndarray:
        values = np.empty_like(sorted_values)
        values[self.in_order] = sorted_values
        return values


class _ContextStats(NamedTuple):
    """Per-byte context statistics for one context length, taken just before the byte is counted."""

    contexts: _NodeVisits
    followers: _NodeVisits
    weights: np.ndarray
    weights_after: np.ndarray
    n_distinct: np.ndarray
    totals: np.ndarray


def _compute_context_stats(
    context_keys: np.ndarray,
    symbols: np.ndarray,
    counts: np.ndarray,
    weight_fn: Weighting,
) -> _ContextStats:
    contexts = _NodeVisits(context_keys)
    successors = _NodeVisits(contexts.nodes * N_SYMBOLS + symbols)
    prior_counts = successors.sum_before(counts)
    weights = np.where(prior_counts > 0, weight_fn(prior_counts), 0)
    weights_after = weight_fn(prior_counts + counts)
    n_distinct = contexts.sum_before(prior_counts == 0)
    totals = contexts.sum_before(weights_after - weights) + n_distinct
    return _ContextStats(
        contexts, successors, weights, weights_after, n_distinct, totals
    )


def _excluded_weights(stats: _ContextStats, suffix: _ContextStats) -> np.ndarray:
    """For each byte that is new to its context, sum the suffix context's weights of the symbols already seen in it."""
    novel_positions = stats.contexts.in_order[
        stats.weights[stats.contexts.in_order] == 0
    ]
    n_seen = stats.n_distinct[novel_positions]
    nodes = suffix.followers.nodes[novel_positions]
    excluded = np.zeros_like(stats.weights)
    pending = np.arange(len(novel_positions))
    for lag in range(1, n_seen.max() + 1):
        pending = pending[n_seen[pending] >= lag]
        positions = novel_positions[pending]
        excluded[positions] += suffix.weights_after[
            suffix.followers.last_before(nodes[pending - lag], positions)
        ]
    return excluded


def _log10_probabilities(
    leaves: np.ndarray,
    counts: np.ndarray,
    doc_indices: np.ndarray,
    order: int,
    weight_fn: Weighting,
) -> np.ndarray:
    """Score each leaf from order 0 upwards: a match replaces the log probability, and a miss adds the escape."""
    log_probs = np.full(len(leaves), -math.log10(N_SYMBOLS))
    context_keys = doc_indices
    suffix = None
    for length in range(order + 1):
        stats = _compute_context_stats(
            context_keys, leaves % N_SYMBOLS, counts, weight_fn
        )
        matched = stats.weights > 0
        escaped = ~matched & (stats.n_distinct > 0)
        if suffix is None:
            excluded_mass = stats.n_distinct[escaped] / N_SYMBOLS
        else:
            excluded_mass = (
                _excluded_weights(stats, suffix)[escaped] / suffix.totals[escaped]
            )
        log_probs[escaped] += np.log10(
            stats.n_distinct[escaped] / stats.totals[escaped] / (1 - excluded_mass)
        )
        log_probs[matched] = np.log10(stats.weights[matched] / stats.totals[matched])
        context_keys = (
            stats.contexts.nodes * N_SYMBOLS + (leaves >> 8 * (length + 1)) % N_SYMBOLS
        )
        suffix = stats
    return log_probs


def _score_texts(
    leaves: np.ndarray, offsets: np.ndarray, order: int, weight_fn: Weighting
) -> np.ndarray:
    """Return each text's log10 probability. A text that spans slices carries over its distinct leaves and counts."""
    scores = np.zeros(len(offsets) - 1)
    carry_keys = leaves[:0]
    carry_counts = np.zeros(0, np.int64)
    start = 0
    while start < len(leaves):
        end = min(start + max(_SLICE_BYTES, len(carry_keys)), len(leaves))
        doc_indices = (
            np.searchsorted(
                offsets, np.arange(start - len(carry_keys), end).clip(start), "right"
            )
            - 1
        )
        keys = np.append(carry_keys, leaves[start:end])
        counts = np.pad(carry_counts, (0, end - start), constant_values=1)
        log_probs = _log10_probabilities(keys, counts, doc_indices, order, weight_fn)
        scores += np.bincount(
            doc_indices[len(carry_keys) :], log_probs[len(carry_keys) :], len(scores)
        )
        carry_mask = offsets[doc_indices + 1] > end
        carry_keys, inverse = np.unique(keys[carry_mask], return_inverse=True)
        carry_counts = np.bincount(inverse, counts[carry_mask]).astype(np.int64)
        start = end
    return scores


def score_adaptively(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    order: int = 4,
    escape: str = "D",
    fold_case: bool = False,
) -> DataFrame:
    """Return one row per input row, with the columns of ``PpmModel.score``. Every text starts from an empty trie.

    Null text is treated as empty and costs eight bits for its END marker. Ids are passed through, so they may be null
    or duplicated. Other columns are ignored, and empty input returns no rows. A very long text is coded in slices,
    and uses about 30 bytes of memory per input byte plus 600 per trie leaf.
    """
    validate_ppm_params(order, escape)

    def score_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            leaves, offsets = find_leaves(batch["text"], order, fold_case)
            scores = _score_texts(leaves, offsets, order, ESCAPE_METHODS[escape])
            yield {
                "id": batch["id"],
                "n_keys": np.diff(offsets),
                "log10_probability": scores,
            }

    texts = select_id_and_text(docs, id_column, text)
    ddl = f"id {column_type_ddl(texts, 'id')}, n_keys long, log10_probability double"
    return code_lengths(map_batches(texts, score_batches, ddl), id_column)
