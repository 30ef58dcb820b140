"""Compute exact ROC AUC for multiple keys at once from an RDD of score arrays.

Each block's distinct scores and their counts are shuffled by score range. Concordant pairs are counted within each
range, and cross-range pairs are derived from the per-range class totals.
"""

import math
from collections.abc import Hashable, Iterable, Iterator
from itertools import pairwise

import numpy as np
from pyspark import RDD

RANGE_ROWS = 1 << 20

_SAMPLES_PER_RANGE = 256


def _compute_range_bounds(scores: RDD, n_partitions: int) -> dict[Hashable, np.ndarray]:
    """Sample score boundaries that split each key's rows into ranges of about ``RANGE_ROWS`` rows.

    The boundaries affect only load balancing, not the resulting AUC.
    """
    stride = math.ceil(RANGE_ROWS / _SAMPLES_PER_RANGE)
    n_samples = RANGE_ROWS // stride
    samples = scores.mapValues(lambda block: block[1][::stride].copy()).groupByKey(
        n_partitions
    )
    return samples.mapValues(
        lambda arrays: np.sort(np.concatenate(list(arrays)))[n_samples::n_samples]
    ).collectAsMap()


def _count_pairs(pieces: Iterable[tuple]) -> tuple[float, float, float]:
    """Return the positive, negative and concordant pair counts for one score range. Ties count as half a pair."""
    (pos_scores, pos_counts), (neg_scores, neg_counts) = (
        map(np.concatenate, zip(*slices)) for slices in zip(*pieces)
    )
    order = neg_scores.argsort(kind="stable")
    neg_scores = neg_scores[order]
    cum_neg = np.cumulative_sum(neg_counts[order], dtype=float, include_initial=True)
    neg_below = (
        cum_neg[neg_scores.searchsorted(pos_scores, "left")]
        + cum_neg[neg_scores.searchsorted(pos_scores, "right")]
    ) / 2
    return float(pos_counts.sum()), float(cum_neg[-1]), float(neg_below @ pos_counts)


def compute_exact_auc(
    scores: RDD, n_rows: int, n_keys: int
) -> dict[Hashable, float | None]:
    """Return the exact ROC AUC for each key, or None for a key that is missing either class.

    ``scores`` contains ``(key, (is_positive, scores))`` blocks, with up to ``n_rows`` rows per key.
    """
    n_partitions = max(
        scores.context.defaultParallelism, math.ceil(n_keys * n_rows / (8 * RANGE_ROWS))
    )
    bounds = (
        _compute_range_bounds(scores, scores.getNumPartitions())
        if n_rows > RANGE_ROWS
        else {}
    )

    def split_by_range(block: tuple) -> Iterator[tuple]:
        key, (is_positive, block_scores) = block
        class_slices = []
        for class_mask in (is_positive, ~is_positive):
            values, counts = np.unique(
                block_scores.compress(class_mask), return_counts=True
            )
            counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            offsets = [0, *values.searchsorted(bounds.get(key, [])), len(values)]
            class_slices.append(
                [
                    (values[start:end], counts[start:end])
                    for start, end in pairwise(offsets)
                ]
            )
        return (
            ((key, range_index), piece)
            for range_index, piece in enumerate(zip(*class_slices))
        )

    totals = {}
    for (key, _), stats in sorted(
        scores.flatMap(split_by_range)
        .groupByKey(n_partitions)
        .mapValues(_count_pairs)
        .collect()
    ):
        n_pos, n_neg, concordant = totals.get(key, (0, 0, 0))
        totals[key] = (
            n_pos + stats[0],
            n_neg + stats[1],
            concordant + stats[2] + stats[0] * n_neg,
        )
    return {
        key: concordant / (n_pos * n_neg) if n_pos and n_neg else None
        for key, (n_pos, n_neg, concordant) in totals.items()
    }
