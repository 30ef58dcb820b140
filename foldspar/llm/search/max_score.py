"""Block-Max MaxScore over one shard (Turtle and Flood, 1995; Chakrabarti and others, 2011; Ding and Suel, 2011).

A query's posting lists are sorted by score upper bound. The lowest, whose bounds sum to less than the top-k threshold,
are *non-essential*: no document can qualify on them alone, so only the other lists generate candidates. Candidates
are then pruned using the maxima of the non-essential blocks that cover them, and a block is decompressed only for
candidates that can still reach the threshold. Documents are processed in growing windows to vectorize each step.
"""

import numpy as np

from foldspar.llm.batches import lengths_to_offsets, concat_ranges
from foldspar.llm.search.blocks import PostingBlocks, decode_varints
from foldspar.llm.search.bm25 import Bm25

_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH = 8
# Limit on window size times query term count, which bounds memory use for very long queries.
_WINDOW_CELLS = 1 << 22


class TopKHeap:
    """A query's top ``k`` scores so far. Reused across shards, so that each starts from the current threshold."""

    def __init__(self, k: int) -> None:
        self.scores = np.zeros(k, np.int64)
        self.n_seen = 0

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top k. Inclusive, because a smaller id wins a tie."""
        return max(int(self.scores[0]), 1)

    def offer(self, scores: np.ndarray, n_texts: int) -> None:
        self.scores = np.sort(np.concatenate([self.scores, scores]))[
            len(scores) :
        ].copy()
        self.n_seen += n_texts


class ShardSearcher:
    """Runs queries against one shard's posting blocks, using corpus-wide statistics."""

    def __init__(self, blocks: PostingBlocks, scoring: Bm25) -> None:
        self._blocks, self._scoring = blocks, scoring
        self._n_texts = len(blocks.text_lengths)
        self._dampings = scoring.dampings(blocks.text_lengths)
        self._byte_starts = lengths_to_offsets(blocks.n_bytes)
        self._block_bounds = scoring.impact_bound(
            blocks.top_counts, blocks.least_spacings
        )
        self._term_bounds = np.maximum.reduceat(
            self._block_bounds, lengths_to_offsets(blocks.blocks_per_term)[:-1]
        )
        # With the composite key term id * n_texts + document index, one binary search finds the block for any pair.
        term_keys = np.repeat(
            np.arange(len(blocks.blocks_per_term)) * self._n_texts,
            blocks.blocks_per_term,
        )
        self._first_places = np.append(
            term_keys + blocks.first_texts, np.iinfo(np.int64).max
        )
        self._last_places = term_keys + blocks.last_texts

    def search(
        self, terms: np.ndarray, weights: np.ndarray, heap: TopKHeap
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the documents that enter the heap, by descending score and then index."""
        bounds = weights * self._term_bounds[terms]
        term_order = np.argsort(bounds)
        term_keys = terms[term_order] * self._n_texts
        weights = weights[term_order]
        cum_bounds = np.cumsum(bounds[term_order])
        hits, start = [np.zeros((2, 0), np.int64)], 0
        while start < self._n_texts and (
            pivot := np.searchsorted(cum_bounds, heap.threshold)
        ) < len(terms):
            window_size = min(
                max(_INITIAL_WINDOW_SIZE, _WINDOW_GROWTH * heap.n_seen),
                _WINDOW_CELLS // len(terms) + 1,
            )
            end = min(start + window_size, self._n_texts)
            docs, scores = self._candidates(
                term_keys[pivot:], weights[pivot:], start, end
            )
            docs, scores = self._complete(
                docs, scores, term_keys[:pivot], weights[:pivot], heap.threshold
            )
            heap.offer(scores, end - start)
            hits.append(np.stack([docs, scores]))
            start = end
        docs, scores = np.concatenate(hits, axis=1)
        top_k = np.argsort(-scores, kind="stable")[: len(heap.scores)]
        top_k = top_k[scores[top_k] >= heap.threshold]
        return docs[top_k], scores[top_k]

    def decompress(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the given blocks in order, returning each posting's document index and impact."""
        blocks = self._blocks
        sizes = self._blocks.n_postings[block_ids]
        values = decode_varints(
            blocks.payload[
                concat_ranges(self._byte_starts[block_ids], blocks.n_bytes[block_ids])
            ]
        )
        cum_gaps = np.cumsum(values[::2])
        docs = cum_gaps + np.repeat(
            blocks.first_texts[block_ids] - cum_gaps[lengths_to_offsets(sizes)[:-1]],
            sizes,
        )
        return docs, self._scoring.impact(values[1::2], self._dampings[docs])

    def _candidates(
        self, term_keys: np.ndarray, weights: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's documents that appear in an essential list, with partial scores from those lists."""
        first_blocks = np.searchsorted(self._last_places, term_keys + start)
        n_blocks = np.searchsorted(self._first_places, term_keys + end) - first_blocks
        block_ids = concat_ranges(first_blocks, n_blocks)
        docs, impacts = self.decompress(block_ids)
        term_scores = impacts * np.repeat(
            np.repeat(weights, n_blocks), self._blocks.n_postings[block_ids]
        )
        in_window = (docs >= start) & (docs < end)
        scores = np.zeros(end - start, np.int64)
        np.add.at(scores, docs[in_window] - start, term_scores[in_window])
        return np.flatnonzero(scores) + start, scores[scores > 0]

    def _complete(
        self,
        docs: np.ndarray,
        scores: np.ndarray,
        term_keys: np.ndarray,
        weights: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the non-essential lists, and return the candidates that reach the threshold with their full scores."""
        lookup_keys = term_keys[:, None] + docs
        block_ids = np.searchsorted(self._last_places, lookup_keys)
        in_block = self._first_places[block_ids] <= lookup_keys
        block_max = (
            weights[:, None]
            * self._block_bounds.take(block_ids, mode="clip")
            * in_block
        )
        # Tighten the upper bounds list by list, highest bound first, replacing block maxima with actual term scores.
        bounds = scores + block_max.sum(axis=0)
        active = np.flatnonzero(bounds >= threshold)
        for term in reversed(range(len(term_keys))):
            probes = active[in_block[term, active]]
            if len(probes):
                block_docs, impacts = self.decompress(
                    np.unique(block_ids[term, probes])
                )
                pos = np.searchsorted(block_docs, docs[probes])
                bounds[probes] += (
                    weights[term] * impacts[pos] * (block_docs[pos] == docs[probes])
                    - block_max[term, probes]
                )
                active = active[bounds[active] >= threshold]
        return docs[active], bounds[active]
