"""Build inverted-index postings for a shard: for every term, the documents that contain it and its frequency in each."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldspar.llm.batches import SLICE_BYTES, Batches, slice_text_batches
from foldspar.llm.words import split_words

SHARD_BYTES = 16 << 20


class Postings(NamedTuple):
    """One posting per (term, document) pair, sorted by both. ``lengths`` holds each document's token count."""

    terms: pa.Array
    term_numbers: np.ndarray
    text_numbers: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def iter_text_shards(
    batches: Batches, shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.Table]:
    """Group a partition's rows into Arrow tables of about ``shard_bytes``. Rows are never split."""
    buffered, n_bytes = [], 0
    for batch in slice_text_batches(batches, min(shard_bytes, SLICE_BYTES)):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= shard_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
    # Python workers are reused across tasks, so release the pool's freed buffers to make room for later stages.
    pa.default_memory_pool().release_unused()


def build_postings(shard: pa.Table, separators: str) -> Postings:
    """Build postings from the ASCII-lowercased ``text`` column. Terms are compared by their bytes, not by hash."""
    token_chunks, lengths = [], []
    for batch in slice_text_batches(shard.to_batches()):
        words = split_words(batch["text"], separators)
        token_chunks.append(words.strings())
        lengths.append(np.diff(words.bounds))
    encoded = pa.concat_arrays(token_chunks).dictionary_encode()
    lengths = np.concatenate(lengths)
    term_doc_keys = encoded.indices.to_numpy() * np.int64(len(shard)) + np.repeat(
        np.arange(len(shard)), lengths
    )
    unique_keys, counts = np.unique(term_doc_keys, return_counts=True)
    return Postings(
        encoded.dictionary, *np.divmod(unique_keys, len(shard)), counts, lengths
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. The key arrays must be non-negative and of equal length."""
    return np.flatnonzero(np.any([np.diff(key, prepend=-1) for key in keys], axis=0))
