"""Block-compressed posting lists for one shard. A block's header can be read without decompressing the block."""

import io
from typing import NamedTuple, Self

import numpy as np

from foldspar.llm.batches import lengths_to_offsets
from foldspar.llm.postings import Postings, run_starts

BLOCK_POSTINGS = 64


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2^35 as varints, returning the bytes and each value's offsets.

    Each byte holds seven bits, least significant first. The high bit is the continuation flag.
    """
    widths = sum(
        (values >> bits > 0 for bits in range(7, 35, 7)), np.ones(len(values), np.uint8)
    )
    offsets = lengths_to_offsets(widths)
    data = np.zeros(offsets[-1], np.uint8)
    pending = np.arange(len(values))
    for byte_index in range(widths.max(initial=0)):
        has_more = widths[pending] > byte_index + 1
        data[offsets[pending] + byte_index] = (
            values[pending] >> 7 * byte_index & 0x7F
        ) + 0x80 * has_more
        pending = pending[has_more]
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the integers written by ``encode_varints``."""
    ends = np.flatnonzero(data < 0x80) + 1
    starts = np.concatenate([[0], ends])[:-1]
    byte_indices = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 0x7F) << 7 * byte_indices, starts)


class PostingBlocks(NamedTuple):
    """Posting blocks ordered by term. ``payload`` interleaves delta-encoded document indices and term frequencies.

    A block's header stores its first and last document, its size, its maximum term frequency, and its minimum spacing
    (document length divided by term frequency). The last two bound the block's scores regardless of the rest of the
    corpus, so a shard is built in one pass and stays valid as the corpus grows.
    """

    text_lengths: np.ndarray
    blocks_per_term: np.ndarray
    first_texts: np.ndarray
    last_texts: np.ndarray
    n_postings: np.ndarray
    n_bytes: np.ndarray
    top_counts: np.ndarray
    least_spacings: np.ndarray
    payload: np.ndarray

    @classmethod
    def of(cls, postings: Postings, block_postings: int = BLOCK_POSTINGS) -> Self:
        _, term_ids, doc_indices, counts, lengths = postings
        starts = np.flatnonzero(
            (np.arange(len(term_ids)) - run_starts(term_ids)[term_ids]) % block_postings
            == 0
        )
        offsets = np.append(starts, len(term_ids))
        gaps = np.diff(doc_indices, prepend=0)
        gaps[starts] = 0
        payload, byte_offsets = encode_varints(np.column_stack([gaps, counts]).ravel())
        return cls(
            text_lengths=lengths,
            blocks_per_term=np.bincount(term_ids[starts]),
            first_texts=doc_indices[starts],
            last_texts=doc_indices[offsets[1:] - 1],
            n_postings=np.diff(offsets),
            n_bytes=np.diff(byte_offsets[2 * offsets]),
            top_counts=np.maximum.reduceat(counts, starts),
            least_spacings=np.minimum.reduceat(lengths[doc_indices] // counts, starts),
            payload=payload,
        )

    def to_bytes(self) -> bytes:
        """Serialize each array using the smallest dtype that fits its values."""
        buffer = io.BytesIO()
        for values in self:
            np.save(buffer, values.astype(np.min_scalar_type(values.max(initial=0))))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        buffer = io.BytesIO(data)
        *headers, payload = (np.load(buffer) for _ in cls._fields)
        return cls(*(values.astype(np.int64) for values in headers), payload)
