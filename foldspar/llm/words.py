"""Vectorized tokenization into UTF-8 byte offsets, with 64-bit hashing of words and shingles."""

import re
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldspar.llm.batches import (
    lengths_to_offsets,
    wrap_bytes,
    flatten_bytes,
    concat_ranges,
)

# Word separators, as regex character class bodies that behave the same in Java and Python.
WHITE_SPACE = r"\x20\x09-\x0D"
ASCII_NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
ASCII_NON_LETTERS = r"\x00-\x40\x5B-\x60\x7B-\x7F"

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_UTF8_CHAR_LENGTHS = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window starting at each offset as a uint64, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        lengths = self.ends - self.starts
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths)),
            pa.py_buffer(self.data[concat_ranges(self.starts, lengths)]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash of each word that depends only on its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        first_chunk = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk ^ (lengths.astype(np.uint64) * GOLDEN_GAMMA))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for word_idx in pending:
            digest = blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest)
        return hashes

    def stems(self, n_characters: int) -> Self:
        """Truncate each word to at most ``n_characters`` characters."""
        ends = self.starts
        for _ in range(n_characters):
            ends = np.minimum(ends + _UTF8_CHAR_LENGTHS[self.data[ends]], self.ends)
        return self._replace(ends=ends)


def split_words(
    texts: pa.Array, separators: str = WHITE_SPACE, fold_case: bool = True
) -> Words:
    """Tokenize texts, which must be non-null. ``fold_case`` lowercases ASCII letters only."""
    data, text_bounds = flatten_bytes(
        wrap_bytes(pc.ascii_lower(texts) if fold_case else texts, b"", b" ")
    )
    delimiters = set(
        b"".join(re.findall(f"[{separators}]".encode(), bytes(range(256))))
    )
    in_word = np.frombuffer(
        data.tobytes().translate(
            bytes(value not in delimiters for value in range(256))
        ),
        bool,
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_bounds))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct ``width``-word shingle hashes per text. A shorter, non-empty text is one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    remaining = np.repeat(words.bounds[1:], n_words) - np.arange(len(hashes))
    shingles = hashes.copy()
    for offset in range(1, width):
        np.copyto(
            shingles[:-offset],
            mix64(shingles[:-offset]) + hashes[offset:],
            where=remaining[:-offset] > offset,
        )
    hash_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        sorted_hashes = np.sort(shingles[start : min(end, max(end - width, start) + 1)])
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        hash_sets.append(sorted_hashes[is_first])
    return hash_sets
