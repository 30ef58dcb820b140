"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad
from xxhash import xxh64_intdigest

from foldspar.functions.columns import ColumnLike, column
from foldspar.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    slice_text_batches,
)
from foldspar.llm.components import connected_components
from foldspar.llm.frames import (
    select_id_and_text,
    column_type_ddl,
    with_group_aggregates,
)
from foldspar.llm.gray_index import BLOCK_CODES, N_BITS, GrayIndex
from foldspar.llm.words import Words, split_words
from foldspar.operators.joins import join_lookup
from foldspar.sources.storage import checkpoint

# Matches the seed of Spark's xxhash64, so both produce the same hash for a shingle.
HASH_SEED = 42

_SHINGLES_AT_ONCE = 1 << 15


def _join_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Concatenate the words with one space after each, returning the bytes and the word offsets."""
    data = words.data.copy()
    mask_deltas = np.zeros(len(words.data) + 1, np.int8)
    data[words.ends] = ord(" ")
    mask_deltas[words.starts] += 1
    mask_deltas[words.ends + 1] -= 1
    return data[
        np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)
    ].tobytes(), lengths_to_offsets(words.ends - words.starts + 1)


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's unsigned SimHash: the bits that are set in over half of its shingles' XXH64 hashes."""
    words = split_words(texts)
    joined, word_starts = _join_words(words)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    all_first_words = concat_ranges(words.bounds[:-1], n_shingles)
    all_doc_indices = np.repeat(np.arange(len(texts)), n_shingles)

    bit_counts = np.zeros((N_BITS, len(texts)), np.uint64)
    for i in range(0, len(all_first_words), _SHINGLES_AT_ONCE):
        first_words, doc_indices = (
            all_first_words[i : i + _SHINGLES_AT_ONCE],
            all_doc_indices[i : i + _SHINGLES_AT_ONCE],
        )
        ends = (
            word_starts[
                np.minimum(first_words + shingle_words, words.bounds[doc_indices + 1])
            ]
            - 1
        )
        shingles = [
            joined[start:end]
            for start, end in zip(word_starts[first_words].tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)
        )
        runs = np.flatnonzero(np.diff(doc_indices, prepend=-1))
        bit_counts[:, doc_indices[runs]] += np.stack(
            [np.add.reduceat(hashes >> bit & 1, runs) for bit in range(N_BITS)]
        )
    return (
        np.packbits(2 * bit_counts > n_shingles, axis=0, bitorder="little")
        .T.copy()
        .view("<u8")
        .ravel()
    )


def as_hex(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(column(fingerprint)), N_BITS // 4, "0"))


def cluster_by_simhash(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
    *,
    shingle_words: int = 5,
    max_distance: int = 4,
    block_codes: int = BLOCK_CODES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning each row's id, signed ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. The search is exact. Text is ASCII-lowercased and split on ASCII whitespace, and every
    occurrence of a shingle is counted. A text with fewer than ``shingle_words`` words forms a single shingle.

    Null, empty or blank text has fingerprint 0 and is clustered like any other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are not read, and empty input
    returns no rows. Texts are read once and never shuffled, and fingerprints are deduplicated before the search. A
    very long text is hashed whole, using about twenty times its size in memory.
    """
    if shingle_words < 1 or not 0 <= max_distance < N_BITS:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {N_BITS - 1}"
        )

    def fingerprint_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches):
            yield {
                "id": batch["id"],
                "fingerprint": fingerprint_texts(batch["text"], shingle_words).view(
                    np.int64
                ),
            }

    texts = select_id_and_text(docs, id_column, text)
    fingerprints = checkpoint(
        map_batches(
            texts,
            fingerprint_batches,
            f"id {column_type_ddl(texts, 'id')}, fingerprint long",
        )
    )
    edges = GrayIndex.build(fingerprints, max_distance + 1, block_codes).links(
        max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = join_lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )
    grouped = with_group_aggregates(
        clustered, ["component"], "id", {"component_id": (F.min, "id")}
    )
    return grouped.select(col("id").alias(id_column), "fingerprint", "component_id")
