"""Benchmark data split into dictionary-encoded blocks, which tasks read from shared storage one at a time.

Each item's sliding windows are grouped into runs of consecutive windows. A run's *core* is the word span shared by
all its windows. If the core has no match, none of those windows can match, so one short search prunes the whole run.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from foldspar.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    concat_ranges,
    slice_text_batches,
)
from foldspar.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from foldspar.operators.joins import estimate_table_bytes
from foldspar.sources import storage
from foldspar.sources.task_files import stream_table

# A phrase spans `length` words from `start`. A run is `n_windows` such phrases with a stride of one word.
_PHRASE_DTYPE = np.dtype([("start", "<i4"), ("length", "<i4")])
_RUN_DTYPE = np.dtype(
    [*_PHRASE_DTYPE.descr, ("n_windows", "<i4"), ("item", "<i4"), ("core", "<i4")]
)
_BINARY_FIELD_DTYPES = {
    "words": np.dtype("<i4"),
    "runs": _RUN_DTYPE,
    "cores": _PHRASE_DTYPE,
}
_LIST_FIELDS = ("item_ids", "vocabulary")
_BLOCK_DDL = "item_ids array<string>, vocabulary array<binary>, words binary, runs binary, cores binary"


def _deduplicate_phrases(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct phrases and each input phrase's index into them. Compares exact words, not hashes."""
    phrase_ids = np.zeros(len(starts), np.int64)
    for offset in range(lengths.max(initial=0)):
        word_codes = np.where(
            offset < lengths, word_ids.take(starts + offset, mode="clip") + 1, 0
        )
        phrase_ids = pd.factorize(phrase_ids << 32 | word_codes)[0]
    first_indices = np.unique(phrase_ids, return_index=True)[1]
    return (
        np.rec.fromarrays(
            [starts[first_indices], lengths[first_indices]], _PHRASE_DTYPE
        ),
        phrase_ids,
    )


class BenchmarkBlock(NamedTuple):
    """A block of complete items, with ``words`` as ``vocabulary`` indices, window ``runs`` and distinct ``cores``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    runs: np.ndarray
    cores: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window_words: int) -> Self:
        tokenized = split_words(texts, ASCII_NON_ALPHANUMERIC)
        encoded = tokenized.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        n_words = np.diff(tokenized.bounds)
        n_windows = np.where(n_words > 0, np.maximum(n_words - window_words, 0) + 1, 0)

        max_run_size = window_words // 2 + 1
        n_runs = -(-n_windows // max_run_size)
        item_indices = np.repeat(np.arange(len(texts)), n_runs)
        offsets = max_run_size * concat_ranges(np.zeros_like(n_runs), n_runs)
        starts = tokenized.bounds[item_indices] + offsets
        lengths = np.minimum(n_words[item_indices], window_words)
        run_sizes = np.minimum(n_windows[item_indices] - offsets, max_run_size)
        cores, core_ids = _deduplicate_phrases(
            word_ids, starts + run_sizes - 1, lengths - run_sizes + 1
        )
        runs = np.rec.fromarrays(
            [starts, lengths, run_sizes, item_indices, core_ids], _RUN_DTYPE
        )
        return cls(item_ids, encoded.dictionary, word_ids, runs, cores)

    def windows_around(
        self, core_matched: np.ndarray
    ) -> tuple[np.ndarray, pd.DataFrame]:
        """Return the distinct windows of runs whose core matched, and their distinct (``window``, ``item``) pairs."""
        runs = self.runs[core_matched[self.runs["core"]]]
        lengths, item_indices = (
            np.repeat(runs[name], runs["n_windows"]) for name in ("length", "item")
        )
        windows, window_ids = _deduplicate_phrases(
            self.words, concat_ranges(runs["start"], runs["n_windows"]), lengths
        )
        return (
            windows,
            pd.DataFrame(
                {"window": window_ids, "item": item_indices}
            ).drop_duplicates(),
        )


def save_blocks(items: DataFrame, window_words: int, block_bytes: int) -> str:
    """Write (``id``, ``text``) rows to shared storage in blocks of about ``block_bytes`` and return the URI."""
    spark = items.sparkSession

    def serialize_blocks(batches: Batches) -> Iterator[dict]:
        for batch in slice_text_batches(batches, block_bytes):
            block = BenchmarkBlock.of(
                batch["id"], batch["text"], window_words
            )._asdict()
            list_fields = {
                name: to_list_array(block[name], np.array([0, len(block[name])]))
                for name in _LIST_FIELDS
            }
            yield list_fields | {
                name: [block[name].tobytes()] for name in _BINARY_FIELD_DTYPES
            }

    items = storage.checkpoint(items.distinct())
    n_blocks = max(1, math.ceil(estimate_table_bytes(items) / block_bytes))
    output_dir = storage.output_folder(spark, None, "benchmark")
    map_batches(
        items.repartition(n_blocks), serialize_blocks, _BLOCK_DDL
    ).write.parquet(output_dir)
    return storage.qualify_path(spark, output_dir)


def stream_blocks(uri: str) -> Iterator[BenchmarkBlock]:
    """Yield the blocks written by ``save_blocks``. Runs inside a Spark task."""
    for row in stream_table(uri, batch_rows=1):
        list_fields = {name: row[name][0].values for name in _LIST_FIELDS}
        binary_fields = {
            name: np.frombuffer(row[name][0].as_py(), dtype)
            for name, dtype in _BINARY_FIELD_DTYPES.items()
        }
        yield BenchmarkBlock(**list_fields, **binary_fields)
