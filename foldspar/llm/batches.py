"""Executor-side conversion between Arrow batches and flat NumPy arrays, in chunks of bounded size.

Variable-length sequences are stored as a flat array plus ``offsets``: sequence ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldspar.sources.storage import ship_package

type Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20
_ROW_BYTES = 64


def _release_freed_memory() -> None:
    """Release unused memory held by the Arrow and libc allocators to the OS.

    Workers are reused across tasks, and neither allocator can use the other's free pages. Without this, a worker's
    memory footprint stays at the sum of both allocators' peaks for all subsequent stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Mapping[str, Any]]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition. It yields columns keyed by name, which are converted to the ``ddl`` schema."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema)
        _release_freed_memory()

    return df.mapInArrow(process_partition, ddl)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for operations that cannot be vectorized, such as file I/O."""

    def process_partition(batches: Batches) -> Iterator[dict[str, list]]:
        buffer, n_bytes = [], 0
        for row in func(row for batch in batches for row in _rows(batch)):
            buffer.append(row)
            n_bytes += _ROW_BYTES + sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if n_bytes >= SLICE_BYTES:
                yield _columns(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield _columns(buffer)

    return map_batches(df, process_partition, ddl)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
    for start in range(0, len(batch), rows_per_slice):
        yield from batch.slice(start, rows_per_slice).to_pylist()


def _columns(rows: list[dict]) -> dict[str, list]:
    return {name: [row[name] for row in rows] for name in rows[0]}


def slice_text_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches on row boundaries so that each slice's ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        split_points = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def wrap_bytes(values: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Cast each value to binary and add ``prefix`` and ``suffix``."""
    return pc.binary_join_element_wise(prefix, values.cast(pa.binary()), suffix, b"")


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
