"""Cached matrix blocks for iterative learners.

Deserializing a row costs more than one iteration's arithmetic on it, so rows are deserialized only once.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from foldspar.functions.columns import ColumnLike, column
from foldspar.operators.batches import to_matrix
from foldspar.sources.storage import ship_package

_WORKSPACE_BYTES = 16 << 20


def to_row_blocks(
    df: DataFrame,
    values: ColumnLike,
    width: int,
    block_rows: int = 4096,
    prepare: Callable = np.asarray,
) -> RDD:
    """Pack consecutive arrays into ``block_rows`` x ``width`` matrices. A partition's last block may be smaller.

    ``prepare`` is applied to each matrix before serialization, so only its result is transferred.
    """

    def serialize_block(block: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps(prepare(block), pickle.HIGHEST_PROTOCOL)]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = np.empty((0, width))
        for batch in batches:
            rows = np.vstack([remainder, to_matrix(batch[0], width)])
            *full_blocks, remainder = np.split(
                rows, range(block_rows, len(rows) + 1, block_rows)
            )
            yield from map(serialize_block, full_blocks)
        if len(remainder):
            yield serialize_block(remainder)

    ship_package(df.sparkSession)
    blocks = df.select(column(values).alias("values")).mapInArrow(
        pack_partition, "block binary"
    )
    return blocks.rdd.map(lambda row: pickle.loads(row.block))


@contextmanager
def cached(blocks: RDD) -> Iterator[RDD]:
    """Persist the blocks in executor memory or on disk, and unpersist them on exit."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_over_blocks(
    blocks: RDD, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic`` over all blocks in order, so the result is bitwise reproducible."""

    def compute_partition_stats(
        partition: Iterator[np.ndarray],
    ) -> Iterator[np.ndarray]:
        # glibc retains freed memory up to twice the largest allocation it has freed. Allocate and free a large
        # array first, or each block's temporary arrays would be returned to the OS and page-faulted in again.
        np.empty(_WORKSPACE_BYTES, np.uint8)
        return map(statistic, partition)

    return blocks.mapPartitions(compute_partition_stats).reduce(add)
