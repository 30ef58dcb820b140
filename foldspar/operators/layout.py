"""Deterministic partitioning for tables that iterative training algorithms read many times."""

import math

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.columns import column
from foldspar.sources.storage import checkpoint

# Partitions up to the first size are not worth splitting; above the second they are slow to recompute.
SMALL_PARTITION_ROWS = 16_000
MAX_PARTITION_ROWS = 2_000_000


def choose_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return the core count, or a power of two for a small table so that concurrent jobs share the cores evenly."""
    useful_parallelism = 2 ** math.ceil(
        math.log2(max(n_rows / SMALL_PARTITION_ROWS, 1))
    )
    return min(useful_parallelism, spark.sparkContext.defaultParallelism)


def choose_num_partitions(n_rows: int, work_per_row: int = 1) -> int:
    """Choose a partition count from the workload alone. Count and size grow at the same rate, up to the size limit."""
    balanced_count = math.sqrt(n_rows * work_per_row / SMALL_PARTITION_ROWS)
    return max(1, math.ceil(balanced_count), math.ceil(n_rows / MAX_PARTITION_ROWS))


def repartition_and_checkpoint(
    df: DataFrame, key: str, train_filter: str = "true", work_per_row: int = 1
) -> tuple[DataFrame, int]:
    """Hash-partition and sort by the unique key, checkpoint, and count the rows that match ``train_filter``.

    Estimators draw random numbers per partition and in row order. With this layout a fit depends on the training
    rows and the seed, not on the other rows, on how the input was stored or on the size of the cluster.
    """
    n_train = df.filter(train_filter).count()
    partitioned = df.repartition(
        choose_num_partitions(n_train, work_per_row), column(key)
    ).sortWithinPartitions(column(key))
    return checkpoint(partitioned), n_train


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Spread expensive per-row work over all cores. Shuffles only if the input has fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, column(key))
        if df.rdd.getNumPartitions() < n_cores
        else df
    )
