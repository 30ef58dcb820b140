"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from foldspar.functions.columns import column, fill_null
from foldspar.session import shuffle_partitions
from foldspar.sources.storage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.foldspar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

_ROW_OVERHEAD_BYTES = 64
# Salted chunks of a hot key may hash to the same partition, so each is a fraction of the average partition size.
_CHUNKS_PER_PARTITION = 8


def estimated_bytes_expr(names: Sequence[str]) -> Column:
    """Return an aggregate expression that overestimates the broadcast size of these columns in bytes."""
    row_bytes = octet_length(to_json(struct(*map(column, names)))) + _ROW_OVERHEAD_BYTES
    return fill_null(F.sum(row_bytes), 0)


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of a whole table using ``estimated_bytes_expr``."""
    return df.agg(estimated_bytes_expr(df.columns)).first()[0]


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the configured broadcast limit."""
    return n_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have one row per join key.

    The join is null-safe, and unmatched rows get nulls. The size of the lookup table is estimated first,
    unless ``lookup_bytes`` is given. If it is within ``spark.foldspar.broadcastLimitBytes``, the table
    is broadcast; otherwise the join shuffles, and hot keys are salted with a row hash to spread them over
    several tasks. Keep a unique key column in ``df``, because identical rows get the same salt.
    """
    if lookup_bytes is None:
        lookup_df = checkpoint(lookup_df)
        lookup_bytes = estimate_table_bytes(lookup_df)
    value_cols = [name for name in lookup_df.columns if name not in on]
    if conflicts := {name.lower() for name in value_cols} & {
        name.lower() for name in df.columns
    }:
        raise ValueError(f"the column names {sorted(conflicts)} are already taken")
    lookup_keys = [f"_lookup_{i}" for i in range(len(on))]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(on, lookup_keys)))
    join_conditions = [
        column(name).eqNullSafe(col(key)) for name, key in zip(on, lookup_keys)
    ]
    if fits_broadcast(df.sparkSession, lookup_bytes):
        return df.join(broadcast(lookup_df), join_conditions, "left").drop(*lookup_keys)

    hot_keys = broadcast(_find_hot_keys(df, on))
    n_salts = fill_null("_n_salts", 1)
    row_hash = xxhash64(
        *[
            column(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        ]
    )

    def add_salt(
        side_df: DataFrame, key_cols: Sequence[str], output: str, salt: Column
    ) -> DataFrame:
        key_hash = xxhash64(
            *[
                column(name).try_cast(df.schema[key].dataType)
                for name, key in zip(key_cols, on)
            ]
        )
        with_salt_counts = side_df.join(hot_keys, key_hash == col("_key_hash"), "left")
        return with_salt_counts.withColumn(output, salt).drop("_key_hash", "_n_salts")

    salted_df = add_salt(df, on, "_salt", pmod(row_hash, n_salts))
    replicated_df = add_salt(
        lookup_df, lookup_keys, "_copy", explode(sequence(lit(0), n_salts - 1))
    )
    joined = salted_df.join(
        replicated_df.hint("merge"),
        [*join_conditions, col("_salt") == col("_copy")],
        "left",
    )
    return joined.drop(*lookup_keys, "_salt", "_copy")


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that exceeds one chunk. The chunk count bounds the result size."""
    key_counts = checkpoint(
        df.groupBy(xxhash64(*map(column, on)).alias("_key_hash")).count()
    )
    n_chunks = _CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    rows_per_chunk = max(
        1.0, (key_counts.agg(F.sum("count")).first()[0] or 0) / n_chunks
    )
    hot_keys = key_counts.filter(col("count") > rows_per_chunk)
    return checkpoint(
        hot_keys.select(
            "_key_hash", ceil(col("count") / rows_per_chunk).alias("_n_salts")
        )
    )


def join_on_key(df: DataFrame, other_dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Left join feature tables or model outputs to ``df``, matching rows by a unique key rather than by position."""
    for other_df in other_dfs:
        common_cols = {name.lower() for name in df.columns} & {
            name.lower() for name in other_df.columns
        }
        if conflicts := common_cols - {key.lower()}:
            raise ValueError(f"the column names {sorted(conflicts)} are already taken")
        df = df.join(other_df, key, "left")
    return df
