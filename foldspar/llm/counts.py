"""Corpus-wide key counts and per-document sums of key values, for models of any size.

A count model grows with its corpus, so it is kept as a distributed table. Heavy hitters (keys above a fixed fraction
of all occurrences) are broadcast, which resolves most lookups map-side. The remaining keys go through a join that is
free of hot keys. The threshold only splits the work, in the same way at any scale; it does not affect the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, monotonically_increasing_id

from foldspar.functions.columns import fill_null
from foldspar.llm.batches import Batches, to_list_array, map_batches, slice_text_batches
from foldspar.llm.frames import column_type_ddl
from foldspar.sources.storage import checkpoint

# Maps texts to their signed 64-bit keys (at least one per text) and the offsets delimiting each text's keys.
type KeyFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 5_000_000
_MAX_BUFFERED_KEYS = 2_000_000


def count_keys(texts: DataFrame, find_keys: KeyFinder) -> DataFrame:
    """Return the ``count`` of each ``key`` in the ``text`` column. Each task pre-aggregates before the shuffle."""

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> dict[str, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        indices, unique_keys = pd.factorize(keys)
        return {
            "key": unique_keys,
            "count": np.bincount(indices, counts).astype(np.int64),
        }

    def count_partition(batches: Batches) -> Iterator[dict]:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(np.unique(find_keys(batch["text"])[0], return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_KEYS:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)

    partial_counts = map_batches(
        texts.select("text"), count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def find_heavy_hitters(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return rows whose ``count`` exceeds 1 / ``max_rows`` of the total. Fewer than ``max_rows`` rows can qualify."""
    total = counts.agg(fill_null(F.sum("count"), 0)).first()[0]
    return counts.where(col("count") > total // max(max_rows, 1))


def sum_over_keys(
    docs: DataFrame,
    find_keys: KeyFinder,
    heavy_hitters: DataFrame,
    lookup_rare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each ``id`` and ``text`` row, return ``id``, ``n_keys`` and each value column summed over the text's keys.

    ``heavy_hitters`` holds ``key`` and double-typed value columns for a bounded number of keys. ``lookup_rare``
    takes a DataFrame of all remaining keys in the texts and returns the same columns for each of them.
    """
    value_cols = [name for name in heavy_hitters.columns if name != "key"]
    lookup = heavy_hitters.toArrow()
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        {name: lookup[name].to_numpy() for name in lookup.column_names}
    )

    def sum_heavy_hitters(batches: Batches) -> Iterator[dict]:
        key_index = pd.Index(lookup_bc.value["key"])
        values = {name: np.append(lookup_bc.value[name], 0.0) for name in value_cols}
        for batch in slice_text_batches(batches):
            keys, offsets = find_keys(batch["text"])
            indices = key_index.get_indexer(keys)
            misses = np.flatnonzero(indices < 0)
            sums = {
                name: np.add.reduceat(values[name][indices], offsets[:-1])
                for name in value_cols
            }
            rare_keys = to_list_array(keys[misses], np.searchsorted(misses, offsets))
            yield {
                "id": batch["id"],
                "n_keys": np.diff(offsets),
                "rare": rare_keys,
                **sums,
            }

    ddl = ", ".join(
        [
            f"id {column_type_ddl(docs, 'id')}, n_keys long, rare array<long>",
            *[f"{n} double" for n in value_cols],
        ]
    )
    partial_sums = checkpoint(
        map_batches(docs, sum_heavy_hitters, ddl).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_keys = partial_sums.select("row", explode("rare").alias("key"))
    # Both join sides are plain shuffles, so Spark can split a key that is skewed only in the texts being scored.
    rare_values = rare_keys.join(
        checkpoint(lookup_rare(rare_keys.select("key").distinct())).hint("merge"), "key"
    )
    rare_sums = rare_values.groupBy("row").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in value_cols]
    )
    sums = [
        (col(name) + fill_null(f"rare_{name}", 0.0)).alias(name) for name in value_cols
    ]
    return partial_sums.join(rare_sums, "row", "left").select("id", "n_keys", *sums)
