"""An exact Hamming distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Fingerprints are globally sorted by Gray rank and split into blocks. The levels above the blocks are DataFrames that
Spark traverses top-down in node pairs; the levels within a block form a ``gray_tree``. Two blocks are compared only
if their shared bits are within the distance limits.

The top of the index covers only the leading bits, which prune poorly on their own. The index is therefore built in
several *orders*, each rotating a different bit segment to the front. By the pigeonhole principle, a near pair differs
in at most ``max_distance // n_orders`` bits in some segment, so each order can also prune on that limit without
missing any pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    get,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from foldspar.functions.columns import complex_literal
from foldspar.llm.batches import Batches, map_batches
from foldspar.llm.gray_tree import HammingLimits, find_spanning_edges
from foldspar.operators.ordering import POSITION, assign_row_positions
from foldspar.session import shuffle_partitions
from foldspar.sources import storage

N_BITS = 64
BLOCK_CODES = 1 << 15
FANOUT = 16

# Flipping the sign bit makes Spark's signed sort order match the unsigned rank order.
_SIGN_BIT = -(1 << N_BITS - 1)


def _compute_gray_ranks(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Compute each fingerprint's Gray ``rank`` in every ``order``, as a prefix XOR from the most significant bit."""
    code = col("fingerprint")
    rotated = [
        shiftleft(code, bits).bitwiseOR(shiftrightunsigned(code, N_BITS - bits))
        for bits in rotations
    ]
    ranked = fingerprints.select(posexplode(array(*rotated)).alias("order", "rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked


def _ranks_to_gray_codes(ranks: pa.ListScalar) -> np.ndarray:
    sorted_ranks = np.sort(ranks.values.to_numpy().view(np.uint64))
    return sorted_ranks ^ (sorted_ranks >> 1)


def _group_nodes(nodes: DataFrame, group_size: int, contents_agg: Column) -> DataFrame:
    """Build one parent per ``group_size`` consecutive nodes, with the ``mask`` and ``pattern`` of their shared bits."""
    common_ones = bit_and("pattern")
    common_zeros = bit_and(col("mask").bitwiseXOR(col("pattern")))
    grouped = nodes.withColumn("run", expr(f"node DIV {group_size}")).groupBy(
        "order", "run"
    )
    parents = grouped.agg(
        common_ones.bitwiseOR(common_zeros).alias("mask"),
        common_ones.alias("pattern"),
        contents_agg,
    )
    return parents.withColumnRenamed("run", "node")


@dataclass(frozen=True)
class GrayIndex:
    """A Gray-order index: ``blocks`` of ``ranks``, and the ``levels`` above them from the bottom up to the roots."""

    blocks: DataFrame
    levels: list[DataFrame]
    turns: list[int]

    @classmethod
    def build(
        cls, fingerprints: DataFrame, n_orders: int, block_codes: int = BLOCK_CODES
    ) -> Self:
        """Index the distinct ``fingerprint`` values. ``n_orders`` and ``block_codes`` affect only search cost."""
        if not 1 <= n_orders <= N_BITS or block_codes < 1:
            raise ValueError(
                f"n_orders must lie between 1 and {N_BITS}, and block_codes must be positive"
            )
        rotations = [N_BITS * order // n_orders for order in range(n_orders)]
        ranked = _compute_gray_ranks(
            fingerprints.select("fingerprint").distinct(), rotations
        )
        positioned = assign_row_positions(
            ranked, [col("rank").bitwiseXOR(_SIGN_BIT)], ["order"]
        )
        leaves = positioned.rows.selectExpr(
            "order",
            f"{POSITION} AS node",
            "-1L AS mask",
            "rank ^ shiftrightunsigned(rank, 1) AS pattern",
            "rank",
        )
        blocks = storage.save_table(
            _group_nodes(leaves, block_codes, collect_list("rank").alias("ranks")),
            storage.output_folder(fingerprints.sparkSession, None, "gray-index"),
        )
        children = collect_list(struct("node", "mask", "pattern")).alias("children")
        levels = [_group_nodes(blocks, FANOUT, children)]
        while block_codes * FANOUT ** len(levels) < positioned.n_rows:
            levels.append(_group_nodes(levels[-1], FANOUT, children))
        return cls(blocks, levels, rotations)

    def _reaches(self, max_distance: int) -> list[HammingLimits]:
        widths = np.diff([*self.turns, N_BITS]).tolist()
        segment_limit = max_distance // len(widths)
        return [
            HammingLimits(
                max_distance, (1 << N_BITS) - (1 << N_BITS - width), segment_limit
            )
            for width in widths
        ]

    def block_pairs(self, max_distance: int) -> DataFrame:
        """Return candidate block pairs (``order``, ``one``, ``other``) that may hold a pair within ``max_distance``."""
        limits = self._reaches(max_distance)
        leading_mask = get(
            complex_literal(
                [limit.leading - (1 << N_BITS) for limit in limits], "array<bigint>"
            ),
            "order",
        )
        diff_bits = expr("(one.pattern ^ other.pattern) & one.mask & other.mask")
        within_limits = (bit_count(diff_bits) <= max_distance) & (
            bit_count(diff_bits.bitwiseAND(leading_mask)) <= limits[0].n_leading
        )
        pairs = self.levels[-1].selectExpr("order", "node AS one", "node AS other")
        for level in reversed(self.levels):
            pairs = (
                _join_node_contents(pairs, level, "children")
                .withColumn("one", explode("one_children"))
                .withColumn("other", explode("other_children"))
                .filter((col("one.node") <= col("other.node")) & within_limits)
                .selectExpr("order", "one.node AS one", "other.node AS other")
            )
        return pairs

    def links(self, max_distance: int) -> DataFrame:
        """Return fingerprint edges (``one``, ``other``) with the same components as all pairs within ``max_distance``.

        Each block pair emits a spanning forest, so a cluster of near-duplicates never expands into all of its pairs.
        """
        limits = self._reaches(max_distance)
        rotations = self.turns

        def search_block_pairs(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for order, left, right in zip(
                    batch["order"].to_pylist(), batch["one_ranks"], batch["other_ranks"]
                ):
                    endpoints = find_spanning_edges(
                        _ranks_to_gray_codes(left),
                        _ranks_to_gray_codes(right) if right.is_valid else None,
                        limits[order],
                    )
                    unrotated = [
                        (codes >> rotations[order])
                        | (codes << N_BITS - rotations[order])
                        for codes in endpoints
                    ]
                    yield {
                        "one": unrotated[0].view(np.int64),
                        "other": unrotated[1].view(np.int64),
                    }

        candidate_pairs = (
            _join_node_contents(self.block_pairs(max_distance), self.blocks, "ranks")
            .withColumn(
                "other_ranks", when(col("one") != col("other"), col("other_ranks"))
            )
            .repartition(
                shuffle_partitions(self.blocks.sparkSession), "order", "one", "other"
            )
        )
        return map_batches(candidate_pairs, search_block_pairs, "one long, other long")


def _join_node_contents(
    pairs: DataFrame, nodes: DataFrame, column_name: str
) -> DataFrame:
    """Join ``column_name`` from both nodes of each pair, as ``one_<column_name>`` and ``other_<column_name>``."""
    for side in ("one", "other"):
        side_nodes = nodes.selectExpr(
            "order", f"node AS {side}", f"{column_name} AS {side}_{column_name}"
        )
        pairs = pairs.join(side_nodes.hint("merge"), ["order", side])
    return pairs
