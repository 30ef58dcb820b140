"""Ranks and running totals over a whole table, or over groups of any size.

A standard window sends each group, or the whole table, to one task. Here the rows are range-partitioned
into blocks instead, so a large group spans several blocks. Windows are evaluated within each block, and
a group's state is propagated between blocks through a summary of at most two rows per block.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from foldspar.functions.columns import ColumnLike, column, complex_literal, fill_null
from foldspar.sources.storage import checkpoint

BLOCK = "_block"
GROUP = "_group"
POSITION = "_position"


class PositionedRows(NamedTuple):
    """Rows with ``GROUP``, ``BLOCK`` and a 0-based ``POSITION`` that is consecutive across all groups."""

    rows: DataFrame
    n_rows: int
    n_blocks: int


def _sort_into_blocks(
    df: DataFrame, order_by: Sequence[ColumnLike], partition_by: Sequence[str]
) -> DataFrame:
    sort_keys = [column(key).asc_nulls_last() for key in (*partition_by, *order_by)]
    helper_cols = {
        GROUP: struct(*map(column, partition_by)) if partition_by else lit(0),
        BLOCK: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    # Range bounds come from a sample. The checkpoint makes every later pass see the same blocks.
    return checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(helper_cols)
    )


def assign_row_positions(
    df: DataFrame, order_by: Sequence[ColumnLike], partition_by: Sequence[str] = ()
) -> PositionedRows:
    """Sort by group and then by ``order_by``, nulls last, and number the rows with one shuffle."""
    sorted_df = _sort_into_blocks(df, order_by, partition_by)
    block_stats = sorted(
        sorted_df.groupBy(BLOCK).agg(F.min(POSITION), count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 1)
    n_rows = 0
    for block, first_id, size in block_stats:
        offsets[block] = n_rows - first_id
        n_rows += size
    position = col(POSITION) + get(complex_literal(offsets, "array<bigint>"), BLOCK)
    return PositionedRows(
        sorted_df.withColumn(POSITION, position), n_rows, len(offsets)
    )


def block_window(descending: bool = False) -> WindowSpec:
    """Return a window over a group's rows within one block, ordered by position."""
    return Window.partitionBy(BLOCK, GROUP).orderBy(
        desc(POSITION) if descending else POSITION
    )


def running_block_window(descending: bool = False) -> WindowSpec:
    """Return ``block_window`` with a cumulative frame that ends at the current row."""
    return block_window(descending).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def other_blocks_window(later: bool = False) -> WindowSpec:
    """Return a window over the summaries of a group's earlier or later blocks, with the nearest block last."""
    window = Window.partitionBy(GROUP).orderBy(desc(BLOCK) if later else BLOCK)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def carry_across_blocks(
    df: DataFrame,
    block_aggs: Mapping[str, Column],
    carry_exprs: Mapping[str, Column],
    agg_input_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``carry_exprs``, which apply ``other_blocks_window`` to the per-block aggregates ``block_aggs``.

    The added columns are null for a group contained in one block. Only a block's first and last group can
    span other blocks, which limits the broadcast to two rows per block regardless of the number of groups.
    ``agg_input_df`` optionally provides the same rows in a form that is cheaper to aggregate.
    """
    agg_exprs = [expr.alias(name) for name, expr in block_aggs.items()]
    block_summaries = (
        (df if agg_input_df is None else agg_input_df)
        .groupBy(BLOCK, GROUP)
        .agg(*agg_exprs)
    )
    multi_block_groups = (
        block_summaries.withColumns(
            {**carry_exprs, "_n_blocks": count("*").over(Window.partitionBy(GROUP))}
        )
        .filter("_n_blocks > 1")
        .select(BLOCK, GROUP, *map(column, carry_exprs))
    )
    return df.join(broadcast(multi_block_groups), [BLOCK, GROUP], "left")


def sort_with_index(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
    output: str = "row_index",
) -> DataFrame:
    """Number the rows from 0 in ascending order, nulls last, within each ``partition_by`` group.

    End ``order_by`` with a unique key, or the order of ties is arbitrary.
    """
    sorted_df = assign_row_positions(df, order_by, partition_by).rows
    index = col(POSITION)
    if partition_by:
        sorted_df = carry_across_blocks(
            sorted_df,
            {"_first": F.min(POSITION)},
            {"_start": F.min("_first").over(other_blocks_window())},
        )
        index -= coalesce("_start", F.min(POSITION).over(running_block_window()))
    return sorted_df.select(*map(column, df.columns), index.alias(output))


def running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum ``running_<col>``, including the current row, and the group total ``total_<col>``."""
    carry_exprs, output_cols = {}, []
    full_block_window = block_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for name in value_cols:
        sum_expr = F.sum(column(name))
        carry_exprs[f"_before_{name}"] = sum_expr.over(other_blocks_window())
        carry_exprs[f"_after_{name}"] = sum_expr.over(other_blocks_window(later=True))
        before = fill_null(f"_before_{name}", 0)
        after = fill_null(f"_after_{name}", 0)
        output_cols.append(
            (before + fill_null(sum_expr.over(running_block_window()), 0)).alias(
                f"running_{name}"
            )
        )
        output_cols.append(
            (before + fill_null(sum_expr.over(full_block_window), 0) + after).alias(
                f"total_{name}"
            )
        )
    sorted_df = _sort_into_blocks(df, order_by, partition_by)
    sorted_df = carry_across_blocks(
        sorted_df, {name: F.sum(column(name)) for name in value_cols}, carry_exprs
    )
    return sorted_df.select(*map(column, df.columns), *output_cols)


def preview(
    df: DataFrame, n: int, order_by: Sequence[str], tail: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows, with a 1-based ``line_no`` in ascending order."""
    sort_keys = [column(name) for name in order_by]
    limited = df.orderBy(
        [key.desc() for key in sort_keys] if tail else sort_keys
    ).limit(n)
    sorted_rows = sort_array(
        collect_list(struct(struct(*sort_keys).alias("key"), struct("*").alias("row")))
    )
    numbered = limited.agg(sorted_rows.alias("lines")).select(
        posexplode("lines").alias("place", "line")
    )
    return numbered.select((col("place") + 1).alias("line_no"), "line.row.*")
