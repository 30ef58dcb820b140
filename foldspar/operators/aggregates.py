"""Counts, data profiling and exact order statistics."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from foldspar.functions.columns import column
from foldspar.functions.geo import Point
from foldspar.operators.cleaning import is_missing
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import running_totals

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%; small counts are nearly exact.
SKETCH_BITS = 14


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as one row per column or per fold."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def category_as_string(df: DataFrame, name: str) -> Column:
    """Cast a column to string so that columns of any type can be stacked. NaN becomes null and -0 becomes 0."""
    value = column(name)
    if isinstance(df.schema[name].dataType, NumericType):
        value = when(~is_missing(df, name), value + 0)
    return value.cast("string")


def stack_categories(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``column_name``, ``category`` and ``magnitude``, a sort key for numeric values."""

    def to_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        magnitude = (
            when(~is_missing(df, name), column(name)) if is_numeric else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            magnitude.cast("double").alias("magnitude"),
            category_as_string(df, name).alias("category"),
        )

    return df.select(*map(column, keep), inline(array(*map(to_struct, names))))


def stack_numbers(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``value``, cast to double."""
    structs = [
        struct(
            lit(name).alias("column_name"), column(name).cast("double").alias("value")
        )
        for name in names
    ]
    return df.select(*map(column, keep), inline(array(*structs)))


def group_counts(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per ``column_name`` and ``category``, including nulls, in a single pass."""
    stacked_df = stack_categories(df, names, keep=by)
    return stacked_df.groupBy(*map(column, by), "column_name", "category").agg(
        count("*").alias("n_rows")
    )


def distinct_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the distinct rows of ``stack_categories``."""
    return stack_categories(df, names).distinct()


def approximate_cross_stats(df: DataFrame, by: str, names: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and ``approx_distinct`` per group and numeric ``column_name``.

    Sketches are merged on the map side, so a skewed group shuffles no more data than a small one.
    """

    def build_stats(name: str) -> Column:
        value = column(name)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            avg(value).alias("mean_value"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    stats_df = df.groupBy(column(by)).agg(
        array(*map(build_stats, names)).alias("columns")
    )
    return stats_df.select(column(by), inline("columns"))


def _percent_half_even(numerator: str, denominator: str) -> Column:
    """Round a percentage half to even at two decimals, using integers because doubles cannot detect exact ties."""
    hundredths = expr(f"(10000 * {numerator}) div {denominator}")
    midpoint_diff = 2 * expr(f"(10000 * {numerator}) % {denominator}") - col(
        denominator
    )
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (hundredths % 2 == 1))
    return (hundredths + round_up.cast("int")) / 100


def class_balance(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``share_pct`` and the balanced (inverse-frequency) ``weight`` for each class."""
    group_cols = [*map(column, by), column(label)]
    counts_df = (
        df.where(column(label).isNotNull())
        .groupBy(group_cols)
        .agg(count("*").alias("n_rows"))
    )
    totals_df = running_totals(
        counts_df.withColumn("classes", lit(1)), ["n_rows", "classes"], [label], by
    )
    return totals_df.select(
        *group_cols,
        "n_rows",
        _percent_half_even("n_rows", "total_n_rows").alias("share_pct"),
        expr("total_n_rows / (total_classes * n_rows)").alias("weight"),
    )


def class_weights(
    df: DataFrame, label: str, positive_weight: float | None = None
) -> DataFrame:
    """Add a balanced class ``weight``. If ``positive_weight`` is given, use it for label 1 and 1.0 otherwise."""
    if positive_weight is not None:
        return df.withColumn(
            "weight", when(column(label) == 1, positive_weight).otherwise(1.0)
        )
    return join_lookup(
        df, class_balance(df, label).select(column(label), "weight"), [label]
    )


def null_profile(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``missing_pct`` per ``column_name`` in a single pass."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(is_missing(df, name)).alias("n_missing"),
        )
        for name in names
    ]
    counts_df = df.groupBy(*map(column, by)).agg(
        count("*").alias("n_rows"), array(*null_counts).alias("columns")
    )
    profile_df = counts_df.select(*map(column, by), "n_rows", inline("columns"))
    return profile_df.withColumn(
        "missing_pct", try_divide(100 * col("n_missing"), "n_rows")
    )


def bounding_box(df: DataFrame, lat: str, lon: str) -> dict[str, Point]:
    """Return the ``min`` and ``max`` corners of the bounding box as constant points."""
    south, west, north, east = df.agg(
        F.min(column(lat)), F.min(column(lon)), F.max(column(lat)), F.max(column(lon))
    ).first()
    return {"min": Point.fixed(south, west), "max": Point.fixed(north, east)}


def exact_medians(
    df: DataFrame, value: str, by: Sequence[str] = (), output: str = "median"
) -> DataFrame:
    """Compute the exact median of non-missing values per group, averaging the middle two for even counts.

    Spark's ``median`` holds all of a group's distinct values in one task's memory. This uses a distributed
    sort of the value counts instead. Groups with only missing values are omitted.
    """
    valid_df = df.where(~is_missing(df, value))
    counts_df = valid_df.groupBy(
        *map(column, by), column(value).alias("_value")
    ).count()
    return medians_from_counts(counts_df, "_value", by, output)


def medians_from_counts(
    counts_df: DataFrame, value: str, by: Sequence[str] = (), output: str = "median"
) -> DataFrame:
    """Compute ``exact_medians`` from a DataFrame with a precomputed ``count`` for each value."""
    middle_df = running_totals(counts_df, ["count"], [value], by).where(
        "2 * running_count >= total_count AND 2 * (running_count - count) <= total_count"
    )
    return middle_df.groupBy(*map(column, by)).agg(avg(column(value)).alias(output))


def with_overall_group(df: DataFrame, group: str) -> DataFrame:
    """Emit each row twice for a rollup: with ``level`` = ``group``, and with ``level`` 'all' and group 'ALL'."""
    group_struct = struct(lit(group).alias("level"), column(group).alias(group))
    overall_struct = struct(lit("all").alias("level"), lit("ALL").alias(group))
    other_cols = [column(name) for name in df.columns if name != group]
    return df.select(inline(array(group_struct, overall_struct)), *other_cols)


def summarize_folds(
    scores_df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add each score's unweighted ``_mean`` and population ``_std`` within ``by``. Expects one row per fold."""
    window = Window.partitionBy(*map(column, by))
    statistics = {"mean": avg, "std": stddev_pop}
    return scores_df.withColumns(
        {
            f"{name}_{suffix}": statistic(column(name)).over(window)
            for name in names
            for suffix, statistic in statistics.items()
        }
    )
