"""Categorical encodings. Each is fitted once, kept as a DataFrame regardless of cardinality, and applied by a join.

The ``outputs`` parameter maps each output column name to the input column it encodes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, stddev_samp

from foldspar.functions.columns import column, map_values, fill_null
from foldspar.functions.dates import cyclical_encode
from foldspar.operators.aggregates import (
    category_as_string,
    distinct_values,
    exact_medians,
    group_counts,
)
from foldspar.operators.cleaning import add_columns
from foldspar.operators.joins import join_lookup, estimated_bytes_expr
from foldspar.operators.ordering import sort_with_index
from foldspar.sources.storage import checkpoint

GROUP_STATISTICS = ("mean", "median", "sum", "std", "min", "max")

_AGGREGATES = {
    "mean": avg,
    "sum": F.sum,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class Dictionary:
    """A lookup table from ``column_name`` and ``category`` to ``code``, with each column's cardinality and size."""

    entries: DataFrame
    n_categories: Mapping[str, int]
    n_bytes: Mapping[str, int]

    @classmethod
    def of(cls, entries: DataFrame) -> "Dictionary":
        """Build a dictionary and compute its sizes. ``entries`` should be cheap to re-read, such as a saved table."""
        sizes = (
            entries.groupBy("column_name")
            .agg(count("*"), estimated_bytes_expr(["category"]))
            .collect()
        )
        return cls(
            entries,
            {name: n for name, n, _ in sizes},
            {name: size for name, _, size in sizes},
        )

    def encode(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Add the encoded columns. Unseen categories are encoded as null."""
        for output, name in outputs.items():
            column_entries = self.entries.filter(col("column_name") == name)
            lookup_df = column_entries.select(
                col("category").alias("_category"), col("code").alias(output)
            )
            keyed_df = df.withColumn("_category", category_as_string(df, name))
            df = join_lookup(
                keyed_df, lookup_df, ["_category"], self.n_bytes.get(name, 0)
            ).drop("_category")
        return df


def rank_categories(
    distinct_df: DataFrame, start: Mapping[str, int] | None = None
) -> Dictionary:
    """Assign consecutive codes per column to the output of ``distinct_values``, from 0 or the column's ``start``.

    Strings sort by code point, numbers by value, and nulls last.
    """
    ranked = sort_with_index(
        distinct_df, ["column_name", "magnitude", "category"], output="rank"
    )
    stats_df = ranked.groupBy("column_name").agg(
        F.min("rank").alias("first"),
        count("*").alias("n"),
        estimated_bytes_expr(["category"]).alias("bytes"),
    )
    column_stats = {row["column_name"]: row for row in stats_df.collect()}
    offsets = {
        name: (start or {}).get(name, 0) - row["first"]
        for name, row in column_stats.items()
    }
    code = (col("rank") + map_values("column_name", offsets, 0)).cast("int")
    return Dictionary(
        ranked.select("column_name", "category", code.alias("code")),
        n_categories={name: row["n"] for name, row in column_stats.items()},
        n_bytes={name: row["bytes"] for name, row in column_stats.items()},
    )


def build_ordinal_dictionary(
    df: DataFrame, names: Sequence[str], start: int = 0
) -> Dictionary:
    """Assign consecutive codes to the sorted distinct values of each column, processing all columns in one pass."""
    return rank_categories(distinct_values(df, names), dict.fromkeys(names, start))


def label_encode(
    df: DataFrame, outputs: Mapping[str, str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Add each value's 0-based rank among the distinct values of ``fit_on``, which defaults to ``df``."""
    return build_ordinal_dictionary(
        df if fit_on is None else fit_on, list(outputs.values())
    ).encode(df, outputs)


def frequency_encode(
    df: DataFrame, outputs: Mapping[str, str], fit_on: DataFrame, unseen_count: int = 1
) -> DataFrame:
    """Add each value's occurrence count in ``fit_on``, using ``unseen_count`` for unseen values."""
    counts = group_counts(
        fit_on, list(dict.fromkeys(outputs.values()))
    ).withColumnRenamed("n_rows", "code")
    encoded = Dictionary.of(checkpoint(counts)).encode(df, outputs)
    return encoded.withColumns(
        {output: fill_null(output, unseen_count) for output in outputs}
    )


def group_stat_encode(
    df: DataFrame,
    group_col: str,
    value_col: str,
    stats: Sequence[str],
    fit_on: DataFrame,
    prefix: str | None = None,
) -> DataFrame:
    """Add ``<prefix>_<statistic>`` columns that aggregate ``value_col`` over the row's group in ``fit_on``.

    ``stats`` must come from ``GROUP_STATISTICS``. The median is exact and ``std`` is the sample
    standard deviation. Null or unseen groups get nulls.
    """
    if unknown := [name for name in stats if name not in GROUP_STATISTICS]:
        raise ValueError(
            f"unknown statistics {unknown}; choose from {list(GROUP_STATISTICS)}"
        )
    outputs = {name: f"{prefix or value_col}_{name}" for name in stats}
    non_null_df = fit_on.filter(column(group_col).isNotNull())
    agg_exprs = [
        _AGGREGATES[name](column(value_col)).alias(outputs[name])
        for name in stats
        if name != "median"
    ]
    stats_df = non_null_df.groupBy(column(group_col)).agg(
        count("*").alias("_members"), *agg_exprs
    )
    if "median" in stats:
        stats_df = stats_df.join(
            exact_medians(non_null_df, value_col, [group_col], outputs["median"]),
            group_col,
            "left",
        )
    return join_lookup(
        df,
        stats_df.select(column(group_col), *map(column, outputs.values())),
        [group_col],
    )


def group_cross_stats(
    df: DataFrame, group_col: str, outputs: Mapping[str, str], fit_on: DataFrame
) -> DataFrame:
    """Add ``<output>_mean`` and the exact distinct count ``<output>_distinct`` of the row's group in ``fit_on``."""
    agg_exprs = []
    for output, name in outputs.items():
        agg_exprs.append(avg(column(name)).alias(f"{output}_mean"))
        agg_exprs.append(count_distinct(column(name)).alias(f"{output}_distinct"))
    return join_lookup(
        df, fit_on.groupBy(column(group_col)).agg(*agg_exprs), [group_col]
    )


def cyclical_encode_fitted(
    df: DataFrame, outputs: Mapping[str, str], fit_on: DataFrame
) -> DataFrame:
    """Add ``sin_<output>`` and ``cos_<output>``, using the maximum value in ``fit_on`` as the period."""
    periods = fit_on.agg(*[F.max(column(name)) for name in outputs.values()]).first()
    encoded_cols = {}
    for (output, name), period in zip(outputs.items(), periods):
        encoded_cols |= cyclical_encode(name, period, output)
    return add_columns(df, encoded_cols)
