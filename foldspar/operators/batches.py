"""Distributed linear algebra on Arrow batches.

Statistics with d x d or k x d terms per row are far cheaper as one matrix product per batch than as
one aggregate expression per term. Each task computes partial sums, Spark aggregates them, and only the
total, whose size is independent of the row count, is collected to the driver.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, posexplode

from foldspar.functions.columns import ColumnLike, column
from foldspar.functions.numeric import replace_non_finite
from foldspar.sources.storage import ship_package

# Tolerance, relative to the sum of squares, below which variance is treated as rounding error.
_EPSILON = 1e-12


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a rows x width matrix."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame,
    values: Sequence[ColumnLike],
    statistic: Callable[[np.ndarray], np.ndarray],
    by: ColumnLike | None = None,
) -> dict[int, np.ndarray]:
    """Return the flattened sum of ``statistic`` over rows x ``values`` matrices per group, with nulls as NaN.

    ``by`` is a low-cardinality integer column, such as a fold number; if omitted, the only key is 0. An empty
    DataFrame returns an empty dict.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            groups, *columns = (
                array.to_numpy(zero_copy_only=False) for array in batch.columns
            )
            rows = np.column_stack(columns)
            for group in np.unique(groups).tolist():
                sums[group] = (
                    sums.get(group, 0.0) + statistic(rows[groups == group]).ravel()
                )
        if sums:
            yield pa.record_batch(
                {
                    "group": list(sums),
                    "sums": from_matrix(np.stack(list(sums.values()))),
                }
            )

    ship_package(df.sparkSession)
    input_cols = [
        column(value).cast("double").alias(f"x{index}")
        for index, value in enumerate(values)
    ]
    keyed_df = df.select(
        (lit(0) if by is None else column(by)).cast("bigint").alias("group"),
        *input_cols,
    )
    partials = keyed_df.filter(col("group").isNotNull()).mapInArrow(
        sum_partition, "group bigint, sums array<double>"
    )
    sums_df = (
        partials.select("group", posexplode("sums"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    totals = sums_df.toArrow().sort_by([("group", "ascending"), ("pos", "ascending")])
    keys = totals["group"].to_numpy()
    sums = totals["sum"].to_numpy()
    return {key: sums[keys == key] for key in np.unique(keys).tolist()}


@dataclass(frozen=True)
class Moments:
    """The Gram matrix of ``[1, x - origin]``. Moments with the same origin can be added."""

    origin: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.origin, self.products + other.products)

    @property
    def n_rows(self) -> int:
        return round(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.products[0, 1:] / self.n_rows

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix: the population covariance times the row count."""
        if not np.isfinite(self.products).all():
            raise ValueError(
                "covariances need finite values; fill the missing ones first"
            )
        sums = self.products[0, 1:]
        return self.products[1:, 1:] - np.outer(sums, sums) / self.n_rows


def _column_means(df: DataFrame, values: Sequence[ColumnLike]) -> np.ndarray:
    """Return the column means. Centring on them avoids catastrophic cancellation in the variance."""
    return np.array(
        [
            mean or 0.0
            for mean in df.agg(*[avg(column(value)) for value in values]).first()
        ]
    )


def compute_moments(
    df: DataFrame, values: Sequence[ColumnLike], by: ColumnLike | None = None
) -> dict[int, Moments]:
    """Compute means and covariances of columns without nulls, grouped as in ``sum_over_batches``."""
    origin = _column_means(df, values)

    def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
        design_matrix = np.column_stack([np.ones(len(rows)), rows - origin])
        return design_matrix.T @ design_matrix

    sums = sum_over_batches(df, values, compute_gram_matrix, by)
    return {
        key: Moments(origin, products.reshape(len(values) + 1, -1))
        for key, products in sums.items()
    }


def pairwise_correlations(df: DataFrame, names: Sequence[str]) -> np.ndarray:
    """Compute Pearson's r for each column pair over rows where both are finite. Undefined entries are NaN."""
    values = [replace_non_finite(name, None) for name in names]
    origin = _column_means(df, values)

    def compute_masked_products(rows: np.ndarray) -> np.ndarray:
        mask = (~np.isnan(rows)).astype(np.float64)
        centred = np.nan_to_num(rows - origin)
        return np.stack(
            [
                mask.T @ mask,
                centred.T @ mask,
                (centred**2).T @ mask,
                centred.T @ centred,
            ]
        )

    width = len(names)
    sums = sum_over_batches(df, values, compute_masked_products).get(
        0, np.zeros(4 * width * width)
    )
    n_rows, sum_x, sum_xx, sum_xy = sums.reshape(4, width, width)
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_xx - sum_x**2 / n_rows
        sum_sq_dev = np.where(sum_sq_dev > _EPSILON * sum_xx, sum_sq_dev, np.nan)
        return np.clip(
            (sum_xy - sum_x * sum_x.T / n_rows) / np.sqrt(sum_sq_dev * sum_sq_dev.T),
            -1,
            1,
        )
