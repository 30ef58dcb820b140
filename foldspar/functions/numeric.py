"""Ratios, interaction features, bucketing and missing-value handling for numeric columns."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnan,
    lit,
    log1p,
    try_divide,
    when,
)

from foldspar.functions.columns import ColumnLike, column, first_match, total

PAIR_OPERATIONS = {
    "sum": operator.add,
    "diff": operator.sub,
    "product": operator.mul,
    "quotient": try_divide,
}


def is_finite(value: ColumnLike) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def replace_non_finite(value: ColumnLike, fill: float | None = 0.0) -> Column:
    """Cast to double, replacing null, NaN and infinities with ``fill``."""
    return when(is_finite(value), column(value).cast("double")).otherwise(fill)


def null_if_between(value: ColumnLike, low: float, high: float) -> Column:
    """Treat values from ``low`` to ``high`` (inclusive) as invalid and replace them with null."""
    col = column(value)
    return when(~col.between(low, high), col)


def any_zero(*values: ColumnLike) -> Column:
    """Return true if any value is 0, even if another is null."""
    return reduce(operator.or_, (column(value) == 0 for value in values))


def guarded_ratio(
    numerator: ColumnLike, divisor: ColumnLike, zero_when: Column | None = None
) -> Column:
    """Return 0 where ``zero_when`` is true, otherwise the ratio (null on division by zero)."""
    ratio = try_divide(column(numerator), column(divisor))
    return ratio if zero_when is None else when(zero_when, 0.0).otherwise(ratio)


def guarded_product(left: ColumnLike, right: ColumnLike, zero_when: Column) -> Column:
    """Return the product, or 0 where ``zero_when`` is true, even if a factor is null."""
    return when(zero_when, 0.0).otherwise(column(left) * column(right))


def ratio_or_zero(numerator: ColumnLike, divisor: ColumnLike) -> Column:
    """Return the ratio, or 0 if either input is null or the divisor is zero."""
    return coalesce(guarded_ratio(numerator, divisor), lit(0.0))


def pair_interactions(
    pairs: Mapping[str, tuple[ColumnLike, ColumnLike]], operations: Sequence[str]
) -> dict[str, Column]:
    """Build a ``<pair>_<operation>`` column for each named pair and each of the requested ``PAIR_OPERATIONS``."""
    if unknown := [name for name in operations if name not in PAIR_OPERATIONS]:
        raise ValueError(
            f"unknown operations {unknown}; choose from {list(PAIR_OPERATIONS)}"
        )
    return {
        f"{pair}_{name}": PAIR_OPERATIONS[name](column(left), column(right))
        for name in operations
        for pair, (left, right) in pairs.items()
    }


def log1p_features(values: Mapping[str, ColumnLike]) -> dict[str, Column]:
    """Return ``<name>_log`` = ln(1 + x) for each named value, or null where the logarithm is undefined."""
    return {f"{name}_log": log1p(column(value)) for name, value in values.items()}


def row_stats(
    values: Sequence[ColumnLike], prefix: str, divisor: float | None = None
) -> dict[str, Column]:
    """Compute row-wise ``<prefix>_sum``, ``_max`` and ``_mean``. The mean divides by ``divisor`` if given."""
    cols = [column(value) for value in values]
    row_sum = total(cols)
    return {
        f"{prefix}_sum": row_sum,
        f"{prefix}_max": greatest(*cols) if len(cols) > 1 else cols[0],
        f"{prefix}_mean": row_sum / (divisor or len(cols)),
    }


def share_margin(share: ColumnLike, other_shares: Sequence[ColumnLike]) -> Column:
    """Return ``share`` minus the sum of ``other_shares``."""
    return column(share) - total(other_shares)


def bucketize(
    value: ColumnLike,
    edges: Sequence[float],
    labels: Sequence[Any],
    closed: str = "left",
    missing: Any = None,
) -> Column:
    """Return the label of the bucket that contains the value.

    ``closed`` selects the inclusive side of each bucket: a value on an edge goes to the upper bucket
    with ``"left"`` and to the lower bucket with ``"right"``. Null and NaN map to ``missing``.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need rising edges and one label more than edges")
    col = column(value)
    compare = operator.lt if closed == "left" else operator.le
    cases = [(compare(col, edge), label) for edge, label in zip(edges, labels)]
    return first_match([(col.isNull() | isnan(col), missing), *cases], labels[-1])


def threshold_scores(score: ColumnLike, threshold: float) -> Column:
    """Return 1 for scores at or above the threshold and 0 for scores below it."""
    return (column(score) >= threshold).cast("int")


def reflect_negative(score: ColumnLike) -> Column:
    """Use the absolute value of a regression output as a risk score, avoiding the ties caused by clipping at 0."""
    return F.abs(column(score))
