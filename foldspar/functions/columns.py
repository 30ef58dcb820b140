"""Building blocks shared by all column functions."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    transform,
    when,
    xxhash64,
)

type ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots, asterisks and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnLike) -> Column:
    """Convert a literal column name to a Column; return an existing Column unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def complex_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    An expression used inside an array lambda is otherwise re-evaluated for every element.
    """
    return transform(array(value), func)[0]


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def total(cols: Iterable[ColumnLike]) -> Column:
    """Return the row-wise sum, or null if any input is null."""
    return reduce(operator.add, map(column, cols))


def fill_null(value: ColumnLike, fill: Any) -> Column:
    """Replace nulls with the constant ``fill``."""
    return coalesce(column(value), lit(fill))


def map_values(
    value: ColumnLike, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values using a small static dictionary, returning ``default`` for null and unmapped values.

    Use ``operators.joins.join_lookup`` for mappings learned from data.
    """
    col = column(value)
    return first_match(
        ((col == key, result) for key, result in mapping.items()), default
    )


def decode_labels(code: ColumnLike, label_to_code: Mapping[str, int]) -> Column:
    """Convert class codes back to labels by inverting the mapping used to encode them."""
    code_to_label = {class_code: label for label, class_code in label_to_code.items()}
    if len(code_to_label) != len(label_to_code):
        raise ValueError("two classes share a code, so the codes cannot be decoded")
    return map_values(code, code_to_label)


def seeded_hash(key: ColumnLike, seed: int | Column) -> Column:
    """Return a deterministic 64-bit hash of the seed and the row key.

    Unlike ``rand``, the result is stable across retries, repartitioning and cluster sizes.
    """
    return xxhash64(lit(seed), column(key))
