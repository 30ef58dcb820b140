"""Projections that select, align, cast, tag and fill columns. None of them triggers a Spark job."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, isnan, lit, nanvl, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from foldspar.functions.columns import column, fill_null, total

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class ColumnRoles(NamedTuple):
    """Column names grouped by feature type."""

    numeric: list[str]
    categorical: list[str]


def require_columns(
    df: DataFrame, names: Iterable[str], source: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing, ignoring case."""
    existing_cols = {name.lower() for name in df.columns}
    if missing_cols := [name for name in names if name.lower() not in existing_cols]:
        raise ValueError(f"{source} lacks the columns {missing_cols}")


def add_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns, raising on name collisions. ``withColumns`` would overwrite a column even if the case differs."""
    names = [name.lower() for name in (*df.columns, *columns)]
    if conflicts := [name for name in columns if names.count(name.lower()) > 1]:
        raise ValueError(f"the column names {conflicts} are already taken")
    return df.withColumns(dict(columns))


def select_with_key(
    df: DataFrame, key: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Select only the key and the named feature expressions."""
    return df.select(
        column(key), *[value.alias(name) for name, value in columns.items()]
    )


def select_features(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns in order (all by default), excluding ``drop``. Missing columns are ignored."""
    existing_cols = df.columns
    names = (
        existing_cols
        if keep is None
        else [name for name in keep if name in existing_cols]
    )
    return df.select([column(name) for name in names if name not in drop])


def infer_column_roles(df: DataFrame, exclude: Collection[str] = ()) -> ColumnRoles:
    """Classify columns as numeric (including boolean) or categorical (string), in schema order."""
    fields = [field for field in df.schema if field.name not in exclude]
    return ColumnRoles(
        numeric=[
            field.name
            for field in fields
            if isinstance(field.dataType, NumericType | BooleanType)
        ],
        categorical=[
            field.name for field in fields if isinstance(field.dataType, StringType)
        ],
    )


def align_columns(df: DataFrame, reference: DataFrame | Sequence[str]) -> DataFrame:
    """Select exactly the training table's columns from a scoring table, in the same order."""
    names = reference.columns if isinstance(reference, DataFrame) else reference
    require_columns(df, names, "the scoring table")
    return df.select([column(name) for name in names])


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast multiple columns. Integer casts truncate decimals, including in strings such as ``3.0``.

    If ``strict``, an invalid value fails the job with an error naming its column; otherwise it becomes null.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        source = column(name)
        result = source.try_cast(data_type)
        if source_types[name] == "string" and data_type in _INTEGER_TYPES:
            result = coalesce(
                result, source.try_cast("decimal(38, 18)").try_cast(data_type)
            )
        if not strict:
            return result
        cast_error = raise_error(
            concat(lit(f"{name} must be {data_type}, not "), source.cast("string"))
        )
        return when(source.isNotNull(), coalesce(result, cast_error))

    updates = {
        name: cast_column(name, dtype)
        for name, dtype in types.items()
        if source_types[name] != dtype
    }
    return df.withColumns(updates) if updates else df


def union_tagged(dfs: Mapping[str, DataFrame], tag: str = "split") -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``tag``. Missing columns become null."""
    tagged_dfs = [add_columns(df, {tag: lit(name)}) for name, df in dfs.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def filter_split(df: DataFrame, name: str, tag: str = "split") -> DataFrame:
    """Filter the output of ``union_tagged`` to one source and drop the tag column."""
    return df.filter(column(tag) == name).drop(tag)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return a predicate that matches nulls and, in floating-point columns, NaN."""
    value = column(name)
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return value.isNull() | isnan(value)
    return value.isNull()


def add_row_null_count(df: DataFrame, names: Sequence[str], output: str) -> DataFrame:
    """Add the number of missing values in each row. Call this before imputation."""
    return add_columns(
        df, {output: total(is_missing(df, name).cast("int") for name in names)}
    )


def add_null_flags(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a 0/1 ``<name>_missing`` indicator for each named column. Call this before imputation."""
    return add_columns(
        df, {f"{name}_missing": is_missing(df, name).cast("int") for name in names}
    )


def fill_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with a constant per column. Columns mapped to ``None`` are left unchanged."""

    def fill_column(name: str, value: Any) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, DoubleType | FloatType):
            return nanvl(fill_null(name, value), lit(value))
        return fill_null(
            name, str(value) if isinstance(data_type, StringType) else value
        )

    updates = {
        name: fill_column(name, value)
        for name, value in values.items()
        if value is not None
    }
    return df.withColumns(updates) if updates else df
