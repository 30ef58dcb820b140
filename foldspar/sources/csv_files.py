"""Read and write CSV files with a header row, comma delimiters and double quotes escaped by doubling."""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    length,
    monotonically_increasing_id,
    struct,
    when,
)

from foldspar.functions.columns import ColumnLike, column, fill_null
from foldspar.operators.cleaning import cast_columns
from foldspar.operators.ordering import sort_with_index
from foldspar.sources import storage
from foldspar.sources.csv_records import read_multiline

# Strings that spreadsheets and DataFrame libraries use for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FILE_POSITION = "_file_place"

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_INFERRED_TYPES = ("bigint", "double")


def _normalize_header(header: str) -> str:
    return re.sub(r"[\s_\ufeff]", "", header).lower()


def _file_place(file_col: str, split_start_col: str, record_id: Column) -> Column:
    fields = {
        "path_length": length(file_col),
        "file": col(file_col),
        "split_start": col(split_start_col),
        "record": record_id,
    }
    return struct(*[value.alias(name) for name, value in fields.items()]).alias(
        FILE_POSITION
    )


def _read_raw_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read all columns as strings, named by their headers, and add ``FILE_POSITION``."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"missing input: {path}")
    if not multiline:
        raw_df = spark.read.options(
            **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False
        ).csv(path)
        position = _file_place(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        return raw_df.select("*", position)
    first_record = (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, header=False, multiLine=True)
        .first()
    )
    header = [name or "" for name in first_record or ()]
    fields = [get("cells", i).alias(name or f"_c{i}") for i, name in enumerate(header)]
    return read_multiline(spark, path, header).select(
        *fields, _file_place("file", "split_start", col("record"))
    )


def _match_headers(
    file_headers: Sequence[str],
    names: Collection[str],
    headers: Mapping[str, str],
    path: str,
) -> dict[str, str]:
    header_lookup = {_normalize_header(header): header for header in file_headers}
    matched = {
        name: header_lookup.get(_normalize_header(name))
        or header_lookup.get(_normalize_header(headers.get(name, name)))
        for name in names
    }
    if missing_cols := [name for name, header in matched.items() if header is None]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return matched


def _infer_types(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    def is_castable(name: str, data_type: str) -> Column:
        return count(column(name)) == count(column(name).try_cast(data_type))

    checks = df.agg(
        *[
            array(*[is_castable(name, dtype) for dtype in _INFERRED_TYPES])
            for name in names
        ]
    ).first()
    return {
        name: next(
            (dtype for dtype, passed in zip(_INFERRED_TYPES, results) if passed),
            "string",
        )
        for name, results in zip(names, checks)
    }


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    *,
    headers: Mapping[str, str] | None = None,
    infer_types: bool = True,
    missing_markers: Collection[str] = MISSING_MARKERS,
    verbatim: Collection[str] = (),
    multiline: bool = False,
    keep_place: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, failing fast if the path or a required column is missing.

    ``columns`` maps names to types. If omitted, all columns are kept, and those with only numeric values
    are cast to a numeric type when ``infer_types`` is set.
    Headers are matched ignoring case, whitespace and underscores, or through the ``headers`` mapping. Empty fields
    and ``missing_markers`` become null except in the ``verbatim`` columns. Values are never trimmed.
    ``multiline`` allows line breaks in quoted fields; large files are still read in parallel, after a scan
    for record boundaries. ``keep_place`` adds the ``FILE_POSITION`` column required by ``add_row_numbers``.
    """
    raw_df = _read_raw_csv(spark, path, multiline)
    file_headers = raw_df.drop(FILE_POSITION).columns
    if columns is None:
        source_cols = {header: header for header in file_headers}
    else:
        source_cols = _match_headers(file_headers, columns, headers or {}, path)

    def normalize_nulls(name: str) -> Column:
        value = column(source_cols[name])
        return (
            fill_null(value, "")
            if name in verbatim
            else when(~value.isin("", *missing_markers), value)
        )

    df = raw_df.select(
        *[normalize_nulls(name).alias(name) for name in source_cols],
        *([FILE_POSITION] if keep_place else []),
    )
    if columns is None:
        cols_to_infer = [name for name in source_cols if name not in verbatim]
        columns = (
            _infer_types(df, cols_to_infer) if cols_to_infer and infer_types else {}
        )
    return cast_columns(df, columns)


def add_row_numbers(
    df: DataFrame, output_col: str, first_by: Sequence[ColumnLike] = ()
) -> DataFrame:
    """Replace ``FILE_POSITION`` with a zero-based global row number, ordered by ``first_by``, file and position."""
    # Record IDs depend on how files were packed into tasks, so checkpoint them before using them as a shuffle key.
    return sort_with_index(
        storage.checkpoint(df), [*first_by, FILE_POSITION], output=output_col
    ).drop(FILE_POSITION)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers to a new directory. Nulls become empty fields and whitespace is preserved."""
    df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def write_predictions(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str],
    order_by: Sequence[ColumnLike] = (),
    single_file: bool = False,
) -> None:
    """Write the columns in ``headers`` to CSV under their mapped names, without an index column.

    With ``order_by``, rows are globally sorted when the part files are read in name order. ``single_file``
    repartitions to one partition and is intended for outputs small enough to upload.
    """
    output_df = df.repartition(1) if single_file else df
    if order_by:
        sort_keys = [column(key) for key in order_by]
        output_df = (
            output_df.sortWithinPartitions(sort_keys)
            if single_file
            else output_df.orderBy(sort_keys)
        )
    write_csv(
        output_df.select(
            [column(name).alias(header) for name, header in headers.items()]
        ),
        path,
    )


def write_report(df: DataFrame, output_dir: str, name: str) -> None:
    """Save a job's report under ``<output_dir>/reports/<name>``."""
    write_csv(df, storage.join(output_dir, "reports", name))
