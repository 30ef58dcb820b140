"""Parquet, CSV and streaming readers that apply each input table's declared schema."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substring_index
from pyspark.sql.types import StructType

from foldspar.functions.columns import column
from foldspar.operators.cleaning import require_columns, union_tagged
from foldspar.sources import storage
from foldspar.sources.csv_files import add_row_numbers, read_csv
from foldspar.sources.fingerprints import files_fingerprint
from foldspar.sources.schemas import SPEECH_CLIPS, SPEECH_FILES, Table


def is_train() -> Column:
    """Return a predicate for training rows, labelled or not, on which statistics may be fitted."""
    return col("split") == "train"


def is_test() -> Column:
    """Return a predicate for test rows, for which predictions are produced."""
    return col("split") == "test"


def is_labelled(table: Table) -> Column:
    """Return a predicate for training rows with a non-null label."""
    return is_train() & column(table.label).isNotNull()


def _parquet_path(folder: str, table: Table) -> str:
    return storage.join(folder, f"{table.name}.parquet")


def _cast_to_schema(source_df: DataFrame, table: Table) -> DataFrame:
    target_schema = StructType.fromDDL(table.ddl)
    df = source_df.select(*table.columns)
    # Casting copies every array element by element, even when the type already matches.
    return (
        df
        if df.schema.simpleString() == target_schema.simpleString()
        else df.to(target_schema)
    )


def _list_csv_paths(
    spark: SparkSession, folder: str, table: Table, *stems: str
) -> list[str]:
    file_names = [f"{stem}.csv" for stem in stems]
    search_dirs = (storage.join(folder, table.name), folder)
    entries = [
        (directory, name)
        for directory in search_dirs
        for name in storage.list_names(spark, directory)
    ]
    return [
        storage.join(directory, name)
        for directory, name in entries
        if name.lower() in file_names
    ]


def _find_csv(spark: SparkSession, folder: str, table: Table, *stems: str) -> str:
    if paths := _list_csv_paths(spark, folder, table, *stems):
        return paths[0]
    raise FileNotFoundError(
        f"missing input: {folder} has neither {table.name}.parquet nor {stems[0]}.csv"
    )


def _read_split_csv(
    spark: SparkSession, path: str, table: Table, has_label: bool = True
) -> DataFrame:
    excluded_columns = ("split", "row_no", None if has_label else table.label)
    df = read_csv(
        spark,
        path,
        {
            name: data_type
            for name, data_type in table.columns.items()
            if name not in excluded_columns
        },
        headers=table.headers,
        verbatim=[table.key],
        multiline=table.free_text,
        keep_place="row_no" in table.columns,
    )
    if has_label or not table.label:
        return df
    return df.withColumn(table.label, lit(None).cast(table.columns[table.label]))


def read_csv_splits(
    spark: SparkSession, paths: Mapping[str, str], table: Table
) -> DataFrame:
    """Read each split's CSV files and union them by column name. Test files may omit the label column."""
    df = union_tagged(
        {
            split: _read_split_csv(spark, path, table, split != "test")
            for split, path in paths.items()
        }
    )
    if "row_no" in table.columns:
        df = add_row_numbers(df, "row_no", first_by=[is_test()])
    return df.select(*table.columns)


def read_table(
    spark: SparkSession, folder: str, table: Table, split: str | None = None
) -> DataFrame:
    """Read a table or one of its splits, failing fast if the table or any column is missing.

    Reads ``<name>.parquet`` if it exists. Otherwise falls back to ``train.csv`` and ``test.csv`` in ``folder``
    or its ``<name>`` subdirectory, or ``<name>.csv`` for a table without splits. Each may be a file or a directory.
    """
    path = _parquet_path(folder, table)
    if storage.exists(spark, path):
        source_df = spark.read.parquet(path)
        require_columns(source_df, table.columns, path)
        df = _cast_to_schema(source_df, table)
        return df.filter(col("split") == split) if split else df
    if "split" in table.columns:
        splits = [split] if split else ["train", "test"]
        return read_csv_splits(
            spark,
            {name: _find_csv(spark, folder, table, name) for name in splits},
            table,
        )
    df = _read_split_csv(
        spark, _find_csv(spark, folder, table, table.name, *table.other_names), table
    )
    return (add_row_numbers(df, "row_no") if "row_no" in table.columns else df).select(
        *table.columns
    )


def table_fingerprint(spark: SparkSession, folder: str, table: Table) -> str:
    """Return the fingerprint of the Parquet or CSV files that ``read_table`` would read."""
    if storage.exists(spark, path := _parquet_path(folder, table)):
        return files_fingerprint(spark, path)
    if csv_paths := _list_csv_paths(
        spark, folder, table, "train", "test", table.name, *table.other_names
    ):
        return files_fingerprint(spark, *csv_paths)
    raise FileNotFoundError(f"missing input: {path}")


def read_distinct(
    spark: SparkSession, folder: str, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table and drop exact duplicate rows.

    If ``columns`` is given, only the key and those columns are read and shuffled.
    """
    df = read_table(spark, folder, table)
    return (df if columns is None else df.select(table.key, *columns)).distinct()


def read_scoring_rows(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read rows for scoring. The label is neither required nor read, and CSV input may omit the train file."""
    columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name != table.label
    }
    has_train = storage.exists(spark, _parquet_path(folder, table)) or _list_csv_paths(
        spark, folder, table, "train"
    )
    return read_table(
        spark,
        folder,
        replace(table, columns=columns, label=None),
        None if has_train else "test",
    )


def read_corpus(
    spark: SparkSession, folder: str, splits: str | Mapping[str, str]
) -> DataFrame:
    """Read speech clips for ``splits``: a string such as ``"train+validation"``, or one such string per corpus.

    This is a plain filter, so partition pruning applies to data partitioned by ``corpus`` and ``split``.
    """

    def in_splits(names: str) -> Column:
        return col("split").isin(names.split("+"))

    clips = read_table(spark, folder, SPEECH_CLIPS)
    if isinstance(splits, str):
        return clips.filter(in_splits(splits))
    predicates = [
        (col("corpus") == corpus) & in_splits(names) for corpus, names in splits.items()
    ]
    return clips.filter(reduce(operator.or_, predicates))


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Read undecoded audio from the ``speech_files`` table, falling back to the ``.wav`` files in ``folder``."""
    if storage.exists(spark, _parquet_path(folder, SPEECH_FILES)) or not storage.exists(
        spark, folder
    ):
        return read_table(spark, folder, SPEECH_FILES)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[wW][aA][vV]")
        .load(folder)
    )
    if files.select("path").isEmpty():
        raise FileNotFoundError(
            f"missing input: {folder} has no {SPEECH_FILES.name}.parquet or .wav files"
        )
    return files.select(
        substring_index("path", "/", -1).alias("filename"),
        struct(col("content").alias("bytes")).alias("audio"),
    )


def stream_table(
    spark: SparkSession, folder: str, table: Table, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    path = _parquet_path(folder, table)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"missing input: {path}")
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or a glob; a single-name glob also lets the table be a single file.
    return reader.parquet(storage.join(folder, f"{{{table.name}.parquet}}"))
