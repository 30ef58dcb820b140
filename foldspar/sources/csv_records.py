"""Parallel reader for CSV files with line breaks in quoted fields.

Spark reads each multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
quotes. This module reads the file as plain text, which is splittable. Each split first computes its final quote state
for both possible initial states; chaining these results gives each split's actual initial state. Each split then joins
its lines into records, and only record fragments that cross a split boundary are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from foldspar.functions.columns import complex_literal
from foldspar.sources import storage

type Batches = Iterator[pa.RecordBatch]
type Split = tuple[str, int]

# A quote opens a quoted field only as its first character. Within a quoted field, a doubled quote is an escaped quote.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_QUOTED_FIELD_PREFIX}\z"

_SPLIT_SCHEMA = "file string, split_start long"


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its split and, for both initial quote states, whether it ends inside quotes."""
    line = col("value")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        line.alias("line"),
        (line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias(
            "from_outside"
        ),
        (
            ~line.contains('"') | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("from_inside"),
    )


def _group_by_split(batches: Batches) -> Iterator[tuple[Split, Batches]]:
    """Group batches by input split. A task reads its splits sequentially, and one batch may span several splits."""

    def slice_by_split(batch: pa.RecordBatch) -> Batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends for name in ("file", "split_start")
        ]
        return (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *np.union1d(*run_ends)])
        )

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks,
        key=lambda chunk: (chunk["file"][0].as_py(), chunk["split_start"][0].as_py()),
    )


def compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or overwrites the previous state."""
    from_outside, from_inside = (
        np.append(starts_in_quotes, lines[name].to_numpy(zero_copy_only=False))
        for name in ("from_outside", "from_inside")
    )
    last_reset = np.maximum.accumulate(
        np.arange(len(from_outside)) * (from_outside == from_inside)
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    return (from_outside[last_reset] ^ toggle_parity ^ toggle_parity[last_reset])[1:]


def _summarise_splits(batches: Batches) -> Batches:
    for (file, start), chunks in _group_by_split(batches):
        end_states = [False, True]
        for chunk in chunks:
            end_states = [
                bool(compute_quote_states(chunk, state)[-1]) for state in end_states
            ]
        yield pa.record_batch(
            {"file": [file], "split_start": [start], "ends_inside": [end_states]}
        )


def _find_splits_starting_in_quotes(lines_df: DataFrame) -> set[Split]:
    storage.ship_package(lines_df.sparkSession)
    summaries_df = lines_df.drop("line").mapInArrow(
        _summarise_splits, f"{_SPLIT_SCHEMA}, ends_inside array<boolean>"
    )
    starting_inside = set()
    for file, splits in groupby(
        sorted(summaries_df.collect()), key=lambda split: split.file
    ):
        in_quotes = False
        for _, start, end_states in splits:
            if in_quotes:
                starting_inside.add((file, start))
            in_quotes = end_states[in_quotes]
        if in_quotes:
            raise ValueError(f"{file} ends inside a quoted cell")
    return starting_inside


def _build_record_batch(
    split: Split, first_record_id: int, texts: pa.Array, is_closed: bool
) -> pa.RecordBatch:
    file, start, closed = (
        pa.repeat(value, len(texts)) for value in (*split, is_closed)
    )
    record_ids = first_record_id + np.arange(len(texts))
    return pa.record_batch(
        {
            "file": file,
            "split_start": start,
            "record": record_ids,
            "text": texts,
            "is_closed": closed,
        }
    )


def _join_lines(starting_inside: set[Split], batches: Batches) -> Batches:
    """Join each split's lines into records numbered from 1. Record 0 continues a record from an earlier split."""
    for split, chunks in _group_by_split(batches):
        in_quotes = split in starting_inside
        buffer = pa.array([], pa.string())
        record_id = 0 if in_quotes else 1
        for chunk in chunks:
            states = compute_quote_states(chunk, in_quotes)
            lines = pa.concat_arrays([buffer, chunk["line"]])
            offsets = np.append(0, len(buffer) + np.flatnonzero(~states) + 1).astype(
                np.int32
            )
            yield _build_record_batch(
                split,
                record_id,
                pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"),
                True,
            )
            in_quotes = states[-1]
            buffer = lines[offsets[-1] :]
            record_id = record_id + len(offsets) - 1
        if in_quotes:
            yield _build_record_batch(
                split,
                record_id,
                pc.binary_join(
                    pa.ListArray.from_arrays([0, len(buffer)], buffer), "\n"
                ),
                False,
            )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return each record's ``text`` with the ``file``, ``split_start`` and ``record`` number where it starts."""
    storage.ship_package(lines_df.sparkSession)
    starting_inside = _find_splits_starting_in_quotes(lines_df)
    schema = f"{_SPLIT_SCHEMA}, record long, text string, is_closed boolean"
    records_df = lines_df.mapInArrow(partial(_join_lines, starting_inside), schema)
    complete_df = records_df.filter("record > 0 AND is_closed").drop("is_closed")
    if not starting_inside:
        return complete_df
    # Each split has at most two fragments, so this window stays small even for large files.
    start_split_sql = "max(if(record > 0, split_start, NULL)) OVER (PARTITION BY file ORDER BY split_start, record)"
    sorted_fragments = sort_array(collect_list(struct("split_start", "text")))["text"]
    merged_df = (
        records_df.filter("record = 0 OR NOT is_closed")
        .withColumn("began", expr(start_split_sql))
        .groupBy("file", "began")
        .agg(F.max("record"), array_join(sorted_fragments, "\n"))
    )
    return complete_df.union(storage.checkpoint(merged_df))


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. A field with text after its closing quote is left unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf'^{_QUOTED_FIELD_PREFIX}"\z'), unescaped).otherwise(
            field
        )

    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        unquote,
    )


def read_multiline(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read each non-header record as a ``cells`` array, with its ``file``, ``split_start`` and ``record``.

    Sorting by those three columns restores file order. Records may end in LF or CRLF, and blank lines between
    them are skipped. A mismatched ``header``, an incorrect field count or an unclosed quote raises an error.
    """
    text = regexp_replace("text", r"\r\z", "")
    records_df = _assemble_records(_read_lines(spark, path)).filter(
        ~col("text").isin("", "\r")
    )
    is_header = expr("split_start = 0 AND record = 1")
    fields = col("cells")
    expected_header = complex_literal(list(header), "array<string>")
    is_valid = when(is_header, fields == expected_header).otherwise(
        size(fields) == len(header)
    )
    error = raise_error(
        concat("file", lit(f" must have the columns {list(header)}, but has: "), "text")
    )
    # Validate inside a generator so the check runs once per record, regardless of which fields are used downstream.
    validated_fields = when(~is_valid, error).when(~is_header, array(fields))
    parsed_df = records_df.withColumn("cells", _split_fields(text))
    return parsed_df.select(
        "file", "split_start", "record", explode(validated_fields).alias("cells")
    )
