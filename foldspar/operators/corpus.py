"""Speech corpus preparation: vocabulary, durations, batching and padding."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    size,
    try_divide,
    when,
)

from foldspar.functions.columns import ColumnLike, column, first_match, fill_null
from foldspar.functions.transcripts import Alphabet
from foldspar.operators.ordering import sort_with_index

MAX_ALPHABET_TOKENS = 10_000


class Padding(NamedTuple):
    """Padding options for an array column: the fill value and output names for the padded length and a 0/1 mask."""

    fill: float
    length: str
    mask: str | None = None


def prepare_vocabulary(tokens_df: DataFrame) -> Alphabet:
    """Build an alphabet from ``token`` and ``token_index``. Indexes must be unique and consecutive from 0."""
    rows = (
        tokens_df.select("token_index", "token")
        .orderBy("token_index")
        .limit(MAX_ALPHABET_TOKENS + 1)
        .collect()
    )
    if len(rows) > MAX_ALPHABET_TOKENS:
        raise ValueError(
            f"a character alphabet cannot have over {MAX_ALPHABET_TOKENS} tokens"
        )
    if [index for index, _ in rows] != list(range(len(rows))):
        raise ValueError("token indexes must count from 0 without gap or repeat")
    return Alphabet(tuple(token for _, token in rows))


def sample_count(audio_col: str = "audio") -> Column:
    """Return the number of samples in a decoded clip, or 0 if it has no audio."""
    return fill_null(array_size(column(audio_col)["samples"]), 0)


def audio_defect(audio_col: str = "audio") -> Column:
    """Return the reason a decoded clip is unusable, or null if it is valid."""
    has_rate = fill_null(column(audio_col)["sampling_rate"], 0) > 0
    return first_match(
        [
            (sample_count(audio_col) == 0, "no samples"),
            (~has_rate, "no positive sampling rate"),
        ]
    )


def corpus_hours(
    df: DataFrame, group_cols: Sequence[str], n_samples: ColumnLike, rate: ColumnLike
) -> DataFrame:
    """Return ``n_clips`` per group, plus ``n_usable``, ``n_samples`` and ``hours`` of clips with samples and a rate."""
    is_usable = (column(n_samples) > 0) & (column(rate) > 0)
    usable_samples = when(is_usable, column(n_samples))
    return df.groupBy(*map(column, group_cols)).agg(
        count("*").alias("n_clips"),
        count_if(is_usable).alias("n_usable"),
        fill_null(F.sum(usable_samples), 0).alias("n_samples"),
        (fill_null(F.sum(try_divide(usable_samples, column(rate))), 0.0) / 3600).alias(
            "hours"
        ),
    )


def assign_batches(
    df: DataFrame,
    batch_size: int,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    drop_last: bool = False,
) -> DataFrame:
    """Add a 0-based ``batch_no`` per ``batch_size`` consecutive rows. ``drop_last`` drops an incomplete last batch."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one row, not {batch_size}")
    indexed = sort_with_index(df, order_by, partition_by, "batch_no")
    batched = indexed.withColumn("batch_no", expr(f"batch_no div {batch_size}"))
    if not drop_last:
        return batched
    rows_in_batch = count("*").over(
        Window.partitionBy(*map(column, partition_by), "batch_no")
    )
    return (
        batched.withColumn("_members", rows_in_batch)
        .filter(col("_members") == batch_size)
        .drop("_members")
    )


def pad_batches(
    df: DataFrame,
    paddings: Mapping[str, Padding],
    batch_size: int,
    key: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Batch the rows in ``key`` order and pad each listed array column to the maximum length in its batch.

    Batches and padded lengths are computed from keys and lengths only, so the arrays are shuffled at most once.
    """
    lengths = [
        size(column(name)).alias(padding.length) for name, padding in paddings.items()
    ]
    batched = assign_batches(
        df.select(column(key), *map(column, partition_by), *lengths),
        batch_size,
        [key],
        partition_by,
    )
    batch_window = Window.partitionBy(*map(column, partition_by), "batch_no")
    max_lengths = [
        F.max(padding.length).over(batch_window).alias(padding.length)
        for padding in paddings.values()
    ]

    padded_cols = {}
    for name, padding in paddings.items():
        length = size(column(name))
        pad_length = col(padding.length) - length
        fill_value = lit(padding.fill).cast(df.schema[name].dataType.elementType)
        padded_cols[name] = concat(column(name), array_repeat(fill_value, pad_length))
        if padding.mask:
            padded_cols[padding.mask] = concat(
                array_repeat(lit(1), length), array_repeat(lit(0), pad_length)
            )
    # Every row matches. The left join stops Spark from broadcasting the arrays, which look small when compressed.
    return df.join(
        batched.select(column(key), "batch_no", *max_lengths), key, "left"
    ).withColumns(padded_cols)
