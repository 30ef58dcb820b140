"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    pmod,
    regexp_count,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from foldspar.functions.columns import ColumnLike, column, fill_null
from foldspar.llm.words import WHITE_SPACE
from foldspar.operators.joins import fits_broadcast, estimate_table_bytes
from foldspar.session import shuffle_partitions
from foldspar.sources.storage import checkpoint

WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def text_or_empty(text: ColumnLike) -> Column:
    """Cast to a string column named ``text``, replacing nulls with the empty string."""
    return fill_null(column(text).cast("string"), "").alias("text")


def select_id_and_text(docs: DataFrame, id_column: str, text: ColumnLike) -> DataFrame:
    """Select only ``id`` and ``text``, so the caller's other columns cannot collide with an operator's columns."""
    return docs.select(column(id_column).alias("id"), text_or_empty(text))


def column_type_ddl(df: DataFrame, name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[name].dataType.simpleString()


def word_count(text: ColumnLike) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def keep_ids(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose id is in the single-column DataFrame ``ids``, using a null-safe semi join."""
    return _filter_by_ids(docs, id_column, ids, "left_semi")


def drop_ids(docs: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Drop rows whose id is in the single-column DataFrame ``ids``, using a null-safe anti join."""
    return _filter_by_ids(docs, id_column, ids, "left_anti")


def deduplicate_by_id(docs: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by non-null id, keeping the row with the lowest hash. Only rows with duplicate ids are shuffled."""
    counts = (
        docs.select(column(id_column).alias("id"))
        .filter("id IS NOT NULL")
        .groupBy("id")
        .count()
    )
    duplicate_ids = checkpoint(counts.filter("count > 1").select("id"))
    if duplicate_ids.isEmpty():
        return docs
    duplicates = keep_ids(docs, id_column, duplicate_ids).select(
        column(id_column).alias("id"), struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("id").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return drop_ids(docs, id_column, duplicate_ids).union(deduplicated.select("row.*"))


def _filter_by_ids(
    docs: DataFrame, id_column: str, ids: DataFrame, how: str
) -> DataFrame:
    """Filter by id, broadcasting ``ids`` if they fit to avoid shuffling the texts, or else using a sort-merge join."""
    ids = checkpoint(ids.toDF("listed_id").distinct())
    hinted_ids = (
        broadcast(ids)
        if fits_broadcast(docs.sparkSession, estimate_table_bytes(ids))
        else ids.hint("merge")
    )
    keyed_docs = docs.select(column(id_column).alias("id"), struct("*").alias("row"))
    return keyed_docs.join(
        hinted_ids, col("id").eqNullSafe(col("listed_id")), how
    ).select("row.*")


def with_group_aggregates(
    df: DataFrame,
    by: Sequence[str],
    salt_by: str,
    aggs: Mapping[str, tuple[Callable[..., Column], ColumnLike]],
) -> DataFrame:
    """Add group-level aggregates to every row, salting to handle skewed groups. Grouping keys must not be null.

    ``aggs`` maps each output name to ``F.min``, ``F.max`` or ``F.sum`` and its input column. Groups are salted by the
    hash of ``salt_by`` into as many buckets as there are shuffle partitions, and only partial aggregates are merged.
    """
    salted = df.withColumn(
        "_piece", pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )
    partials = salted.groupBy(*by, "_piece").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()]
    )
    window = Window.partitionBy(*by)
    merged = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, [*by, "_piece"]).drop("_piece")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a one-based ``rank``, salting to handle skewed groups.

    Spark limits each task to ``k`` rows per group before the shuffle. Rows are first ranked within salted buckets, so
    the final stage sees at most ``k`` rows per group from each shuffle partition.
    """

    def take_top_k(rows: DataFrame, *keys: ColumnLike) -> DataFrame:
        ranked = rows.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.filter(col("rank") <= k)

    salt = pmod(
        xxhash64(*map(column, df.columns)), lit(shuffle_partitions(df.sparkSession))
    )
    return take_top_k(take_top_k(df, *by, salt), *by)
