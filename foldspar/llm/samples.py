"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from foldspar.functions.columns import ColumnLike, column
from foldspar.llm.frames import select_id_and_text
from foldspar.operators.aggregates import create_small_df
from foldspar.sources.storage import checkpoint


def _collect_lowest_hashes(candidates: DataFrame, n_rows: int) -> list[Row]:
    """Collect the ``n_rows`` rows with the lowest ``lot`` hash.

    Hashes are uniform, so prefiltering to about twice ``n_rows`` avoids every task sending its own lowest ``n_rows``.
    """
    candidates = checkpoint(candidates)
    fraction = (2 * n_rows + 100) / max(candidates.count(), 1)
    return (
        candidates.filter(col("lot") / 2.0**64 + 0.5 <= fraction)
        .orderBy("lot")
        .limit(n_rows)
        .collect()
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text: ColumnLike = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` whole texts totalling at most ``max_bytes``, as ``lot``, ``text`` and ``label``.

    Documents are sampled in order of ``lot``, a hash of the seed, id and text; any that exceeds the remaining byte
    budget is skipped. Null ids and labels other than 0 and 1 are excluded, rows are deduplicated, and an id that has
    both labels is labelled 1.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"), column(label).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    hashed_docs = select_id_and_text(docs, id_column, text).withColumn(
        "lot", xxhash64(lit(seed), "id", "text")
    )
    sizes = (
        hashed_docs.select("id", "lot", octet_length("text").alias("n_bytes"))
        .distinct()
        .join(valid_labels, "id")
    )
    sampled, remaining_bytes = [], max_bytes
    for doc_hash, n_bytes, label_value in _collect_lowest_hashes(
        sizes.select("lot", "n_bytes", "label"), max_rows
    ):
        if n_bytes <= remaining_bytes:
            sampled.append((doc_hash, label_value))
            remaining_bytes -= n_bytes
    sampled_labels = broadcast(
        create_small_df(docs.sparkSession, sampled, "lot long, label int")
    )
    return (
        hashed_docs.join(sampled_labels, "lot")
        .select("lot", "text", "label")
        .distinct()
    )
