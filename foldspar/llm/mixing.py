"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. These values are cumulatively summed within
each source and shifted by a single random offset, and a document is emitted once for each integer in its interval
of the running sum. Its copy count is therefore the expected value rounded up or down. Documents are sorted by size,
so rounding errors cancel and each source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    struct,
    try_divide,
)

from foldspar.functions.columns import (
    ColumnLike,
    column,
    first_match,
    fill_null,
    seeded_hash,
)
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import running_totals, sort_with_index
from foldspar.sources.storage import checkpoint

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
type Weighting = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so rounding errors cannot add an extra copy or make the result depend on partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches rows with a null source."""
    cases = [
        (col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", first_match(cases, float(default))
    )


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = get(
            lit([float(value) for value in pattern]),
            (col("place") % len(pattern)).cast("int"),
        )
        return (
            sort_with_index(sources, ["source"], output="place")
            .withColumn("weight", weight)
            .drop("place")
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add ``target``, each source's weighted share, redistributing any excess over its cap to the other sources.

    This is water-filling: targets are ``min(cap, level * weight)`` for a common level. Sources reach their caps in
    order of ``cap / weight``. Treating any prefix of that order as capped gives a lower bound on the level, and the
    correct prefix gives it exactly, so the level is the maximum over prefixes. This needs only one sort, regardless
    of the number of sources.
    """
    cap = col("source_size") * float(max_repeats)
    sources = checkpoint(
        sources.withColumns({"cap": cap, "full_at": try_divide(cap, col("weight"))})
    )
    total_size, min_weight = sources.agg(
        fill_null(F.sum("source_size"), 0), fill_null(F.min("weight"), 0.0)
    ).first()
    if min(min_weight, total_share, max_repeats) < 0:
        raise ValueError("weights, total_share and max_repeats must not be negative")
    cumulative = running_totals(
        sources.filter("weight > 0"), ["cap", "weight"], ["full_at", "source"]
    )
    remaining_budget = total_share * total_size - (col("running_cap") - col("cap"))
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    level = cumulative.agg(
        fill_null(F.max(remaining_budget / remaining_weight), 0.0)
    ).first()[0]
    return sources.withColumn("target", least("cap", level * col("weight"))).drop(
        "cap", "full_at"
    )


def plan_mix(
    docs: DataFrame,
    size: ColumnLike,
    weighting: Weighting,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute each document's copy count for a mix of ``total_share`` times the corpus size.

    The result has the id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, and is deterministic given
    the rows and the seed. Targets are capped at ``max_repeats`` times the source size; if every source reaches its
    cap, the mix is smaller than requested.

    Null sources and ids are treated as ordinary values, and a null size as 0. Rows with the same id and source are
    merged into one document with their sizes summed. Sources with size 0 or weight 0 get no copies, and empty input
    gives no rows. Ties on size are broken by a hash of the id. Other columns are ignored, and only sizes are
    shuffled, never the text.
    """
    doc_sizes = docs.select(
        column(id_column).alias("id"),
        column(source).alias("source"),
        fill_null(size, 0).alias("size"),
    )
    doc_sizes = checkpoint(
        doc_sizes.groupBy("id", "source").agg(F.sum("size").alias("size"))
    )
    sources = weighting(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = compute_source_targets(sources, total_share, max_repeats).select(
        "source", "source_size", "target"
    )

    expected_copies = fill_null(try_divide("target", "source_size"), 0.0).cast(
        _DECIMAL_TYPE
    )
    with_targets = join_lookup(doc_sizes, targets, ["source"]).withColumns(
        {"expected": expected_copies, "lot": seeded_hash("id", seed)}
    )
    cumulative = running_totals(
        with_targets, ["expected"], ["size", "lot", "id"], ["source"]
    )
    offset = (
        pmod(seeded_hash("source", seed), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    ).cast(_DECIMAL_TYPE)
    interval_end = col("running_expected") + offset
    copies = (
        (floor(interval_end) - floor(interval_end - col("expected")))
        .cast("int")
        .alias("copies")
    )
    return cumulative.select(
        col("id").alias(id_column), "source", "size", "source_size", "target", copies
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, id_column: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its copy count from ``plan_mix``."""
    keyed = docs.select(
        column(id_column).alias("id"),
        column(source).alias("source"),
        struct("*").alias("row"),
    )
    with_copies = join_lookup(
        keyed,
        plan.select(column(id_column).alias("id"), "source", "copies"),
        ["id", "source"],
    )
    return with_copies.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
