"""Exact-size samples, holdout splits and folds that are deterministic across runs and clusters.

Exact sizes usually require a global sort. Here a few counting passes over the keys find the boundary
rows between splits, and each row is then assigned to a split by comparing it with those few
boundaries. The table itself is never shuffled. Rows that do not match ``where`` get a null split.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count,
    element_at,
    expr,
    get,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from foldspar.functions.columns import (
    column,
    first_match,
    complex_literal,
    fill_null,
    seeded_hash,
)
from foldspar.operators.aggregates import create_small_df
from foldspar.operators.cleaning import add_columns
from foldspar.operators.joins import join_lookup
from foldspar.operators.ordering import sort_with_index
from foldspar.sources.storage import checkpoint

MAX_CLASSES = 1000
# Each pass divides a boundary's search range into this many slices, until it is small enough to sort in one task.
SLICES_PER_PASS = 1024
MAX_ROWS_TO_SORT = 100_000

type PartSizes = Callable[[list[int]], list[list[int]]]


class _Span(NamedTuple):
    """The ``n_rows`` rows of one stratum whose sort keys are between ``low`` and ``high``, inclusive."""

    stratum: int
    low: int
    high: int
    n_rows: int


class _BoundarySearch(NamedTuple):
    """Search state for a boundary row, located at offset ``skip`` within its span."""

    span: _Span
    skip: int


class _Boundary(NamedTuple):
    """The first row of a split. ``key`` breaks the tie if the previous row has the same sort key (``place``)."""

    place: int
    key: str | None

    def follows(self, sort_key: Column, key: Column) -> Column:
        is_before = sort_key < self.place
        return (
            is_before
            if self.key is None
            else is_before | ((sort_key == self.place) & (key < self.key))
        )


def _filter_to_spans(keys_df: DataFrame, spans: Sequence[_Span]) -> DataFrame:
    """Filter the keys to the given spans. There is at most one span per boundary."""
    rows = [
        (span_id, stratum, low, high, (high - low) // SLICES_PER_PASS + 1)
        for span_id, (stratum, low, high, _) in enumerate(spans)
    ]
    spans_df = create_small_df(
        keys_df.sparkSession,
        rows,
        "span int, stratum int, low bigint, high bigint, width bigint",
    )
    return keys_df.join(broadcast(spans_df), "stratum").filter(
        "place BETWEEN low AND high"
    )


def _narrow_searches(
    keys_df: DataFrame, searches: list[_BoundarySearch], spans: list[_Span]
) -> list[_BoundarySearch]:
    """Narrow each search in one of ``spans`` to the slice that contains its boundary row."""
    grouped = _filter_to_spans(keys_df, spans).groupBy("span", expr("place div width"))
    slices = defaultdict(list)
    for span_id, _, low, high, n_rows in sorted(
        grouped.agg(F.min("place"), F.max("place"), count("*")).collect()
    ):
        slices[spans[span_id]].append(_Span(spans[span_id].stratum, low, high, n_rows))

    def narrow_search(search: _BoundarySearch) -> _BoundarySearch:
        offset = search.skip
        for subspan in slices[search.span]:
            if offset < subspan.n_rows:
                return _BoundarySearch(subspan, offset)
            offset -= subspan.n_rows
        return search

    return [narrow_search(search) for search in searches]


def _find_boundaries(
    keys_df: DataFrame, searches: list[_BoundarySearch]
) -> list[_Boundary]:
    if not searches:
        return []
    while oversized := sorted(
        {
            span
            for span, _ in searches
            if span.n_rows > MAX_ROWS_TO_SORT and span.low < span.high
        }
    ):
        searches = _narrow_searches(keys_df, searches, oversized)
    spans = sorted({span for span, _ in searches})
    targets = [(spans.index(span), offset) for span, offset in searches]
    span_window = Window.partitionBy("span").orderBy("place", "key")
    ranked = _filter_to_spans(keys_df, spans).select(
        array("span", row_number().over(span_window) - 1).alias("search"),
        "place",
        when(lag("place").over(span_window) == col("place"), col("key")),
    )
    matches = ranked.filter(
        array_contains(complex_literal(targets, "array<array<int>>"), col("search"))
    ).collect()
    boundaries = {
        tuple(target): _Boundary(sort_key, key) for target, sort_key, key in matches
    }
    return [boundaries[target] for target in targets]


def _assign_parts(
    df: DataFrame,
    sort_key: Column,
    key: str,
    sizes_fn: PartSizes,
    where: Column | None = None,
    label_col: str | None = None,
    class_order: str | None = None,
) -> Column:
    """Return each row's split index, dividing every class into consecutive splits in ``sort_key`` order.

    ``sizes_fn`` receives the row counts of the classes, ordered by their minimum ``class_order``, and returns
    each class's split sizes. Without ``label_col``, all rows form one class.
    """
    is_eligible = lit(True) if where is None else where
    sort_key, tie_breaker = sort_key.cast("bigint"), column(key).cast("string")
    row_class = column(label_col) if label_col else lit("all")
    eligible_df = df.filter(is_eligible)
    class_stats = eligible_df.groupBy(row_class.alias("class")).agg(
        F.min(column(class_order) if class_order else row_class).alias("first"),
        struct(F.min(sort_key), F.max(sort_key), count("*")).alias("extent"),
    )
    classes = class_stats.orderBy("first", "class").limit(MAX_CLASSES + 1).collect()
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has over {MAX_CLASSES} different values and cannot serve as a class"
        )
    spans = [_Span(i, *row["extent"]) for i, row in enumerate(classes)]
    class_conditions = [
        row_class.eqNullSafe(row["class"]) if label_col else lit(True)
        for row in classes
    ]
    stratum = first_match((in_class, i) for i, in_class in enumerate(class_conditions))

    non_empty_splits, searches = [], []
    for span, split_sizes in zip(
        spans, sizes_fn([span.n_rows for span in spans]), strict=True
    ):
        non_empty_splits.append(
            [split for split, size in enumerate(split_sizes) if size]
        )
        searches += [
            _BoundarySearch(span, sum(split_sizes[:split]))
            for split in non_empty_splits[-1][1:]
        ]
    keys_df = eligible_df.select(
        stratum.alias("stratum"), sort_key.alias("place"), tie_breaker.alias("key")
    )
    boundaries = iter(_find_boundaries(keys_df, searches))

    class_cases = []
    for in_class, (*earlier_splits, last_split) in zip(
        class_conditions, non_empty_splits
    ):
        cases = [
            (next(boundaries).follows(sort_key, tie_breaker), split)
            for split in earlier_splits
        ]
        class_cases.append((in_class, first_match(cases, last_split)))
    return when(is_eligible, first_match(class_cases)).cast("int")


def _round_robin_sizes(k: int) -> PartSizes:
    """Return a function that computes round-robin fold sizes, without resetting to fold 0 between classes."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {k}")

    def compute_sizes(counts: list[int]) -> list[list[int]]:
        offsets = accumulate(counts, initial=0)
        return [
            [n // k + ((fold - offset) % k < n % k) for fold in range(k)]
            for n, offset in zip(counts, offsets)
        ]

    return compute_sizes


def _sort_key(key: str, seed: int | None, order_by: str | None) -> Column:
    if seed is None and order_by is None:
        raise ValueError(
            "give a seed for shuffled folds or order_by for consecutive ones"
        )
    return column(order_by) if seed is None else seeded_hash(key, seed)


def exact_sample_condition(
    df: DataFrame, size_fn: Callable[[int], int], key: str, seed: int
) -> Column:
    """Return a predicate that matches exactly ``size_fn(n)`` of the table's n rows, or all if there are fewer."""

    def compute_sizes(counts: list[int]) -> list[list[int]]:
        return [[min(size_fn(n), n), n - min(size_fn(n), n)] for n in counts]

    return _assign_parts(df, seeded_hash(key, seed), key, compute_sizes) == 0


def sample_n(
    df: DataFrame, n: int, key: str, seed: int, output: str = "draw_no"
) -> DataFrame:
    """Sample exactly ``n`` rows, numbered from 0. For a given seed, a smaller sample is a prefix of a larger one."""
    sampled = df.filter(exact_sample_condition(df, lambda _: n, key, seed))
    return sort_with_index(
        sampled, [seeded_hash(key, seed), column(key).cast("string")], output=output
    )


def holdout_split(
    df: DataFrame,
    fractions: Mapping[str, float],
    key: str,
    seed: int,
    *,
    remainder_role: str = "fit",
    where: Column | None = None,
    others: str | None = None,
    output: str = "role",
) -> DataFrame:
    """Randomly assign rows to named splits (roles) of exact sizes.

    Each entry of ``fractions`` takes its fraction, rounded up, of the rows not yet assigned, and the
    rest get ``remainder_role``. For example, two fractions of 0.2 give a 20/16/64 split. Rows that do not
    match ``where`` get the role ``others``.
    """

    def compute_sizes(n_rows: int) -> list[int]:
        sizes = []
        for fraction in fractions.values():
            sizes.append(math.ceil(Fraction(str(fraction)) * (n_rows - sum(sizes))))
        return [*sizes, n_rows - sum(sizes)]

    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"shares must lie between 0 and 1: {dict(fractions)}")
    split = _assign_parts(
        df,
        seeded_hash(key, seed),
        key,
        lambda counts: list(map(compute_sizes, counts)),
        where,
    )
    role = get(complex_literal([*fractions, remainder_role], "array<string>"), split)
    return add_columns(df, {output: fill_null(role, others)})


def kfold(
    df: DataFrame,
    k: int,
    key: str,
    *,
    seed: int | None = None,
    order_by: str | None = None,
    where: Column | None = None,
    output: str = "fold",
) -> DataFrame:
    """Assign folds 0 to k - 1. The first n mod k folds get one extra row.

    With a ``seed`` the assignment is random; otherwise folds are consecutive in the unique integer ``order_by``.
    """
    return add_columns(
        df,
        {
            output: _assign_parts(
                df, _sort_key(key, seed, order_by), key, _round_robin_sizes(k), where
            )
        },
    )


def stratified_kfold(
    df: DataFrame,
    k: int,
    label_col: str,
    key: str,
    *,
    seed: int | None = None,
    order_by: str | None = None,
    where: Column | None = None,
    output: str = "fold",
) -> DataFrame:
    """Assign folds like ``kfold``, with fold sizes also differing by at most one within each class.

    Remainder rows are assigned round-robin, with classes ordered by first appearance in ``order_by``, or else by label.
    """
    fold = _assign_parts(
        df,
        _sort_key(key, seed, order_by),
        key,
        _round_robin_sizes(k),
        where,
        label_col,
        class_order=order_by,
    )
    return add_columns(df, {output: fold})


def _assign_equal_size_groups(
    loads: list[int], size: int, n_groups: int
) -> list[dict[str, Any]]:
    """Greedily assign ``n_groups`` groups of ``size`` rows to the least-loaded fold, updating ``loads`` in place.

    Folds at the lowest level (``load // size``) receive groups round-robin until they reach the next level,
    so the result has at most one cycle per fold, each with the index of the ``first`` group it applies to.
    """
    cycles, n_assigned = [], 0
    while n_assigned < n_groups:
        levels = sorted({load // size for load in loads})
        folds = sorted(
            (fold for fold, load in enumerate(loads) if load // size == levels[0]),
            key=loads.__getitem__,
        )
        n_to_assign = n_groups - n_assigned
        if len(levels) > 1:
            n_to_assign = min(n_to_assign, (levels[1] - levels[0]) * len(folds))
        for offset, fold in enumerate(folds):
            loads[fold] += size * len(range(offset, n_to_assign, len(folds)))
        cycles.append({"first": n_assigned, "folds": folds})
        n_assigned += n_to_assign
    return cycles


def group_kfold(
    df: DataFrame,
    k: int,
    group_col: str | None,
    *,
    where: Column | None = None,
    output: str = "fold",
) -> DataFrame:
    """Assign balanced folds, keeping all rows of a group in the same fold.

    Groups are assigned from largest to smallest (ties broken by name) to the fold with the fewest rows so far
    (ties broken by lowest index). This greedy rule is sequential, but it only needs the number of groups of each
    size, and n rows have fewer than sqrt(2n) distinct group sizes, so it stays exact for any number of groups.
    """
    if not group_col:
        raise ValueError("grouped folds need a group column")
    is_eligible = lit(True) if where is None else where
    group_sizes = checkpoint(
        df.filter(is_eligible).groupBy(column(group_col)).agg(count("*").alias("_size"))
    )
    loads = [0] * k
    size_counts = sorted(group_sizes.groupBy("_size").count().collect(), reverse=True)
    schedule = create_small_df(
        df.sparkSession,
        [
            (size, _assign_equal_size_groups(loads, size, n_groups))
            for size, n_groups in size_counts
        ],
        "_size bigint, _cycles array<struct<first: bigint, folds: array<int>>>",
    )
    ranked = join_lookup(
        sort_with_index(group_sizes, [group_col], ["_size"], "_rank"),
        schedule,
        ["_size"],
    )
    cycle = element_at(F.filter("_cycles", lambda x: x["first"] <= col("_rank")), -1)
    fold = get(
        cycle["folds"],
        ((col("_rank") - cycle["first"]) % F.size(cycle["folds"])).cast("int"),
    )
    assigned = join_lookup(
        df, ranked.select(column(group_col), fold.alias(output)), [group_col]
    )
    return assigned.withColumn(output, when(is_eligible, column(output)))
