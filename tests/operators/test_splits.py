from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit
from foldspar.operators import splits


@pytest.fixture
def rows(spark):
    """Return rows with highly skewed gaps between line numbers and a rare class that appears first."""
    return spark.range(1003).selectExpr(
        "concat('k', id) AS key",
        "if(id < 900, id, id * 1000000000000) AS line",
        "CASE WHEN id % 250 = 0 THEN 'z' WHEN id % 3 = 1 THEN 'b' ELSE 'a' END AS label",
    )


def collect_sorted_by_line(df):
    return df.toPandas().sort_values("line", ignore_index=True)


def test_kfold_breaks_ties_by_key(rows):
    tied_df = rows.withColumn("week", expr("line % 2"))
    sizes = (
        splits.kfold(tied_df, 5, "key", order_by="week")
        .groupBy("fold")
        .count()
        .orderBy("fold")
        .collect()
    )
    assert [size for _, size in sizes] == [201, 201, 201, 200, 200]


def test_kfold_handles_fewer_rows_than_folds_and_empty_selection(rows):
    folds = collect_sorted_by_line(
        splits.kfold(rows, 5, "key", order_by="line", where=col("line") < 3)
    ).fold
    assert list(folds.dropna()) == [0, 1, 2]
    assert (
        splits.kfold(rows, 5, "key", seed=1, where=lit(False))
        .where("fold IS NOT NULL")
        .isEmpty()
    )


def test_stratified_kfold_allocates_round_robin_in_order_of_first_appearance(rows):
    ordered_df = splits.stratified_kfold(rows, 10, "label", "key", order_by="line")
    actual = collect_sorted_by_line(
        splits.stratified_kfold(
            ordered_df, 10, "label", "key", seed=1, order_by="line", output="shuffled"
        )
    )
    grouped_labels = [
        label
        for label in actual.label.unique()
        for _ in range((actual.label == label).sum())
    ]
    expected_counts = Counter((label, i % 10) for i, label in enumerate(grouped_labels))
    assert (
        Counter(zip(actual.label, actual.fold))
        == Counter(zip(actual.label, actual.shuffled))
        == expected_counts
    )
    assert actual.groupby("label").fold.is_monotonic_increasing.all()
    assert abs(actual.fold.corr(actual.shuffled)) < 0.1


def test_holdout_split_has_exact_sizes_and_is_independent_of_partitioning(rows):
    def collect_roles(df):
        return collect_sorted_by_line(
            splits.holdout_split(
                df, {"test": 0.2, "valid": 0.2}, "key", 1, where=col("line") > 0
            )
        ).role

    assert Counter(collect_roles(rows)) == {
        "test": 201,
        "valid": 161,
        "fit": 640,
        None: 1,
    }
    assert collect_roles(rows).equals(collect_roles(rows.repartition(3, "label")))


def test_holdout_size_is_not_rounded_up_by_floating_point_error(spark):
    assert (
        splits.holdout_split(spark.range(100), {"test": 0.07}, "id", 1)
        .where("role = 'test'")
        .count()
        == 7
    )


def test_smaller_sample_is_prefix_of_larger_sample(rows):
    small_sample, full_sample = (
        splits.sample_n(rows, n, "key", 42).toPandas().sort_values("draw_no")
        for n in (20, 5000)
    )
    assert list(full_sample.draw_no) == list(range(1003))
    assert list(small_sample.key) == list(full_sample.key[:20])


@pytest.mark.usefixtures("many_blocks")
def test_group_kfold_matches_sequential_greedy_assignment(spark):
    sizes = {
        f"g{i:03}": size
        for i, size in enumerate(
            [400, 90, 90, *np.random.default_rng(0).integers(1, 9, 300)]
        )
    }
    fold_sizes, expected = [0] * 4, {}
    for group in sorted(sizes, key=lambda name: (-sizes[name], name)):
        expected[group] = fold_sizes.index(min(fold_sizes))
        fold_sizes[expected[group]] += sizes[group]
    df = spark.createDataFrame(
        pd.DataFrame({"team": np.repeat(list(sizes), list(sizes.values()))})
    )
    assert sorted(splits.group_kfold(df, 4, "team").distinct().collect()) == sorted(
        expected.items()
    )


def test_invalid_arguments_raise_value_error(rows):
    with pytest.raises(ValueError, match="group column"):
        splits.group_kfold(rows, 3, None)
    with pytest.raises(ValueError, match="at least two folds"):
        splits.kfold(rows, 1, "key", seed=1)
    with pytest.raises(ValueError, match="seed"):
        splits.kfold(rows, 3, "key")
    with pytest.raises(ValueError, match="cannot serve as a class"):
        splits.stratified_kfold(rows, 3, "line", "key", seed=1)
