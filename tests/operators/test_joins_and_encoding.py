import numpy as np
import pytest

from foldspar.operators import encoding
from foldspar.operators.joins import BROADCAST_LIMIT_SETTING, join_on_key, join_lookup


def test_joins_match_on_key_and_reject_column_collisions(spark):
    left = spark.range(3)
    right = spark.range(1, 5).selectExpr("id", "id * 2 AS twice")
    assert sorted(join_on_key(left, [right], "id").collect()) == [
        (0, None),
        (1, 2),
        (2, 4),
    ]
    with pytest.raises(ValueError, match="twice"):
        join_on_key(right, [right], "id")
    with pytest.raises(ValueError, match="twice"):
        join_lookup(right, right, ["id"])


@pytest.fixture
def answers(spark):
    rows = [
        (1, True, "b", 10.0),
        (2, True, "B", 9.0),
        (3, True, None, -0.0),
        (4, True, "b", 0.0),
        (5, False, "a", None),
    ]
    return spark.createDataFrame(
        rows, "id int, train boolean, `a.text` string, size double"
    )


def added(df, *columns):
    return [tuple(row) for row in df.orderBy("id").select(*columns).collect()]


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_label_encode_orders_by_code_point_or_value_with_nulls_last(
    answers, session_setting, broadcast_limit
):
    session_setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    encoded_df = encoding.label_encode(
        answers, {"text_code": "a.text", "size_code": "size"}
    )
    assert added(encoded_df, "text_code", "size_code") == [
        (2, 2),
        (0, 1),
        (3, 0),
        (2, 0),
        (1, 3),
    ]


def test_unseen_categories(answers):
    train_df = answers.filter("train")
    ordinal_df = encoding.build_ordinal_dictionary(
        train_df, ["a.text"], start=1
    ).encode(answers, {"code": "a.text"})
    frequency_df = encoding.frequency_encode(ordinal_df, {"n": "a.text"}, train_df)
    assert added(frequency_df, "code", "n") == [
        (2, 2),
        (1, 1),
        (3, 1),
        (2, 2),
        (None, 1),
    ]


def test_group_statistics(answers):
    stats_df = encoding.group_stat_encode(
        answers, "a.text", "size", ["median", "std"], answers.filter("train")
    )
    b_stats = (5, pytest.approx(np.sqrt(50)))
    assert added(stats_df, "size_median", "size_std") == [
        b_stats,
        (9, None),
        (None, None),
        b_stats,
        (None, None),
    ]
    with pytest.raises(ValueError, match="unknown statistics"):
        encoding.group_stat_encode(answers, "a.text", "size", ["mode"], answers)
