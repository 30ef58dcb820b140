import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from foldspar.functions import geo, numeric, scores
from foldspar.functions.geo import Point


@pytest.fixture
def values(spark):
    return lambda *expressions: list(spark.range(1).select(*expressions).first())


def number(value):
    return lit(value).cast("double")


def test_non_finite_values_are_replaced(values):
    inputs = [1.5, None, math.nan, math.inf, -math.inf]
    assert values(
        *[numeric.replace_non_finite(number(value), -1.0) for value in inputs]
    ) == [1.5, -1, -1, -1, -1]


def test_zero_guards_take_precedence_over_null_propagation(values):
    zero = number(0)
    null = number(None)
    two = number(2)
    assert values(
        numeric.guarded_ratio(null, zero, numeric.any_zero(null, zero)),
        numeric.guarded_ratio(null, two, numeric.any_zero(null, two)),
        numeric.guarded_ratio(two, zero),
        numeric.guarded_product(null, zero, numeric.any_zero(zero)),
        numeric.ratio_or_zero(two, zero),
    ) == [0, None, None, 0, 0]


@pytest.mark.parametrize(
    ("closed", "expected"), [("left", "abbc??"), ("right", "aabb??")]
)
def test_bucketize_boundaries(values, closed, expected):
    inputs = [17, 18, 59, 60, None, math.nan]
    buckets = [
        numeric.bucketize(number(value), [18, 60], "abc", closed, missing="?")
        for value in inputs
    ]
    assert "".join(values(*buckets)) == expected


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="rising edges"):
        numeric.bucketize("x", [2, 1], "abc")
    with pytest.raises(ValueError, match="power"):
        numeric.pair_interactions({"p": ("a", "b")}, ["power"])


def test_row_arithmetic(values):
    six, two = number(6), number(2)
    assert values(
        *numeric.pair_interactions({"p": (six, two)}, numeric.PAIR_OPERATIONS).values()
    ) == [8, 4, 12, 3]
    assert values(*numeric.row_stats([six, two, two], "row", divisor=4).values()) == [
        10,
        6,
        2.5,
    ]
    assert values(
        numeric.share_margin(six, [two, two]), numeric.reflect_negative(-two)
    ) == [2, 2]
    assert values(
        numeric.null_if_between(two, 0, 2), numeric.null_if_between(six, 0, 2)
    ) == [None, 6]
    assert values(
        *numeric.log1p_features({"a": number(0), "b": number(-1)}).values()
    ) == [0, None]
    assert values(
        *[numeric.threshold_scores(number(score), 0.51) for score in (0.509, 0.51)]
    ) == [0, 1]


def test_blend_and_soft_vote(values):
    assert values(
        scores.blend([number(1), number(4)]),
        scores.blend([number(1), number(4)], [2, 1]),
    ) == [2.5, 2]
    assert values(scores.soft_vote([lit([1.0, 0.0]), lit([0.5, 0.5])])) == [
        [0.75, 0.25]
    ]


def test_distances_and_bearings(values):
    origin = Point.fixed(0, 0)
    east = Point.fixed(0, 1)
    targets = [origin, east, Point.fixed(-1, 0), Point.fixed(0, -1)]
    assert values(*[geo.bearing_degrees(origin, target) for target in targets]) == [
        0,
        90,
        180,
        -90,
    ]
    assert values(
        geo.haversine_km(origin, east),
        geo.haversine_km(Point.fixed(10, 20), Point.fixed(-10, -160)),
        geo.manhattan_km(origin, Point.fixed(1, 1)),
    ) == pytest.approx([111.195, math.pi * 6371, 222.39], abs=1e-3)
    assert values(geo.haversine_km(origin, Point.fixed(None, 1))) == [None]
    assert values(*geo.grid_cell(Point.fixed(0.6, -0.1), 0.2).values()) == [2, -1]
