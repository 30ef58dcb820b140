import numpy as np
import pandas as pd
import pytest
from foldspar.operators.clustering import Centres, fit_kmeans, kmeans_elbow


@pytest.fixture
def two_humps(spark):
    rng = np.random.default_rng(0)
    return spark.createDataFrame(
        pd.DataFrame({"x": [*rng.normal(50, 2, 400), *rng.normal(0, 1, 600), np.nan]})
    )


def test_centres_round_trip_and_skip_incomplete_points(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 3.0, 4.0), (4, None, 1.0), (5, 6.0, 8.0)],
        ["id", "x", "y"],
    )
    fit_kmeans(df.where("id < 5"), ["x", "y"], 5, "id").save(
        spark, str(tmp_path / "centres.json")
    )
    assigned = Centres.load(spark, str(tmp_path / "centres.json")).assign(df, "cluster")
    assert assigned.select("cluster", "distance").collect() == [
        (0, 0),
        (0, 0),
        (1, 0),
        (None, None),
        (1, 5),
    ]
    for predicate in ("id = 1", "id <= 2"):
        assert fit_kmeans(
            df.where(predicate), ["x", "y"], 5, "id", restarts=1
        ).points.tolist() == [[0, 0]]


def test_many_derived_columns_can_be_clustered(spark):
    wide_df = (
        spark.range(50)
        .selectExpr("id", *[f"nullif(id % 2, {n + 2}) AS x{n}" for n in range(40)])
        .fillna(0)
    )
    curve = kmeans_elbow(wide_df, wide_df.columns[1:], [1, 2], "id").collect()
    assert [row.inertia for row in curve] == pytest.approx([50 * 40 * 0.25, 0])
