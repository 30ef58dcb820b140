import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from foldspar.models.estimators import (
    fit_with_convergence_check,
    mlp_classifier,
    random_forest,
    text_classifier,
)


@pytest.mark.parametrize(
    ("make_estimator", "is_cut_short"),
    [
        (lambda: mlp_classifier(1, hidden=(2,), max_iterations=2), True),
        (lambda: text_classifier("text", n_buckets=16, max_iterations=2), True),
        (lambda: text_classifier("text", n_buckets=16, penalty=1.0), False),
    ],
)
def test_logs_when_fit_reaches_max_iterations(
    spark, caplog, make_estimator, is_cut_short
):
    estimator = make_estimator()
    data = [
        (float(n % 2), Vectors.dense(n % 2 + n / 30), f"w{n % 2} x{n % 3}")
        for n in range(40)
    ]
    data = spark.createDataFrame(data, ["label", "features", "text"]).coalesce(1)
    fit_with_convergence_check(
        estimator, data.select("label", estimator.getStages()[0].getInputCol())
    )
    assert ("all 2 iterations" in caplog.text) == bool(caplog.records) == is_cut_short


@pytest.mark.parametrize("impurity", ["gini", "variance"])
def test_caching_node_ids_does_not_change_forest(spark, impurity):
    points = np.random.default_rng(0).random((200, 4))
    data = [(float(point.sum() > 2), Vectors.dense(point[:3])) for point in points]
    data = spark.createDataFrame(data, ["label", "features"]).coalesce(2)
    forest = random_forest(3, impurity=impurity)
    assert forest.getCacheNodeIds()
    cached_model, uncached_model = (
        forest.fit(data, {forest.cacheNodeIds: cached}) for cached in (True, False)
    )
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
