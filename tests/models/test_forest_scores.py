import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler

from foldspar.models.estimators import random_forest
from foldspar.models.forest_scores import predict_probabilities


@pytest.mark.parametrize(
    ("depth", "is_categorical"), [(0, False), (6, False), (3, True)]
)
def test_batch_scoring_matches_mllib_probabilities(
    spark, tmp_path, monkeypatch, depth, is_categorical
):
    df = spark.range(400, numPartitions=2).selectExpr(
        "id",
        "double(id % 9) AS a",
        "sin(id) AS b",
        "double(int(id % 9 + 2 * sin(id) + 2) % 3) AS label",
    )
    train_df = df.withMetadata(
        "a", {"ml_attr": {"type": "nominal", "num_vals": 9}} if is_categorical else {}
    )
    assembler = VectorAssembler(
        inputCols=["a", "b"], outputCol="features", handleInvalid="keep"
    )
    model = Pipeline(stages=[assembler, random_forest(7, depth)]).fit(train_df)
    model.save(str(tmp_path / "model"))
    # Half-integer values fall exactly on the split thresholds.
    test_df = df.selectExpr(
        "id", "a + id % 2 / 2 AS a", "if(id % 50 = 0, double('nan'), b) AS b"
    )
    expected = [row.probability.toArray() for row in model.transform(test_df).collect()]
    if not is_categorical:
        monkeypatch.setattr(
            RandomForestClassificationModel,
            "transform",
            lambda *_: pytest.fail("scored row by row"),
        )
    actual = predict_probabilities(test_df, str(tmp_path / "model")).collect()
    np.testing.assert_array_equal([row.probability for row in actual], expected)
