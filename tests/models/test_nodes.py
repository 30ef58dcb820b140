import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from foldspar.models.estimators import random_forest

FEATURE_COLUMNS = ["a", "b", "c", "constant"]
IMPURITIES = {
    "gini": lambda labels: len(labels)
    * (1 - (labels.value_counts(normalize=True) ** 2).sum()),
    "entropy": lambda labels: -np.log2(
        labels.map(labels.value_counts(normalize=True))
    ).sum(),
    "variance": lambda labels: ((labels - labels.mean()) ** 2).sum(),
}


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 200, (500, 3)), columns=FEATURE_COLUMNS[:3], dtype=float
    ).assign(constant=1.0)
    return pdf.assign(
        label=(pdf.a + pdf.b / 3 + rng.normal(0, 30, 500)).clip(0, 299) // 100
    )


def fit_pipeline(spark, pdf, forest):
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(spark.createDataFrame(pdf))


def test_forest_splits_are_finer_than_mllib_default_bins(spark, frame):
    imbalanced = frame.assign(label=(frame.a == frame.a.max()) * 1.0)
    forest = random_forest(1, 1).setBootstrap(False)
    assert (
        fit_pipeline(spark, imbalanced, forest)
        .transform(spark.createDataFrame(imbalanced))
        .where("prediction <> label")
        .isEmpty()
    )
    assert 0 < imbalanced.label.mean() < 1 / 64
