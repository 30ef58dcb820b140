"""Fold models are saved as each fit completes and held in memory only while in use. Interrupted runs resume."""

import gc
import weakref

import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from foldspar import session
from foldspar.models.estimators import mlp_classifier
from foldspar.models.training import Fold, TrainingTable
from foldspar.sources.fingerprints import fingerprint

FOLDS = [Fold("fold", i) for i in range(3)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(200).selectExpr(
        "id",
        "sin(id) AS a",
        "int(nullif(id % 4, 3)) AS fold",
        "if(id % 4 = 3, NULL, sin(id) + id % 2) AS y",
    )


def build_training_table(df):
    return TrainingTable.build(df, "id", ["a"], "y", keep=["fold"])


def test_fingerprints_support_vector_features_and_nested_estimators(rows):
    def fingerprint_vectors(scale):
        vectors_df = rows.withColumns(
            {"features": array_to_vector(array(rows.a * scale)), "label": rows.y}
        )
        return TrainingTable.of(vectors_df, "id", ["a"]).fingerprint(FOLDS)

    assert (
        fingerprint_vectors(1)
        == fingerprint_vectors(1 + 1e-15)
        != fingerprint_vectors(2)
    )
    assert (
        fingerprint(mlp_classifier(3))
        == fingerprint(mlp_classifier(3))
        != fingerprint(mlp_classifier(3, seed=1))
    )
