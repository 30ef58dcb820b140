"""Train a preprocessing and random forest pipeline, score raw survey rows with it and export its tree nodes."""

from functools import partial

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from foldspar.functions.columns import complex_literal
from foldspar.models.estimators import random_forest
from foldspar.models.forest_scores import predict_probabilities
from foldspar.models.nodes import gain_shares, number_by_level, tree_nodes
from foldspar.models.store import load_model
from foldspar.models.training import TrainingTable
from foldspar.operators.aggregates import create_small_df
from foldspar.operators.layout import ensure_parallelism
from foldspar.plans.outputs import MODELS, write_test_submission, get_or_train_models
from foldspar.plans.survey.features import (
    CATEGORY_FEATURES,
    CATEGORY_CODE_COLUMNS,
    FLAGS,
    GRADE_COUNTS,
    SUBJECTS,
    TEXT_CODES,
)
from foldspar.sources import storage
from foldspar.sources.csv_files import write_report
from foldspar.sources.schemas import SURVEY_RESPONSES
from foldspar.sources.tables import is_labelled, read_scoring_rows, read_table
from foldspar.stages.linear import PrincipalComponents
from foldspar.stages.tabular import (
    BandCounter,
    CategoryCoder,
    FillerModel,
    vector_names,
)

INPUT_COLUMNS = ("tenure", *FLAGS, *CATEGORY_CODE_COLUMNS, *SUBJECTS)
FEATURES = ("tenure", *FLAGS, *CATEGORY_FEATURES, "pca_flags", "pca_categories")


def build_survey_pipeline(learner: Estimator | None = None) -> Pipeline:
    """Build the employment pipeline: imputation, label encoding, grade counts, PCA and a random forest by default."""
    return Pipeline(
        stages=[
            FillerModel(fills=dict.fromkeys(INPUT_COLUMNS, 0)),
            CategoryCoder(
                inputCols=list(TEXT_CODES.values()),
                outputCols=list(TEXT_CODES),
                unseen=-1,
            ),
            BandCounter(inputCols=SUBJECTS, bands=GRADE_COUNTS),
            PrincipalComponents(inputCols=FLAGS, outputCols=["pca_flags"]),
            PrincipalComponents(
                inputCols=CATEGORY_FEATURES, outputCols=["pca_categories"]
            ),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            learner or random_forest(400, depth=10, min_leaf_rows=15, seed=34),
        ]
    )


def _load_nodes_and_importances(
    spark: SparkSession, model_dir: str
) -> tuple[DataFrame, dict[str, float]]:
    """Load the saved model's tree nodes and gain-based feature importances, using the model's feature names."""
    empty_df = spark.createDataFrame([], SURVEY_RESPONSES.ddl)
    feature_names = vector_names(load_model(spark, model_dir).transform(empty_df))
    nodes = tree_nodes(spark, model_dir, feature_names)
    return nodes, gain_shares(nodes, feature_names)


def _build_importance_table(
    spark: SparkSession, importances: dict[str, float]
) -> DataFrame:
    return create_small_df(
        spark, list(importances.items()), "feature string, importance double"
    )


def train_survey_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Estimator | None = None,
) -> DataFrame:
    """Fit the survey pipeline on labelled rows only, save it as ``models`` and return its feature names in order."""
    output_dir = storage.output_folder(spark, output_dir, "employment-bundle")
    labelled_df = read_table(spark, data_dir, SURVEY_RESPONSES, "train").filter(
        is_labelled(SURVEY_RESPONSES)
    )
    input_df = labelled_df.select(
        "person_id", *INPUT_COLUMNS, col("target").alias("label")
    )
    train_df = TrainingTable.of(input_df, "person_id", INPUT_COLUMNS, n_classes=2).rows
    model = build_survey_pipeline(learner).fit(train_df)
    model.save(storage.join(output_dir, MODELS))
    return create_small_df(
        spark,
        list(enumerate(vector_names(model.transform(train_df)))),
        "feature_no int, feature string",
    )


def score_survey_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Score all raw responses with a saved model, returning ``features`` and the employment ``probability``.

    Scoring does not read labels. If ``model_path`` is omitted, ``train_survey_bundle`` runs first.
    """
    output_dir = storage.output_folder(spark, output_dir, "employment-scores")
    responses = read_scoring_rows(spark, data_dir, SURVEY_RESPONSES)
    model_dir = get_or_train_models(
        model_path, output_dir, partial(train_survey_bundle, spark, data_dir)
    )
    scores_df = predict_probabilities(
        ensure_parallelism(responses, "person_id"), model_dir
    ).select(
        "person_id",
        "row_no",
        "split",
        vector_to_array(col("features")).alias("features"),
        col("probability")[1].alias("probability"),
    )
    predictions = storage.save_table(scores_df, storage.join(output_dir, "predictions"))
    write_test_submission(
        predictions, output_dir, {"person_id": "ID", "probability": "Target"}
    )
    return predictions.drop("row_no", "split")


def survey_forest_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None
) -> DataFrame:
    """Export the saved forest as a ``nodes`` table with each split's gain and feature importance.

    The root is node 1. Node k routes values up to its threshold to node 2k and the rest to node 2k + 1. Also writes
    a report of importances by feature name. If ``model_path`` is omitted, ``train_survey_bundle`` runs first.
    """
    output_dir = storage.output_folder(spark, output_dir, "employment-nodes")
    model_dir = get_or_train_models(
        model_path, output_dir, partial(train_survey_bundle, spark, data_dir)
    )
    nodes, importances = _load_nodes_and_importances(spark, model_dir)
    write_report(_build_importance_table(spark, importances), output_dir, "importances")
    numbered_nodes = number_by_level(nodes).select(
        "tree_no",
        "node_no",
        "n_rows",
        get("class_weights", 1).cast("bigint").alias("n_positive"),
        "feature_no",
        "feature",
        "threshold",
        "gain",
        get(
            complex_literal(list(importances.values()), "array<double>"), "feature_no"
        ).alias("importance"),
    )
    return storage.save_table(numbered_nodes, storage.join(output_dir, "nodes"))


PLANS = [train_survey_bundle, score_survey_responses, survey_forest_nodes]
