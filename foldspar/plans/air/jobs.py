"""PM2.5 regression jobs: a single model with holdout validation, k-fold models and a repeated k-fold blend."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, posexplode, when

from foldspar.functions.metrics import mae, rmse
from foldspar.functions.scores import blend
from foldspar.models.boosting import Boosting
from foldspar.models.folds import FoldModels, Learner, fit_fold, fit_folds, oof_predict
from foldspar.models.training import Fold, TrainingTable, feature_array, list_folds
from foldspar.models.voting import predict
from foldspar.operators.aggregates import stack_numbers
from foldspar.operators.cleaning import add_columns, align_columns, infer_column_roles
from foldspar.operators.selection import drop_sparse_columns
from foldspar.operators.splits import holdout_split, kfold
from foldspar.plans.air.features import (
    COORDINATES,
    STRICT_MISSING_PCT,
    select_populated_measurements,
    location_and_time_features,
)
from foldspar.plans.outputs import (
    MODELS,
    write_test_submission,
    resolve_resumable_dirs,
    save_predictions,
    get_or_train_models,
)
from foldspar.sources import storage
from foldspar.sources.csv_files import write_csv, write_report
from foldspar.sources.schemas import AIR_READINGS
from foldspar.sources.tables import is_labelled, is_train, read_scoring_rows, read_table

SEED = 2023
N_FOLDS = 10
RUN_FOLDS = ("fold_0", "fold_1", "fold_2")
HOLDOUT_FRACTIONS = {"holdout": 0.3}
HEADERS = {"id": "id", "prediction": "pm2_5"}
# Subdirectory of ``models`` that holds the 10 fold models.
FOLD_LEARNER = "folds"

HOLDOUT_BOOSTING = Boosting(rate=0.1, depth=5, max_rounds=100, min_leaf_rows=20)
FOLD_BOOSTING = Boosting(
    rate=0.035,
    depth=5,
    max_rounds=20_000,
    patience=100,
    min_leaf_rows=20,
    feature_share=0.4,
    seed=SEED,
)
BLEND_BOOSTING = {
    "pred_deep": Boosting(
        rate=0.004,
        depth=9,
        max_rounds=20_000,
        patience=200,
        min_leaf_rows=20,
        row_share=0.9,
        feature_share=0.7,
    ),
    "pred_shallow": Boosting(
        rate=0.08,
        depth=4,
        max_rounds=20_000,
        patience=100,
        min_leaf_rows=40,
        row_share=0.7,
        feature_share=0.3,
    ),
}


def _assign_folds(readings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign labelled readings to 10 shuffled folds, using a different seed for each fold column."""
    has_label = is_labelled(AIR_READINGS)
    for repeat, name in enumerate(columns):
        readings_df = kfold(
            readings_df, N_FOLDS, "id", seed=SEED + repeat, where=has_label, output=name
        )
    return readings_df


def _build_training_table(
    spark: SparkSession, data_dir: str, fold_cols: Sequence[str]
) -> TrainingTable:
    readings_df = read_table(spark, data_dir, AIR_READINGS)
    derived_cols = location_and_time_features()
    feature_cols = [
        *COORDINATES,
        *derived_cols,
        *select_populated_measurements(readings_df),
    ]
    features_df = add_columns(_assign_folds(readings_df, fold_cols), derived_cols)
    return TrainingTable.build(
        features_df, "id", feature_cols, "pm2_5", keep=["split", *fold_cols]
    )


def air_repeated_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled reading's fold in three independent repeats of a shuffled 10-fold split."""
    labelled_df = read_table(spark, data_dir, AIR_READINGS).filter(
        is_labelled(AIR_READINGS)
    )
    exploded_folds = posexplode(array(*RUN_FOLDS)).alias("run_no", "fold")
    return _assign_folds(labelled_df, RUN_FOLDS).select("id", exploded_folds)


def air_holdout_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = HOLDOUT_BOOSTING,
) -> DataFrame:
    """Predict PM2.5 with a single boosted model and report its RMSE on a 30% holdout of the labelled rows."""
    output_dir = storage.output_folder(spark, output_dir, "air-holdout")
    readings_df = add_columns(
        read_table(spark, data_dir, AIR_READINGS), location_and_time_features()
    )
    numeric_cols = infer_column_roles(readings_df, exclude=["pm2_5"]).numeric
    pruned_df = drop_sparse_columns(
        readings_df,
        numeric_cols,
        STRICT_MISSING_PCT,
        fit_on=readings_df.filter(is_train()),
    )
    feature_cols = infer_column_roles(pruned_df, exclude=["pm2_5"]).numeric
    split_df = holdout_split(
        pruned_df,
        HOLDOUT_FRACTIONS,
        "id",
        SEED,
        where=is_labelled(AIR_READINGS),
        others="score",
    )
    # Assign all "fit" rows to one fold, so the single model can be trained as the refit on all folds.
    split_df = split_df.withColumn("fold", when(col("role") == "fit", 0))
    table = TrainingTable.build(
        split_df, "id", feature_cols, "pm2_5", keep=["split", "role", "fold"]
    )

    model = fit_fold(table, learner, Fold("fold", None))
    predictions_df = save_predictions(
        predict(table.rows, model, "prediction").drop("fold"), output_dir
    )

    holdout_df = predictions_df.filter("role = 'holdout'")
    write_report(
        holdout_df.agg(rmse("label", "prediction").alias("rmse")),
        output_dir,
        "holdout_rmse",
    )
    write_test_submission(predictions_df, output_dir, HEADERS)
    return predictions_df.select("id", "role", "prediction")


def _train_missing_folds(
    table: TrainingTable, model_dir: str, learner: Learner
) -> FoldModels:
    spark = table.rows.sparkSession
    fold_models = fit_folds(
        table, {FOLD_LEARNER: learner}, list_folds(table.rows, "fold"), model_dir
    )[FOLD_LEARNER]
    write_csv(
        fold_models.feature_importance(spark),
        storage.new_attempt_path(model_dir, "importances"),
    )
    return fold_models


def train_air_fold_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = FOLD_BOOSTING,
) -> DataFrame:
    """Train 10 fold models, save them under ``models`` and return their feature importances.

    Rerunning an interrupted job with the same output directory trains only the folds that were not fully saved.
    """
    model_dir = storage.join(
        storage.output_folder(spark, output_dir, "air-folds", resume=True), MODELS
    )
    table = _build_training_table(spark, data_dir, ["fold"])
    return _train_missing_folds(table, model_dir, learner).feature_importance(spark)


def score_air_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = FOLD_BOOSTING,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score all input readings with the fully saved fold models. Scoring does not read labels.

    If ``model_path`` is not provided, the models are first trained with ``learner``.
    """
    output_dir = storage.output_folder(spark, output_dir, "air-scores")
    readings_df = add_columns(
        read_scoring_rows(spark, data_dir, AIR_READINGS), location_and_time_features()
    )
    train_fn = partial(train_air_fold_models, spark, data_dir, learner=learner)
    ensemble = FoldModels.load(
        spark,
        storage.join(
            get_or_train_models(model_path, output_dir, train_fn), FOLD_LEARNER
        ),
    )
    aligned_df = align_columns(readings_df, ["id", "split", *ensemble.feature_names])
    features_df = aligned_df.select(
        "id", "split", feature_array(ensemble.feature_names)
    )
    mean_prediction = blend(
        [get("fold_predictions", i) for i in range(len(ensemble.models))]
    )
    scored_df = ensemble.fold_predictions(features_df, "fold_predictions").withColumn(
        "prediction", mean_prediction
    )
    predictions_df = save_predictions(scored_df, output_dir)
    write_test_submission(predictions_df, output_dir, HEADERS)
    return predictions_df.select("id", "fold_predictions", "prediction")


def air_fold_models_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = FOLD_BOOSTING,
) -> DataFrame:
    """Train and save the fold models, then score every reading with the saved models."""
    output_dir, model_dir = resolve_resumable_dirs(spark, output_dir, "air-folds")
    table = _build_training_table(spark, data_dir, ["fold"])
    fold_models = _train_missing_folds(table, model_dir, learner)
    predictions_df = save_predictions(
        fold_models.oof_predict(table.rows, "prediction"), output_dir
    )
    write_test_submission(predictions_df, output_dir, HEADERS)
    return predictions_df.select("id", "fold", "prediction")


def air_blend_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = BLEND_BOOSTING,
) -> DataFrame:
    """Predict PM2.5 by averaging a deep and a shallow boosted model over three repeats of 10-fold cross-validation."""
    output_dir, model_dir = resolve_resumable_dirs(spark, output_dir, "air-blend")
    table = _build_training_table(spark, data_dir, RUN_FOLDS)
    scored_df = oof_predict(
        table.rows,
        fit_folds(table, learners, list_folds(table.rows, *RUN_FOLDS), model_dir),
    )
    predictions_df = save_predictions(
        scored_df.withColumn("prediction", blend(list(learners))), output_dir
    )

    metrics_df = (
        stack_numbers(predictions_df, [*learners, "prediction"], keep=["label"])
        .groupBy(col("column_name").alias("model"))
        .agg(rmse("label", "value").alias("rmse"), mae("label", "value").alias("mae"))
    )
    write_report(metrics_df, output_dir, "out_of_fold_errors")
    write_test_submission(predictions_df, output_dir, HEADERS)
    return predictions_df.select("id", *learners, "prediction")


PLANS = [
    air_repeated_folds,
    air_holdout_job,
    train_air_fold_models,
    score_air_readings,
    air_fold_models_job,
    air_blend_job,
]
