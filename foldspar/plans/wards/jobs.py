"""Regression jobs for the ward-level target percentage: linear baselines, ridge stacking and gradient boosting."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.geo import Point, grid_cell
from foldspar.functions.metrics import mae, rmse
from foldspar.functions.scores import blend
from foldspar.models.boosting import Boosting
from foldspar.models.folds import Learner, cross_validate, fit_folds, oof_predict
from foldspar.models.linear import fit_ridge_folds
from foldspar.models.stacking import stack_ridge_cv
from foldspar.models.training import TrainingTable, list_folds
from foldspar.operators.cleaning import add_columns, infer_column_roles
from foldspar.operators.splits import kfold
from foldspar.plans.outputs import (
    write_test_submission,
    resolve_resumable_dirs,
    save_predictions,
)
from foldspar.plans.wards.features import GRID_DEGREES, add_share_features, geo_features
from foldspar.session import WIDE_ROW_SETTINGS, default_settings, run_concurrently
from foldspar.sources import storage
from foldspar.sources.csv_files import write_report
from foldspar.sources.schemas import (
    HOUSEHOLD_SHARES,
    LANGUAGE_SHARES,
    WARDS,
    WATER_SHARES,
)
from foldspar.sources.tables import is_labelled, read_table

N_FOLDS = 31
N_STACK_FOLDS = 10
RIDGE_INPUTS = ("stv_00", "car_00", "lln_00", "pw_00", "lan_01")
STACK_INPUTS = {
    "pred_assets": ("stv_00", "car_00", "lln_00"),
    "pred_water": WATER_SHARES,
    "pred_language": LANGUAGE_SHARES,
}
WARD_BOOSTING = Boosting(
    rate=0.21, depth=4, max_rounds=1000, patience=100, min_leaf_rows=5
)


def _read_with_folds(spark: SparkSession, data_dir: str, n_folds: int) -> DataFrame:
    return kfold(
        read_table(spark, data_dir, WARDS),
        n_folds,
        "ward",
        order_by="row_no",
        where=is_labelled(WARDS),
    )


def _read_filled_shares_with_folds(
    spark: SparkSession, data_dir: str, n_folds: int
) -> DataFrame:
    return _read_with_folds(spark, data_dir, n_folds).fillna(
        0.0, list(HOUSEHOLD_SHARES)
    )


def ward_ridge_oof(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge models on 31 folds, save them to ``fold_models.json`` and return their predictions.

    Labelled rows get out-of-fold predictions; unlabelled rows get the mean across fold models.
    """
    output_dir = storage.output_folder(spark, output_dir, "ward-ridge")
    wards = _read_filled_shares_with_folds(spark, data_dir, N_FOLDS)
    models = fit_ridge_folds(wards, RIDGE_INPUTS, ["target"])
    models.save(spark, storage.join(output_dir, "fold_models.json"))
    return wards.select("ward", "fold", models.predict("fold").alias("prediction"))


def ward_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold RMSE and MAE for the ridge model and a mean baseline."""
    wards = _read_filled_shares_with_folds(spark, data_dir, N_FOLDS)
    feature_sets = {"mean": (), "ridge": RIDGE_INPUTS}
    predictions = {
        name: fit_ridge_folds(wards, cols, ["target"]).predict("fold")
        for name, cols in feature_sets.items()
    }
    return cross_validate(
        wards.withColumns(predictions),
        "target",
        list(feature_sets),
        {"rmse": rmse, "mae": mae},
    )


def ward_ridge_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend and stack ridge models on asset, water and language features, and report the ridge meta-model's RMSE."""
    output_dir = storage.output_folder(spark, output_dir, "ward-stack")
    wards = _read_filled_shares_with_folds(spark, data_dir, N_STACK_FOLDS)
    pred_cols = list(STACK_INPUTS)
    base_models = run_concurrently(
        spark,
        lambda cols: fit_ridge_folds(wards, cols, ["target"]),
        STACK_INPUTS.values(),
    )
    predictions_df = wards.withColumns(
        {name: models.predict("fold") for name, models in zip(pred_cols, base_models)}
    )
    meta_model = stack_ridge_cv(predictions_df, pred_cols, "target", "fold")
    stacked_df = predictions_df.withColumns(
        {"blend": blend(pred_cols), "stacked": meta_model.predict("fold")}
    )
    write_report(
        cross_validate(stacked_df, "target", ["stacked"], {"rmse": rmse}),
        output_dir,
        "fold_scores",
    )
    return stacked_df.select("ward", *pred_cols, "blend", "stacked")


def ward_regression_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = WARD_BOOSTING,
) -> DataFrame:
    """Predict each ward's target percentage from its location and household shares, using boosting on 31 folds."""
    output_dir, model_dir = resolve_resumable_dirs(spark, output_dir, "ward-regression")
    wards = _read_with_folds(spark, data_dir, N_FOLDS)
    location_features = grid_cell(Point.of("lat", "lon"), GRID_DEGREES) | geo_features(
        wards
    )
    features_df = add_columns(add_share_features(wards), location_features)
    passthrough_cols = ["row_no", "split", "fold"]
    feature_cols = infer_column_roles(
        features_df, exclude=[*passthrough_cols, "target"]
    ).numeric
    with default_settings(spark, WIDE_ROW_SETTINGS):
        table = TrainingTable.build(
            features_df, "ward", feature_cols, "target", keep=passthrough_cols
        )

    fold_models = fit_folds(
        table, {"prediction": learner}, list_folds(table.rows, "fold"), model_dir
    )
    predictions_df = save_predictions(oof_predict(table.rows, fold_models), output_dir)

    fold_scores = cross_validate(
        predictions_df, "label", ["prediction"], {"rmse": rmse}
    )
    write_report(fold_scores, output_dir, "fold_scores")
    write_test_submission(
        predictions_df, output_dir, {"ward": "ward", "prediction": "target"}
    )
    return predictions_df.select("ward", "fold", "prediction")


PLANS = [ward_ridge_oof, ward_cross_validation, ward_ridge_stack, ward_regression_job]
