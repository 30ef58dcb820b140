"""Metrics and submission for the reporters' own forecasts, which serve as the baseline for models."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.columns import fill_null
from foldspar.operators.aggregates import with_overall_group
from foldspar.operators.cleaning import filter_split
from foldspar.operators.evaluation import f1_scores
from foldspar.operators.submissions import write_submission
from foldspar.plans.outputs import SUBMISSION
from foldspar.plans.rain.reports import (
    SUBMISSION_HEADERS,
    UNKNOWN,
    own_forecast,
    read_reports,
    read_template,
)
from foldspar.sources import storage


def rain_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro, micro and binary (rain/no rain) F1 of the baseline, per district and overall."""
    forecasts_df = read_reports(
        spark, data_dir, ["district", "target", "predicted_intensity"]
    ).select(
        fill_null("district", UNKNOWN).alias("district"),
        "target",
        own_forecast().alias("forecast"),
    )
    groups_df = with_overall_group(forecasts_df, "district")
    metrics_df = f1_scores(
        groups_df, "target", "forecast", by=["level", "district"], negative="NORAIN"
    )
    return metrics_df.withColumnsRenamed(
        {"n_rows": "n_reports", "binary_f1": "rain_f1"}
    )


def submit_own_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the test split's baseline forecasts as a validated submission and return the rows read back from it."""
    path = storage.join(
        storage.output_folder(spark, output_dir, "rain-submission"), SUBMISSION
    )
    test_df = filter_split(
        read_reports(spark, data_dir, ["split", "predicted_intensity"]), "test"
    )
    forecasts_df = test_df.select("id", own_forecast().alias("forecast"))
    submission_df = write_submission(
        forecasts_df, read_template(spark, data_dir), "id", path, SUBMISSION_HEADERS
    )
    return submission_df.select("id", "line_no", "target")


PLANS = [rain_forecast_metrics, submit_own_forecasts]
