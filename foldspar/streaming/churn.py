"""Streaming churn scoring for incoming subscriber files."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.functions.columns import fill_null
from foldspar.functions.numeric import reflect_negative
from foldspar.models.linear import LinearModels, fit_ridge
from foldspar.operators.cleaning import add_row_null_count
from foldspar.operators.imputation import fit_means
from foldspar.sources import storage
from foldspar.sources.schemas import SUBSCRIBERS
from foldspar.sources.tables import is_labelled, read_table, stream_table
from foldspar.streaming.sinks import append_sink, run_until_caught_up, read_appended

FEATURE_COLUMNS = ("missing_values", "regularity_filled")


def _add_features(subscribers: DataFrame, regularity_fill: float) -> DataFrame:
    with_null_count = add_row_null_count(
        subscribers, SUBSCRIBERS.attributes, "missing_values"
    )
    return with_null_count.withColumn(
        "regularity_filled", fill_null("regularity", regularity_fill)
    )


def _load_or_fit(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[float, LinearModels]:
    """Load the imputation value and model, fitting them only if missing so scores are consistent across restarts."""
    fill_path = storage.join(output_dir, "fill.json")
    model_path = storage.join(output_dir, "model.json")
    if not storage.exists(spark, model_path):
        labelled_df = read_table(spark, data_dir, SUBSCRIBERS).filter(
            is_labelled(SUBSCRIBERS)
        )
        if not storage.exists(spark, fill_path):
            storage.write_json(
                spark,
                fill_path,
                fit_means(labelled_df, ["regularity"])["regularity"] or 0.0,
            )
        train_df = _add_features(labelled_df, storage.read_json(spark, fill_path))
        fit_ridge(train_df, FEATURE_COLUMNS, ["churn"]).save(spark, model_path)
    return storage.read_json(spark, fill_path), LinearModels.load(spark, model_path)


def stream_churn_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a churn score for each new subscriber record to ``scores``, and return all scores so far."""
    output_dir = storage.output_folder(spark, output_dir, "churn-stream", resume=True)
    regularity_fill, model = _load_or_fit(spark, data_dir, output_dir)
    features_df = _add_features(
        stream_table(spark, data_dir, SUBSCRIBERS), regularity_fill
    )
    scores = features_df.select(
        "user_id", *FEATURE_COLUMNS, reflect_negative(model.predict()).alias("score")
    )
    run_until_caught_up(append_sink(scores, output_dir, "scores"))
    return read_appended(spark, output_dir, "scores", scores.schema)


PLANS = [stream_churn_scoring]
