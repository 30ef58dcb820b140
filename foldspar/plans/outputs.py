"""Job output directory layout: ``predictions``, ``submission.csv``, ``models`` and ``reports``."""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from foldspar.sources import storage
from foldspar.sources.csv_files import write_predictions
from foldspar.sources.tables import is_test

SUBMISSION = "submission.csv"
MODELS = "models"


def resolve_resumable_dirs(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> tuple[str, str]:
    """Return a resumable job's results directory and the ``models`` directory shared across its runs.

    Output is never overwritten. If results exist, even partial ones, later runs write to ``rerun-1`` and so on.
    """
    root_dir = storage.output_folder(spark, output_dir, job_name, resume=True)
    existing = set(storage.list_names(spark, root_dir)) - {MODELS}
    rerun_name = next(
        f"rerun-{attempt}" for attempt in count(1) if f"rerun-{attempt}" not in existing
    )
    results_dir = (
        storage.output_folder(spark, storage.join(root_dir, rerun_name), job_name)
        if existing
        else root_dir
    )
    return results_dir, storage.join(root_dir, MODELS)


def get_or_train_models(
    model_path: str | None, output_dir: str, train_fn: Callable[[str], object]
) -> str:
    """Return ``model_path`` if provided; otherwise train under ``training`` and return its ``models`` directory."""
    if model_path:
        return model_path
    train_fn(storage.join(output_dir, "training"))
    return storage.join(output_dir, "training", MODELS)


def save_predictions(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Save all predictions. Reports and the submission read the saved table, so inference runs only once."""
    return storage.save_table(
        scored_df.drop("features", "weight"), storage.join(output_dir, "predictions")
    )


def write_test_submission(
    predictions_df: DataFrame, output_dir: str, headers: Mapping[str, str]
) -> None:
    """Write the test predictions to the submission file, preserving input order if ``row_no`` is present."""
    sort_cols = ["row_no"] if "row_no" in predictions_df.columns else []
    write_predictions(
        predictions_df.filter(is_test()),
        storage.join(output_dir, SUBMISSION),
        headers,
        sort_cols,
    )
