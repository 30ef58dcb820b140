"""Evaluation metrics for predicted churn probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from foldspar.functions.metrics import accuracy, log_loss
from foldspar.functions.numeric import threshold_scores
from foldspar.operators.aggregates import with_overall_group
from foldspar.operators.evaluation import roc_auc
from foldspar.plans.churn.features import fill_activity
from foldspar.sources.schemas import SUBSCRIBERS
from foldspar.sources.tables import is_labelled


def evaluate_by_region(
    subscribers_df: DataFrame, probability_col: str, threshold: float = 0.5
) -> DataFrame:
    """Compute exact ROC AUC, log loss and accuracy for labelled subscribers, per region and overall."""
    group_cols = ["level", "region"]
    scored_df = with_overall_group(
        fill_activity(subscribers_df).filter(is_labelled(SUBSCRIBERS)), "region"
    )
    metrics_df = scored_df.groupBy(group_cols).agg(
        count("*").alias("n_rows"),
        log_loss("churn", probability_col).alias("log_loss"),
        accuracy("churn", threshold_scores(probability_col, threshold)).alias(
            "accuracy"
        ),
    )
    auc_df = roc_auc(scored_df, "churn", probability_col, group_cols).withColumnRenamed(
        "n_positive", "n_churned"
    )
    return metrics_df.join(auc_df, group_cols).select(
        *group_cols, "n_rows", "n_churned", "auc", "log_loss", "accuracy"
    )
