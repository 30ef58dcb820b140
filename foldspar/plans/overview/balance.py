"""Class balance across the classification tasks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldspar.operators.aggregates import class_balance
from foldspar.operators.cleaning import union_tagged
from foldspar.plans.tweets.features import label_class
from foldspar.sources.schemas import (
    POLICIES,
    RAIN_REPORTS,
    SUBSCRIBERS,
    SURVEY_RESPONSES,
    TWEETS,
)
from foldspar.sources.tables import is_labelled, read_distinct, read_table


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, percentages and balanced class weights from each task's labelled rows."""
    tasks = [
        (SUBSCRIBERS, read_table, col("churn")),
        (SURVEY_RESPONSES, read_table, col("target")),
        (POLICIES, read_table, col("target")),
        (
            RAIN_REPORTS,
            partial(read_distinct, columns=["split", "target"]),
            col("target"),
        ),
        (TWEETS, partial(read_distinct, columns=["split", "label"]), label_class()),
    ]
    labels_by_task = {}
    for table, read_fn, label_col in tasks:
        labelled_df = read_fn(spark, data_dir, table).filter(is_labelled(table))
        labels_by_task[table.name] = labelled_df.select(
            label_col.cast("string").alias("class_name")
        )
    return class_balance(
        union_tagged(labels_by_task, "task"), "class_name", by=["task"]
    )


PLANS = [class_balance_weights]
