"""Streaming daily forecast accuracy per district, handling late and duplicate reports."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from foldspar.functions.columns import fill_null
from foldspar.plans.rain.reports import UNKNOWN, own_forecast, report_time
from foldspar.session import default_settings
from foldspar.sources import storage
from foldspar.sources.schemas import RAIN_REPORTS
from foldspar.sources.tables import stream_table
from foldspar.streaming.sinks import (
    append_sink,
    run_until_caught_up,
    read_upserted,
    upsert_sink,
)

GROUP_KEYS = ("report_date", "district")

# Duplicates can arrive arbitrarily late, so ids are never evicted from state. RocksDB keeps them on disk, off the heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicate rows within each Arrow batch to limit skew.

    Streaming deduplication has no map-side aggregation, so every duplicate of a report would go to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def daily_accuracy(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by id, then compute total, scored and correct counts and accuracy per date and district."""
    storage.ship_package(reports.sparkSession)
    outcomes = reports.select(
        "id",
        report_time().cast("date").alias("report_date"),
        fill_null("district", UNKNOWN).alias("district"),
        (own_forecast() == col("target")).alias("is_correct"),
    )
    return (
        outcomes.filter(col("report_date").isNotNull())
        .mapInArrow(_deduplicate_batches, outcomes.schema.toNullable())
        .dropDuplicates(["id"])
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("n_reports"),
            count("is_correct").alias("n_scored"),
            count_if("is_correct").alias("n_correct"),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_scored"))
    )


def stream_rain_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily aggregates affected by new reports into ``accuracy``, and return that table.

    Reports with a missing or unparseable timestamp are written to ``unreadable``.
    """
    output_dir = storage.output_folder(spark, output_dir, "rain-stream", resume=True)
    reports = stream_table(spark, data_dir, RAIN_REPORTS)
    accuracy_df = daily_accuracy(reports)
    with default_settings(spark, STATE_SETTINGS):
        run_until_caught_up(
            upsert_sink(accuracy_df, output_dir, "accuracy", GROUP_KEYS),
            append_sink(
                reports.filter(report_time().isNull()), output_dir, "unreadable"
            ),
        )
    return read_upserted(spark, output_dir, "accuracy", accuracy_df.schema, GROUP_KEYS)


PLANS = [stream_rain_accuracy]
