"""Fault-tolerant streaming sinks with exactly-once semantics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from foldspar.functions.columns import column
from foldspar.sources import storage

SNAPSHOT_EVERY = 16

_VERSION_COLUMN = "batch_no"


def _checkpoint_path(output_dir: str, name: str) -> str:
    return storage.join(output_dir, "progress", name)


def append_sink(stream: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    """Append to the Parquet table ``name``. Its commit log hides files from uncommitted batches."""
    return stream.writeStream.format("parquet").options(
        path=storage.join(output_dir, name),
        checkpointLocation=_checkpoint_path(output_dir, name),
    )


def upsert_sink(
    stream: DataFrame, output_dir: str, name: str, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert an aggregation's updated rows into the table ``name``. Use ``read_upserted`` to read it.

    Parquet has no atomic row updates, so each micro-batch writes its changes as new versions of their keys;
    replaying a batch after a restart is idempotent. Every ``SNAPSHOT_EVERY``-th batch writes a full snapshot
    instead. Reads start at the latest snapshot, so earlier batch directories can safely be deleted.
    """
    folder = storage.join(output_dir, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        df = batch_df.withColumn(_VERSION_COLUMN, lit(batch_id))
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            df = _get_latest_records(
                reduce(
                    DataFrame.unionByName, _load_committed_versions(spark, folder), df
                ),
                keys,
            )
        df.drop(_VERSION_COLUMN).write.parquet(
            storage.new_attempt_path(storage.join(folder, f"{batch_id:012d}"))
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", _checkpoint_path(output_dir, name))


def _load_committed_versions(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load committed batches, newest first, back to and including the latest snapshot."""
    versions = []
    for name in reversed(storage.list_names(spark, folder)):
        if (
            batch_df := storage.load_stage(spark, storage.join(folder, name))
        ) is not None:
            versions.append(batch_df.withColumn(_VERSION_COLUMN, lit(int(name))))
            if int(name) % SNAPSHOT_EVERY == 0:
                break
    return versions


def _get_latest_records(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = struct(
        *[
            column(name)
            for name in versions_df.columns
            if name not in (*keys, _VERSION_COLUMN)
        ]
    )
    latest_df = versions_df.groupBy(*map(column, keys)).agg(
        max_by(values, _VERSION_COLUMN).alias("newest")
    )
    return latest_df.select(*map(column, keys), "newest.*")


def read_appended(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Return the rows committed by an append sink, or an empty DataFrame if nothing has been written."""
    path = storage.join(output_dir, name)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_upserted(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType,
    keys: Sequence[str],
) -> DataFrame:
    """Return the latest record for each key, or an empty DataFrame if nothing has been written."""
    versions = _load_committed_versions(spark, storage.join(output_dir, name))
    return (
        _get_latest_records(reduce(DataFrame.unionByName, versions), keys)
        if versions
        else spark.createDataFrame([], schema)
    )


def run_until_caught_up(*writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all available data is processed. If one fails, the others are stopped."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
