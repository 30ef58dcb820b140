"""Ingestion of raw policy files."""

from pyspark.sql import DataFrame, SparkSession

from foldspar.sources import storage
from foldspar.sources.schemas import POLICIES
from foldspar.sources.tables import read_table


def ingest_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union ``train.csv`` and ``test.csv`` into ``policies.parquet``, partitioned by split.

    The output directory can then be used as the input directory for any other policy plan.
    """
    path = storage.join(
        storage.output_folder(spark, output_dir, "claims-ingest"),
        f"{POLICIES.name}.parquet",
    )
    return storage.save_table(
        read_table(spark, data_dir, POLICIES), path, partition_by="split"
    )


PLANS = [ingest_policies]
