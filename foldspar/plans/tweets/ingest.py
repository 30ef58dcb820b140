"""Ingestion of raw tweet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from foldspar.sources.schemas import TWEETS
from foldspar.sources.tables import read_table


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical rows in ``train.csv`` and ``test.csv``, counting occurrences in ``n_copies``."""
    return (
        read_table(spark, data_dir, TWEETS)
        .groupBy(*TWEETS.columns)
        .agg(count("*").alias("n_copies"))
    )


PLANS = [ingest_tweets]
