"""Shared inputs for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from fieldsky.operators.summaries import daily_summary
from fieldsky.sources.dataset import Dataset


def station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily summary of the folder's observations. Spark prunes aggregates that a query does not use."""
    return daily_summary(Dataset(spark, folder).observations())
