"""Queries that replay a stored table through a streaming job until all input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.layouts import ERA3
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.sources.dataset import Dataset
from fieldsky.streaming.feed import FeedIntake, LatestConditions, LiveDailySummary
from fieldsky.streaming.job import StreamingJob, replay
from fieldsky.streaming.layers import BronzeToSilver, SheetIngest
from fieldsky.streaming.rain import RainAlerts, RainEvents
from fieldsky.streaming.records import RecordAlerts


def stream_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every downloaded file in arrival order and return the resulting bronze tables."""
    return replay(
        SheetIngest(Lakehouse.scratch(spark)),
        Dataset(spark, folder).sheet_files(),
        F.col("fetched_at"),
    )


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Append the current layout's bronze rows in ingestion order and return the resulting silver table."""
    bronze_df = Dataset(spark, folder).bronze(ERA3)[ERA3]
    return replay(
        BronzeToSilver(Lakehouse.scratch(spark)),
        bronze_df,
        F.col("ingested_at").try_cast("timestamp_ntz"),
    )


def _replay_feed(job: StreamingJob, folder: str) -> DataFrame:
    return replay(
        job, Dataset(job.lake.spark, folder).logger_feed(), F.col("received_at")
    )


def stream_feed_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each distinct logger message as accepted, resent, late, future or invalid."""
    return _replay_feed(FeedIntake(Lakehouse.scratch(spark)), folder)


def stream_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily summary of the feed, with all corrections applied."""
    return _replay_feed(LiveDailySummary(Lakehouse.scratch(spark)), folder)


def stream_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid value for each station and measure."""
    return _replay_feed(LatestConditions(Lakehouse.scratch(spark)), folder)


def stream_rain_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three-hour sliding windows with at least 10 mm of rain."""
    return _replay_feed(RainAlerts(Lakehouse.scratch(spark)), folder)


def stream_rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize readings into rain events, each ending after six hours without rain."""
    return _replay_feed(RainEvents(Lakehouse.scratch(spark)), folder)


def stream_record_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed readings that break a station's all-time record."""
    return _replay_feed(
        RecordAlerts(Lakehouse.scratch(spark), Dataset(spark, folder).observations()),
        folder,
    )
