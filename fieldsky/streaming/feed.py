"""Streaming jobs over logger messages, which arrive ordered by ``received_at`` and ``message_id``."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import local_date
from fieldsky.operators.conform import mask_out_of_range
from fieldsky.operators.feed import (
    READING_KEY,
    LATE_AFTER_HOURS,
    get_latest_corrections,
    message_rejection_reason,
    filter_valid_messages,
)
from fieldsky.operators.relational import explode_records, union_by_name
from fieldsky.operators.summaries import daily_summary
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.schema import FEED_MEASURES, LOGGER_FEED
from fieldsky.session import cached
from fieldsky.sources.table import MicroBatch
from fieldsky.streaming.job import (
    STATION_BUCKETS,
    StreamingJob,
    get_affected_partitions,
    with_station_bucket,
)

ACCEPTED, RESENT = "accepted", "resent"
_RESEND_WINDOW_DAYS = math.ceil(LATE_AFTER_HOURS / 24)


class FeedIntake(StreamingJob):
    """Deduplicates messages and routes each to the accepted readings or, with its status, to a quarantine table.

    The first on-time message per station and timestamp is accepted, and later ones are marked ``resent``. The two
    tables are partitioned by received date and are the job's only state. A duplicate delivery is looked up in its
    own date partition, however late it arrives, and a resent reading in the two preceding partitions as well.
    """

    name = "feed_intake"

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake)
        schema = f"{LOGGER_FEED}, status string, received_on date"
        self.accepted = lake.table(
            "silver/feed_readings", schema, partition_by="received_on"
        )
        self.quarantine = lake.table(
            "silver/feed_quarantine", schema, partition_by="received_on"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("received_on", F.col("received_at").cast("date"))

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        dates = get_affected_partitions(batch_df, "received_on")
        existing_ids_df = union_by_name(
            table.read(dates).select("message_id")
            for table in (self.accepted, self.quarantine)
        )
        new_messages_df = batch_df.distinct().join(
            existing_ids_df, "message_id", "left_anti"
        )
        recent_df = self.accepted.read(
            day - timedelta(offset)
            for day in dates
            for offset in range(_RESEND_WINDOW_DAYS + 1)
        )
        first_messages_df = (
            union_by_name(
                [recent_df, batch_df.filter(message_rejection_reason().isNull())]
            )
            .groupBy(*READING_KEY)
            .agg(F.min(F.struct("received_at", "message_id")).alias("first"))
            .select("first.message_id", F.lit(ACCEPTED).alias("as_first"))
        )
        status = F.coalesce(message_rejection_reason(), "as_first", F.lit(RESENT))
        classified_df = (
            mask_out_of_range(new_messages_df)
            .join(first_messages_df, "message_id", "left")
            .withColumn("status", status)
        )
        with cached(classified_df.hint("rebalance", "received_on")) as messages_df:
            self.accepted.append(messages_df.filter(F.col("status") == ACCEPTED), batch)
            self.quarantine.append(
                messages_df.filter(F.col("status") != ACCEPTED), batch
            )

    def result(self) -> DataFrame:
        messages_df = union_by_name([self.accepted.read(), self.quarantine.read()])
        return messages_df.select(
            "message_id", "status", *READING_KEY, "received_at", *FEED_MEASURES
        )


class LiveDailySummary(StreamingJob):
    """Maintains a daily summary of the feed in which a correction replaces its reading, however late it arrives.

    A correction can lower a maximum, so affected days are recomputed from their messages. Messages are stored in
    a date-partitioned table instead of streaming state, and each batch reads only the affected partitions.
    """

    name = "daily_summary"

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake)
        self.messages = lake.table(
            "silver/feed_messages",
            f"{LOGGER_FEED}, obs_date date",
            partition_by="obs_date",
        )
        summary_schema = (
            daily_summary(self.messages.read([])).schema.toNullable().toDDL()
        )
        self.summary = lake.table(
            "gold/live_daily_summary", summary_schema, partition_by="obs_date"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_messages(stream_df).withColumn(
            "obs_date", local_date("recorded_at", self.lake.zone)
        )

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.messages.append(batch_df, batch)
        join_keys = ["station_id", "obs_date"]
        changed_keys_df = batch_df.select(*join_keys).distinct()
        dates = get_affected_partitions(batch_df, "obs_date")
        readings_df = get_latest_corrections(
            self.messages.read(dates).join(changed_keys_df, join_keys, "left_semi")
        )
        unchanged_df = self.summary.read(dates).join(
            changed_keys_df, join_keys, "left_anti"
        )
        summary_df = daily_summary(readings_df, self.lake.zone).unionByName(
            unchanged_df
        )
        self.summary.replace_partitions(
            summary_df.hint("rebalance", "obs_date"), dates, batch
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class LatestConditions(StreamingJob):
    """Maintains the most recently recorded valid value of every measure for each station.

    State is one row per station, and partial aggregation reduces a high-volume station to that before the shuffle.
    Each batch rewrites only its stations' buckets. ``num_buckets`` must not change once the table is written.
    """

    name = "latest_conditions"
    output_mode = "update"

    def __init__(self, lake: Lakehouse, num_buckets: int = STATION_BUCKETS) -> None:
        super().__init__(lake)
        self.buckets = num_buckets
        self.conditions = lake.table(
            "gold/latest_conditions",
            "station_id bigint, measure string, value double, recorded_at timestamp_ntz, message_id bigint, bucket int",
            partition_by="bucket",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def get_latest_reading(measure: str) -> Column:
            reading = F.struct(
                "recorded_at",
                "received_at",
                "message_id",
                F.col(measure).alias("value"),
            )
            return F.max(F.when(F.col(measure).isNotNull(), reading)).alias(measure)

        latest_df = (
            filter_valid_messages(stream_df)
            .groupBy("station_id")
            .agg(*map(get_latest_reading, FEED_MEASURES))
        )
        return with_station_bucket(latest_df, self.buckets)

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        unpivoted_measures = explode_records(
            {"measure": measure, "latest": F.col(measure)} for measure in FEED_MEASURES
        )
        updates_df = (
            batch_df.select("station_id", "bucket", unpivoted_measures)
            .dropna()
            .select("*", "latest.*")
            .drop("latest")
        )
        buckets = get_affected_partitions(batch_df, "bucket")
        unchanged_df = self.conditions.read(buckets).join(
            batch_df, "station_id", "left_anti"
        )
        self.conditions.replace_partitions(
            union_by_name([unchanged_df, updates_df]).hint("rebalance", "bucket"),
            buckets,
            batch,
        )

    def result(self) -> DataFrame:
        return self.conditions.read().drop("bucket")
