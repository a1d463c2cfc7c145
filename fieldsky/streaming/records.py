"""Streaming alerts for readings that break a station's all-time weather records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.operators.feed import READING_KEY, filter_valid_messages
from fieldsky.operators.relational import join_lookup, explode_records, union_by_name
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.session import cached
from fieldsky.sources.table import MicroBatch
from fieldsky.streaming.job import (
    STATION_BUCKETS,
    StreamingJob,
    get_affected_partitions,
    with_station_bucket,
)

RECORD_MEASURES = {
    "hottest": "tar_avg",
    "coldest": "tar_avg",
    "wettest": "chuva_mm",
    "windiest": "vvento_ms_avg",
}
LOW_RECORD_CATEGORIES = ("coldest",)

_RECORD_KEY = ["station_id", "category"]


def _negate_for_low_records(value: Column) -> Column:
    """Negate values in low-record categories so that higher always means more extreme. Applying it twice is a no-op."""
    return F.when(F.col("category").isin(*LOW_RECORD_CATEGORIES), -value).otherwise(
        value
    )


def get_current_records(observations_df: DataFrame) -> DataFrame:
    """Return each station's record ``value`` for every category in which it has at least one reading."""
    extremes_df = observations_df.groupBy("station_id").agg(
        *[
            (F.min if category in LOW_RECORD_CATEGORIES else F.max)(measure).alias(
                category
            )
            for category, measure in RECORD_MEASURES.items()
        ]
    )
    return extremes_df.select(
        "station_id",
        explode_records({"category": c, "value": F.col(c)} for c in RECORD_MEASURES),
    ).dropna()


def find_broken_records(messages_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return values that are strictly more extreme than the station's existing records and all its earlier messages.

    Only the first message with each value beyond the current record can qualify, so the per-station window sorts
    just those few candidates.
    """
    unpivoted_values = explode_records(
        {"category": category, "value": F.col(measure)}
        for category, measure in RECORD_MEASURES.items()
    )
    score = _negate_for_low_records(F.col("value"))
    record_scores_df = records_df.groupBy(*_RECORD_KEY).agg(
        F.max(score).alias("standing")
    )
    candidates_df = (
        join_lookup(
            messages_df.select(
                *READING_KEY, "received_at", "message_id", unpivoted_values
            ),
            record_scores_df,
            _RECORD_KEY,
            "inner",
        )
        .filter(score > F.col("standing"))
        .groupBy(*_RECORD_KEY, "standing", "value")
        .agg(F.min(F.struct("received_at", "message_id", "recorded_at")).alias("first"))
    )
    preceding_window = (
        Window.partitionBy(*_RECORD_KEY)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates_df.withColumn(
            "to_beat", F.greatest("standing", F.max(score).over(preceding_window))
        )
        .filter(score > F.col("to_beat"))
        .select(
            *_RECORD_KEY,
            "first.*",
            "value",
            _negate_for_low_records(F.col("to_beat")).alias("previous_record"),
        )
    )


class RecordAlerts(StreamingJob):
    """Appends an alert for each message and category that sets a record.

    Records are seeded from the archive when the job first starts and are then maintained in a separate state
    table. Each batch reads only its stations' buckets and never scans previous alerts.
    """

    name = "record_alerts"

    def __init__(
        self,
        lake: Lakehouse,
        archive: DataFrame | None = None,
        num_buckets: int = STATION_BUCKETS,
    ) -> None:
        super().__init__(lake)
        self.buckets = num_buckets
        self.alerts = lake.table(
            "gold/record_alerts",
            "message_id bigint, category string, station_id bigint, recorded_at timestamp_ntz, value double, "
            "previous_record double",
        )
        self.records = lake.table(
            f"streams/{self.name}/records",
            "station_id bigint, category string, value double, bucket int",
            "bucket",
        )
        self.archive = lake.silver.read() if archive is None else archive

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.records.exists():
            self.records.overwrite(
                self._most_extreme(
                    get_current_records(self.archive), self.alerts.read()
                )
            )
        return with_station_bucket(filter_valid_messages(stream_df), self.buckets)

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        broken_records_df = find_broken_records(
            batch_df, self.records.read(get_affected_partitions(batch_df, "bucket"))
        )
        with cached(with_station_bucket(broken_records_df, self.buckets)) as alerts_df:
            if buckets := get_affected_partitions(alerts_df, "bucket"):
                self.alerts.append(alerts_df.hint("rebalance"), batch)
                # Commit the records last, so that a retried batch starts from the same state.
                self.records.replace_partitions(
                    self._most_extreme(self.records.read(buckets), alerts_df),
                    buckets,
                    batch,
                )

    def _most_extreme(self, records_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
        extremes_df = (
            union_by_name([records_df, alerts_df])
            .groupBy(*_RECORD_KEY)
            .agg(
                F.max_by("value", _negate_for_low_records(F.col("value"))).alias(
                    "value"
                )
            )
        )
        return with_station_bucket(extremes_df, self.buckets).hint(
            "rebalance", "bucket"
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
