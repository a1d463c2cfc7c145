"""Streaming jobs for rain alerts and rain events.

Both deduplicate on-time readings, keeping the first one received. The deduplication state covers only the last
two days of event time. Results are written immediately and updated as late readings arrive, because waiting for
the watermark would delay an alert until two days after the rain.

This state retention is sufficient if messages arrive in ``received_at`` order. A message so far out of order
that the state for its timestamp has already been evicted is quarantined.
"""

import logging
from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.cells import in_range
from fieldsky.functions.clock import (
    SECONDS_PER_HOUR,
    event_time,
    hour_start,
    hours,
    timestamp_literal,
)
from fieldsky.functions.numeric import round_for_comparison
from fieldsky.operators.feed import (
    READING_KEY,
    LATE_AFTER_HOURS,
    message_rejection_reason,
)
from fieldsky.operators.relational import union_by_name
from fieldsky.operators.slices import slice_number
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.session import cached
from fieldsky.sources.table import MicroBatch
from fieldsky.streaming.job import StreamingJob

_RAIN_WINDOW_SCHEMA = "station_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, rain_mm double, n_readings bigint"
_RAIN_MESSAGE_SCHEMA = "station_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, message_id bigint, chuva_mm double"

_log = logging.getLogger(__name__)


class RainJob(StreamingJob):
    """Base class for jobs that aggregate valid rainfall from the first on-time message per station and timestamp."""

    output_mode = "update"

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake)
        self.quarantine = lake.table(
            f"silver/{self.name}_out_of_order", _RAIN_MESSAGE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the first message per reading key within the watermark with the raw messages, whose ``is_new`` is null.

        ``dropDuplicates`` would keep an arbitrary message among duplicates in the same batch, so an aggregation picks
        the first. The aggregation re-emits a key when it is resent; the batch timestamp distinguishes those from new keys.
        """
        on_time_df = stream_df.filter(message_rejection_reason().isNull()).select(
            *READING_KEY, "received_at", "message_id", "chuva_mm"
        )
        deduplicated_df = (
            on_time_df.withColumns(
                {
                    "event_time": event_time("recorded_at"),
                    "batch_time": F.current_timestamp(),
                }
            )
            .withWatermark("event_time", f"{LATE_AFTER_HOURS + 1} hours")
            .groupBy(*READING_KEY, "event_time")
            .agg(
                F.min(F.struct("received_at", "message_id", "chuva_mm")).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        return union_by_name(
            [
                deduplicated_df.select(*READING_KEY, "first.*", "is_new"),
                on_time_df.filter(self.counts(F.col("chuva_mm"))),
            ]
        )

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        is_new = F.col("is_new")
        accepted_df = batch_df.filter(is_new.isNotNull() & self.can_still_count())
        out_of_order_df = (
            batch_df.filter(is_new.isNull())
            .join(accepted_df.select(*READING_KEY), READING_KEY, "left_anti")
            .distinct()
        )
        if out_of_order_count := out_of_order_df.count():
            _log.warning(
                "%d messages came too far out of order and went to %s",
                out_of_order_count,
                self.quarantine.path,
            )
            self.quarantine.append(out_of_order_df, batch)
        if not (
            readings_df := accepted_df.filter(is_new & self.counts(F.col("chuva_mm")))
        ).isEmpty():
            self.add(readings_df, batch)

    def counts(self, rain_mm: Column) -> Column:
        """Return a predicate for the rainfall values that the job aggregates."""
        return in_range(rain_mm, "chuva_mm")

    def can_still_count(self) -> Column:
        """Return a predicate for readings that are recent enough to be applied to the job's tables."""
        return F.lit(True)

    @abstractmethod
    def add(self, readings_df: DataFrame, batch: MicroBatch) -> None:
        """Apply a batch's new readings to the job's tables. ``readings_df`` is never empty."""


class RainAlerts(RainJob):
    """Maintains one alert per station and sliding window whose total rainfall reaches a threshold.

    Totals for windows that late readings can still update are persisted between batches; older windows
    are evicted.
    """

    name = "rain_alerts"

    def __init__(
        self, lake: Lakehouse, window_hours: int = 3, threshold_mm: float = 10.0
    ) -> None:
        super().__init__(lake)
        self.span_hours = window_hours
        self.threshold_mm = threshold_mm
        self.open_spans = lake.table(
            f"streams/{self.name}/open_spans",
            f"{_RAIN_WINDOW_SCHEMA}, horizon timestamp_ntz",
        )
        self.alerts = lake.table(
            "gold/rain_alerts",
            f"{_RAIN_WINDOW_SCHEMA}, start_date date",
            partition_by="start_date",
        )

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if not self.open_spans.has_batch(batch):
            super().store(batch_df, batch)

    def can_still_count(self) -> Column:
        return F.col("recorded_at") >= timestamp_literal(self._horizon())

    def add(self, readings_df: DataFrame, batch: MicroBatch) -> None:
        min_recorded_at, max_received_at = readings_df.agg(
            F.min("recorded_at"), F.max("received_at")
        ).first()
        first_date = (min_recorded_at - timedelta(hours=self.span_hours)).date()
        dates = [
            day for day in self.alerts.partitions() if day >= first_date.isoformat()
        ]
        eviction_cutoff = timestamp_literal(
            max(self._horizon(), max_received_at - timedelta(hours=LATE_AFTER_HOURS))
        )
        with cached(self._totals(readings_df)) as windows_df:
            alerts_df = windows_df.withColumn(
                "start_date", F.col("window_start").cast("date")
            ).filter(
                (round_for_comparison(F.col("rain_mm")) >= self.threshold_mm)
                & (F.col("start_date") >= first_date)
            )
            unchanged_df = self.alerts.read(dates).join(
                alerts_df, ["station_id", "window_start"], "left_anti"
            )
            self.alerts.replace_partitions(
                union_by_name([alerts_df, unchanged_df]).hint(
                    "rebalance", "start_date"
                ),
                dates,
                batch,
            )
            # Commit the window totals last, so that a retried batch starts from the same state.
            open_windows_df = windows_df.filter(
                F.col("window_end") > eviction_cutoff
            ).withColumn("horizon", eviction_cutoff)
            self.open_spans.overwrite(open_windows_df.hint("rebalance"), batch)

    def _horizon(self) -> datetime:
        """Return the cutoff time before which window totals have been evicted."""
        row = self.open_spans.read().select("horizon").first()
        return row.horizon if row else datetime.min

    def _totals(self, readings_df: DataFrame) -> DataFrame:
        last_window_start = hour_start("recorded_at")
        windowed_df = readings_df.select(
            "station_id",
            F.explode(
                F.array(
                    *[
                        last_window_start - hours(offset)
                        for offset in range(self.span_hours)
                    ]
                )
            ).alias("window_start"),
            F.col("chuva_mm").alias("rain_mm"),
            F.lit(1).alias("n_readings"),
        )
        return (
            union_by_name([self.open_spans.read(), windowed_df])
            .groupBy("station_id", "window_start")
            .agg(
                F.sum("rain_mm").alias("rain_mm"),
                F.sum("n_readings").alias("n_readings"),
            )
            .withColumn("window_end", F.col("window_start") + hours(self.span_hours))
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("start_date")


def _merge_event_fragments(fragments_df: DataFrame, group_column: str) -> DataFrame:
    return fragments_df.groupBy("station_id", group_column).agg(
        F.min("event_start").alias("event_start"),
        F.max("event_end").alias("event_end"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("rain_mm").alias("rain_mm"),
        F.max("peak_mm").alias("peak_mm"),
    )


def extend_events(
    events_df: DataFrame, wet_readings_df: DataFrame, gap_hours: int
) -> DataFrame:
    """Sessionize wet readings into rain events, merging readings and events that are at most ``gap_hours`` apart.

    Readings in the same time slot of that length always belong to the same event, so they are pre-aggregated. The
    window then sorts only a few rows per station per day, regardless of how often the station reports.
    """
    slotted_df = wet_readings_df.select(
        "station_id",
        slice_number(gap_hours * SECONDS_PER_HOUR).alias("slot"),
        F.col("recorded_at").alias("event_start"),
        F.col("recorded_at").alias("event_end"),
        F.lit(1).alias("n_readings"),
        F.col("chuva_mm").alias("rain_mm"),
        F.col("chuva_mm").alias("peak_mm"),
    )
    station_window = Window.partitionBy("station_id").orderBy("event_start")
    previous_end = F.max("event_end").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = (
        union_by_name([events_df, _merge_event_fragments(slotted_df, "slot")])
        .withColumn(
            "after_pause", F.col("event_start") - previous_end > hours(gap_hours)
        )
        .withColumn("event_no", F.count_if("after_pause").over(station_window))
    )
    return _merge_event_fragments(sessionized_df, "event_no").drop("event_no")


class RainEvents(RainJob):
    """Maintains each station's rain events: sessions of wet readings with no gap longer than ``gap_hours``.

    Events are partitioned by end date. Each batch rewrites the most recent partitions, so no superseded fragments
    remain, and never reads older partitions that its readings cannot affect.
    """

    name = "rain_events"

    def __init__(self, lake: Lakehouse, gap_hours: int = 6) -> None:
        super().__init__(lake)
        self.gap_hours = gap_hours
        self.events = lake.table(
            "gold/rain_events",
            "station_id bigint, event_start timestamp_ntz, event_end timestamp_ntz, n_readings bigint, "
            "rain_mm double, peak_mm double, end_date date",
            partition_by="end_date",
        )

    def counts(self, rain_mm: Column) -> Column:
        return super().counts(rain_mm) & (rain_mm > 0)

    def add(self, readings_df: DataFrame, batch: MicroBatch) -> None:
        first_date = (
            readings_df.agg(F.min("recorded_at")).first()[0]
            - timedelta(hours=self.gap_hours)
        ).date()
        dates = [
            day for day in self.events.partitions() if day >= first_date.isoformat()
        ]
        events_df = extend_events(self.events.read(dates), readings_df, self.gap_hours)
        self.events.replace_partitions(
            events_df.withColumn("end_date", F.col("event_end").cast("date")),
            dates,
            batch,
        )

    def result(self) -> DataFrame:
        return self.events.read().drop("end_date")
