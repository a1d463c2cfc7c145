"""Tests for the streaming jobs: late and duplicate messages, micro-batch boundaries and crash recovery."""

from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fieldsky.layouts import ERA3
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.queries import streams_sql
from fieldsky.schema import LOGGER_FEED
from fieldsky.sources.dataset import Dataset
from fieldsky.sources.table import MicroBatch
from fieldsky.streaming.feed import FeedIntake, LatestConditions, LiveDailySummary
from fieldsky.streaming.job import replay
from fieldsky.streaming.layers import BronzeToSilver, SheetIngest
from fieldsky.streaming.rain import RainAlerts, RainEvents
from fieldsky.streaming.records import RecordAlerts
from tests.builders import at, downloads, observations, sheet, table, values
from tests.support import SimulatedCrash, assert_matches_sql, interrupted_at_commit

START = at("2025-12-01 06:00")


def at_hour(hour_offset):
    return START + timedelta(hours=hour_offset)


def make_message(message_id, recorded_hour, received_hour, **measures):
    return {
        "message_id": message_id,
        "recorded_at": at_hour(recorded_hour),
        "received_at": at_hour(received_hour),
        **measures,
    }


def process_available_input(job, schema, after_batch=None):
    stream_df = job.lake.spark.readStream.schema(schema).parquet(f"{job.folder}/inbox")
    job.start(stream_df, after_batch=after_batch).awaitTermination()


def die_before_spark_records_the_batch():
    raise SimulatedCrash("killed after the last commit")


def ingest_rows(job, df):
    df.write.mode("append").parquet(f"{job.folder}/inbox")
    process_available_input(job, df.schema)


def send_messages(job, *messages):
    ingest_rows(job, table(job.lake.spark, LOGGER_FEED, messages, station_id=1))


@pytest.mark.parametrize(
    ("job_class", "commits"),
    [
        (SheetIngest, 3),
        (BronzeToSilver, 2),
        (FeedIntake, 2),
        (LiveDailySummary, 2),
        (LatestConditions, 1),
        (RainAlerts, 2),
        (RainEvents, 1),
        (RecordAlerts, 1),
    ],
)
def test_output_is_exactly_once_after_crash_at_any_commit(
    spark, lake, hostile_tables, job_class, commits
):
    dataset = Dataset(spark, hostile_tables)
    job = (
        RecordAlerts(lake, dataset.observations())
        if job_class is RecordAlerts
        else job_class(lake)
    )
    input_df, batch_index_expr = {
        SheetIngest: (dataset.sheet_files(), "pmod(file_id, 3)"),
        BronzeToSilver: (dataset.bronze(ERA3)[ERA3], "row_no % 3"),
    }.get(
        job_class,
        (
            dataset.logger_feed(),
            "int(received_at > '2025-12-02') + int(received_at > '2025-12-05')",
        ),
    )

    for batch_index in range(3):
        expect_crash = pytest.raises(
            (StreamingQueryException, SimulatedCrash), match="killed at commit"
        )
        with interrupted_at_commit(batch_index % commits + 1), expect_crash:
            ingest_rows(job, input_df.filter(F.expr(batch_index_expr) == batch_index))
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="after the last commit"):
                process_available_input(
                    job, input_df.schema, die_before_spark_records_the_batch
                )
        process_available_input(job, input_df.schema)
    assert_matches_sql(
        job.result(), getattr(streams_sql, f"STREAM_{job.name.upper()}"), hostile_tables
    )


@pytest.mark.parametrize("deliveries", [1, 7])
@pytest.mark.parametrize("job_class", [FeedIntake, RainAlerts, RainEvents])
def test_result_is_independent_of_batch_boundaries(
    spark, lake, hostile_tables, job_class, deliveries
):
    result_df = replay(
        job_class(lake),
        Dataset(spark, hostile_tables).logger_feed(),
        F.col("received_at"),
        deliveries,
    )
    assert_matches_sql(
        result_df,
        getattr(streams_sql, f"STREAM_{job_class.name.upper()}"),
        hostile_tables,
    )


def test_intake_separates_accepted_and_quarantined_readings(lake):
    job = FeedIntake(lake)
    send_messages(
        job,
        make_message(1, 1, 0),
        make_message(3, 1, 1),
        make_message(2, 1, 1),
        make_message(2, 1, 1),
    )
    send_messages(
        job,
        make_message(3, 1, 1),
        make_message(4, 1, 49),
        make_message(5, 0, 49),
        {**make_message(6, 49, 49), "station_id": None},
    )
    send_messages(job, make_message(7, 900, 900))
    send_messages(job, make_message(2, 1, 1), make_message(4, 1, 49))
    assert values(job.accepted.read(), "message_id") == [2, 7]
    statuses = values(job.quarantine.read(), "status", by=["message_id"])
    assert statuses == ["future", "resent", "resent", "late", "invalid"]


def test_very_late_correction_lowers_daily_max(lake):
    job = LiveDailySummary(lake)
    send_messages(
        job, make_message(1, 0, 0, tar_avg=35.0), make_message(2, 1, 1, tar_avg=20.0)
    )
    send_messages(job, make_message(3, 0, 900, tar_avg=15.0))
    assert values(job.result(), "tar_max", "obs_count") == [(20.0, 2)]


def test_late_reading_merges_two_rain_events(lake):
    job = RainEvents(lake)
    send_messages(
        job, make_message(1, 0, 0, chuva_mm=1.0), make_message(2, 12, 12, chuva_mm=2.0)
    )
    assert job.result().count() == 2
    send_messages(
        job,
        make_message(3, 6, 54, chuva_mm=4.0),
        make_message(4, 12, 54, chuva_mm=50.0),
    )
    assert values(job.result(), "event_start", "event_end", "rain_mm", "peak_mm") == [
        (at_hour(0), at_hour(12), 7.0, 4.0)
    ]


def test_rain_alerts_emit_immediately_and_evict_expired_window_state(spark, lake):
    job = RainAlerts(lake)
    send_messages(
        job, make_message(1, 0, 0, chuva_mm=6.0), make_message(2, 2, 2, chuva_mm=4.0)
    )
    assert values(job.result(), "window_start", "rain_mm") == [(at_hour(0), 10.0)]
    send_messages(job, make_message(3, 200, 200, chuva_mm=0.0))
    send_messages(job, make_message(4, 201, 201, chuva_mm=0.0))
    assert values(job.result(), "window_start", "rain_mm") == [(at_hour(0), 10.0)]
    assert min(values(job.open_spans.read(), "window_start")) == at_hour(198)
    state_df = spark.read.format("statestore").load(f"{job.folder}/progress")
    assert values(state_df, "key.recorded_at") == [at_hour(200), at_hour(201)]


@pytest.mark.parametrize("job_class", [RainAlerts, RainEvents])
def test_on_time_reading_far_out_of_order_is_quarantined(lake, job_class):
    job = job_class(lake)
    send_messages(job, {**make_message(1, 200, 200, chuva_mm=1.0), "station_id": 2})
    send_messages(
        job,
        make_message(2, 0, 0, chuva_mm=50.0),
        make_message(3, 190, 190, chuva_mm=20.0),
    )
    assert values(job.quarantine.read(), "message_id") == [2]
    assert max(values(job.result(), "rain_mm")) == 20.0


def test_batch_rewrites_only_affected_station_buckets(lake):
    job = LatestConditions(lake)
    send_messages(
        job,
        *(
            {**make_message(station_id, 0, 0, tar_avg=20.0), "station_id": station_id}
            for station_id in range(1, 9)
        ),
    )
    files_before = set(job.result().inputFiles())
    send_messages(job, make_message(9, 1, 1, tar_avg=21.0))
    assert (
        len(files_before) > 3
        and len(files_before - set(job.result().inputFiles())) == 1
    )
    assert values(job.result(), "value", by=["station_id"]) == [21.0, *[20.0] * 7]


def test_files_read_and_written_per_batch_stay_bounded(spark, lake):
    job = RecordAlerts(lake, observations(spark, [{"tar_avg": 0.0}]))
    active_file_counts, total_file_counts = [], [0]
    for batch_id in range(12):
        new_high_df = table(
            spark,
            LOGGER_FEED,
            [make_message(batch_id, batch_id, batch_id, tar_avg=batch_id + 1.0)],
            station_id=1,
        )
        batch_df = job.prepare(new_high_df)
        batch = MicroBatch("a", batch_id)
        if batch_id == 3:
            with interrupted_at_commit(2), pytest.raises(SimulatedCrash):
                job.store(batch_df, batch)
        job.store(batch_df, batch)
        active_file_counts.append(
            (len(job.records.read().inputFiles()), len(job.alerts.read().inputFiles()))
        )
        total_file_counts.append(len(list(Path(lake.path).rglob("*.parquet"))))
    assert values(job.result(), "previous_record", "value") == [
        (n, n + 1.0) for n in range(12)
    ]
    assert (
        max(active_file_counts) == (1, 7)
        and max(after - before for before, after in pairwise(total_file_counts)) == 3
    )


def test_unset_shuffle_partitions_uses_default_parallelism_without_modifying_session(
    spark, lake
):
    config_key = "spark.sql.shuffle.partitions"
    unconfigured_session = spark.newSession()
    unconfigured_session.conf.unset(config_key)
    job = LatestConditions(Lakehouse(unconfigured_session, lake.path))
    send_messages(job, make_message(1, 0, 0, tar_avg=20.0))
    state_metadata_df = spark.read.format("state-metadata").load(
        f"{job.folder}/progress"
    )
    assert values(state_metadata_df, "numPartitions") == [
        spark.sparkContext.defaultParallelism
    ]
    assert unconfigured_session.conf.get(config_key, None) is None


def test_record_alerts_ignore_ties_and_untracked_categories(spark, lake):
    job = RecordAlerts(
        lake, observations(spark, [{"tar_avg": 30.0}, {"tar_avg": 10.0}])
    )
    send_messages(
        job,
        make_message(1, 0, 0, tar_avg=30.0, chuva_mm=99.0),
        make_message(2, 1, 1, tar_avg=32.0),
    )
    restarted_job = RecordAlerts(lake)
    send_messages(
        restarted_job,
        make_message(3, 2, 2, tar_avg=31.0),
        make_message(4, 3, 3, tar_avg=33.0),
        make_message(5, 4, 4, tar_avg=0.0),
    )
    assert values(job.result(), "message_id", "category", "previous_record") == [
        (2, "hottest", 30.0),
        (4, "hottest", 32.0),
        (5, "coldest", 10.0),
    ]


def test_unreadable_or_older_download_does_not_replace_sheet(spark, lake):
    job = SheetIngest(lake)
    for file_id, content in [
        (2, sheet(2024, ["Tar_AVG", "20"])),
        (3, b""),
        (1, sheet(2024, ["Tar_AVG", "10"])),
    ]:
        ingest_rows(
            job,
            downloads(
                spark, [{"file_id": file_id, "source_year": 2024, "content": content}]
            ),
        )
    assert values(lake.bronze_rows.read(), "tar_avg") == ["20"]
    assert values(lake.load_log.read(), "file_id", "status") == [
        (1, "loaded"),
        (2, "loaded"),
        (3, "unreadable"),
    ]
