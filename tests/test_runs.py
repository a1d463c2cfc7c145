"""End-to-end tests for ingestion, the silver build and the gold layer, including interrupted and failed runs."""

import os
from dataclasses import replace
from datetime import UTC, date, datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fieldsky.layouts import ERA3
from fieldsky.operators.sheets import scan_sheets
from fieldsky.plans import bronze, marts, silver, transform, verify
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.plans.marts import MART_NAMES
from fieldsky.schema import CROP_SEED, LOGGER_FEED
from fieldsky.sources.sheets import (
    SEMICOLON_TEXT_FORMAT,
    SheetFormat,
    custom_decoder_format,
    read_sheet_folder,
)
from tests import builders
from tests.builders import at, downloads, observations, sheet, table, values
from tests.support import SimulatedCrash, interrupted_at_commit


def make_temperature_sheet(year, *temperatures):
    lines = [
        f"{year}-06-01 {hour:02}:00;{temperature};1"
        for hour, temperature in enumerate(temperatures)
    ]
    return {
        "source_year": year,
        "content": sheet(year, ["TIMESTAMP;Tar_AVG;Chuva_mm", *lines]),
    }


def stored(lake):
    return values(lake.bronze_rows.read(), "table_name", "tar_avg")


def test_rejects_unknown_environment_and_isolates_dev_from_prod(spark, tmp_path):
    with pytest.raises(ValueError, match="staging"):
        Lakehouse(spark, str(tmp_path), "staging")
    bronze.ingest(
        Lakehouse(spark, str(tmp_path), "dev"),
        downloads(spark, [make_temperature_sheet(2024, 20)]),
    )
    assert stored(Lakehouse(spark, str(tmp_path), "prod")) == []


def test_ingest_reloads_current_year_and_skips_loaded_past_years_unless_forced(
    spark, lake
):
    bronze.ingest(
        lake,
        downloads(spark, [make_temperature_sheet(y, 10) for y in (2023, 2024, 2025)]),
        current_year=2025,
    )
    corrected_df = downloads(
        spark, [make_temperature_sheet(y, 20) for y in (2023, 2024, 2025)]
    )

    assert values(
        bronze.ingest(lake, corrected_df, current_year=2025), "table_name"
    ) == ["raw_2025"]
    assert stored(lake) == [("raw_2023", "10"), ("raw_2024", "10"), ("raw_2025", "20")]
    bronze.ingest(lake, corrected_df, current_year=2025, year=2023, force=True)
    assert stored(lake) == [("raw_2023", "20"), ("raw_2024", "10"), ("raw_2025", "20")]


def test_skipped_sheets_are_not_decoded(spark, lake, tmp_path):
    downloads(
        spark, [make_temperature_sheet(2024, 10), make_temperature_sheet(2025, 10)]
    ).write.parquet(str(tmp_path / "files"))
    files_df = spark.read.parquet(str(tmp_path / "files"))
    bronze.ingest(lake, files_df, current_year=2025)

    def decode_or_fail_on_2024(content):
        is_2024 = content.cast("string").contains("2024")
        return F.when(is_2024, F.raise_error("decoded")).otherwise(
            SEMICOLON_TEXT_FORMAT.lines(content)
        )

    outcomes_df = bronze.ingest(
        lake,
        files_df,
        current_year=2025,
        sheet_format=SheetFormat(decode_or_fail_on_2024, ";"),
    )
    assert values(outcomes_df, "table_name", "status") == [("raw_2025", "loaded")]


def write_file_with_mtime(folder, name, content, modified=1_000):
    path = folder / "sheets" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified, modified))


@pytest.mark.parametrize("files_per_scan", [2, 100])
def test_skipped_files_are_not_opened_and_pending_files_are_decoded_once(
    spark, lake, tmp_path, files_per_scan
):
    write_file_with_mtime(
        tmp_path, "3/2024.csv", make_temperature_sheet(2024, *range(20))["content"]
    )
    bronze.ingest(
        lake, read_sheet_folder(spark, str(tmp_path / "sheets")), current_year=2025
    )
    pending_stations = [1, 2, 4, 5, 6]
    for station in pending_stations:
        write_file_with_mtime(
            tmp_path, f"{station}/2024.csv", make_temperature_sheet(2024, 7)["content"]
        )
    decode_calls = spark.sparkContext.accumulator(0)

    def decode(content):
        decode_calls.add(1)
        return [line.split(";") for line in content.decode().splitlines()]

    # The size limit makes this session fail if it opens the larger, already ingested file.
    size_limited_spark = spark.newSession()
    size_limited_spark.conf.set("spark.sql.sources.binaryFile.maxLength", "200")
    files = replace(
        read_sheet_folder(size_limited_spark, str(tmp_path / "sheets")),
        files_per_scan=files_per_scan,
    )
    size_limited_lake = Lakehouse(size_limited_spark, str(tmp_path / "lake"))
    outcomes_df = bronze.ingest(
        size_limited_lake,
        files,
        current_year=2025,
        sheet_format=custom_decoder_format(decode),
    )
    assert (values(outcomes_df, "station_id", "status"), decode_calls.value) == (
        [(station, "loaded") for station in pending_stations],
        5,
    )
    with pytest.raises(Exception, match="exceeds the max length"):
        files.read_all()


def test_ingest_report_covers_every_file_and_year(spark, lake, tmp_path):
    valid_content = make_temperature_sheet(1998, 10)["content"]
    for name in [
        "1/1998.csv",
        "station 2/old 1998.csv",
        "3/1998.csv",
        "loose/1998.csv",
        "1/notes.csv",
    ]:
        write_file_with_mtime(tmp_path, name, valid_content)
    # The empty files and the invalid checksum are synthetic test cases.
    write_file_with_mtime(tmp_path, "station 2/new 1998.csv", b"", modified=2_000)
    write_file_with_mtime(tmp_path, "4/1998.csv", b"")
    write_file_with_mtime(
        tmp_path, "3/.1998.csv.crc", b"crc\0" + (512).to_bytes(4) + bytes(4)
    )

    files = read_sheet_folder(spark, str(tmp_path / "sheets"))
    report_df = bronze.ingest_and_report(lake, files, current_year=1998)
    assert values(
        report_df, "source_year", "station_id", "outcome", "rows_written", "in_bronze"
    ) == [
        (None, 1, "unplaced", None, False),
        *[(1997, station, "no_sheet", None, False) for station in (1, 2, 3, 4)],
        (1998, None, "unplaced", None, False),
        (1998, 1, "loaded", 1, True),
        *[(1998, station, "unreadable", None, False) for station in (2, 3, 4)],
    ]
    assert values(lake.bronze_rows.read(), "station_id") == [1]
    assert values(scan_sheets(files).filter("error = 'unreadable'"), "station_id") == [
        2,
        3,
        4,
    ]


def test_header_aliases_map_to_same_column_and_leftmost_takes_precedence(spark, lake):
    content = sheet(
        2024, ["timestamp_text;TIMESTAMP;RECORD;Record_No", "2024-01-01;2024-02-02;1;2"]
    )
    bronze.ingest(lake, downloads(spark, [{"source_year": 2024, "content": content}]))
    assert values(lake.bronze_rows.read(), "timestamp_text", "record_no") == [
        ("2024-01-01", "1")
    ]
    assert bronze.read_table(lake, 1, "raw_2024").first()[1:5] == (
        "2024-01-01",
        "2024-02-02",
        "1",
        "2",
    )


def test_invalid_sheet_preserves_existing_rows_and_empty_sheet_overwrites_them(
    spark, lake
):
    bronze.ingest(
        lake,
        downloads(spark, [make_temperature_sheet(y, 10) for y in (2023, 2024, 2025)]),
    )
    # The error page and the missing download are synthetic test cases.
    reloaded_sheets = [
        {"source_year": 2023, "content": b"<html>503</html>"},
        {"source_year": 2024},
        make_temperature_sheet(2025),
    ]
    outcomes_df = bronze.ingest(lake, downloads(spark, reloaded_sheets), force=True)
    assert values(outcomes_df, "status", by=["table_name"]) == [
        "failed",
        "unreadable",
        "loaded",
    ]
    assert stored(lake) == [("raw_2023", "10"), ("raw_2024", "10")]
    assert values(lake.catalog.read(), "row_count", by=["table_name"]) == [1, 1, 0]


@pytest.mark.parametrize(
    ("commit", "redone"), [(2, [2022, 2023]), (4, [2023]), (5, [2023])]
)
def test_interrupted_ingest_resumes_without_reloading_committed_years_or_duplicating_rows(
    spark, lake, commit, redone
):
    files_df = downloads(
        spark, [make_temperature_sheet(2022, 1), make_temperature_sheet(2023, 2)]
    )
    with interrupted_at_commit(commit), pytest.raises(SimulatedCrash):
        bronze.ingest(lake, files_df, sheets_per_commit=1)
    assert set(values(lake.catalog.read(), "table_name")) <= {
        name for name, _ in stored(lake)
    }

    assert values(bronze.ingest(lake, files_df), "source_year") == redone
    assert stored(lake) == [("raw_2022", "1"), ("raw_2023", "2")]


def test_read_table_uses_source_headers_as_column_names(spark, lake):
    content = sheet(2024, ["TIMESTAMP;Tar_AVG;tar_avg;Obs.;", "2024-01-01;1;;ok;?"])
    files_df = downloads(spark, [{"source_year": 2024, "content": content}])
    bronze.ingest(lake, files_df, now=datetime(2025, 1, 2, tzinfo=UTC))
    bronze_df = bronze.read_table(lake, 1, "raw_2024")
    assert bronze_df.columns[1:6] == [
        "TIMESTAMP",
        "Tar_AVG",
        "tar_avg",
        "Obs",
        "_col_4",
    ]
    assert bronze_df.first() == (
        0,
        "2024-01-01",
        "1",
        None,
        "ok",
        "?",
        "2024",
        "sheet-2024",
        "2025-01-02T00:00:00+00:00",
    )
    with pytest.raises(LookupError):
        bronze.read_table(lake, 2, "raw_2024")


def readings(spark, *timestamps, **columns):
    return observations(
        spark,
        (
            {"recorded_at": at(timestamp), "tar_avg": 10.0, **columns}
            for timestamp in timestamps
        ),
    )


def test_read_time_range_prunes_partitions_by_local_year(spark, lake):
    timestamps = [
        "2016-01-01 01:59",
        "2016-01-01 02:00",
        "2017-01-01 01:59",
        "2017-01-01 02:00",
    ]
    silver.import_observations(lake, readings(spark, *timestamps))
    range_df = silver.read_time_range(lake, date(2016, 1, 1), date(2017, 1, 1))
    assert values(range_df, "recorded_at") == [at(timestamps[1]), at(timestamps[2])]
    assert all("obs_year=2016" in path for path in range_df.inputFiles())


def test_replace_sources_deletes_old_source_rows_from_every_partition(spark, lake):
    misdated_df = readings(spark, "1990-01-05", "2025-01-05", source_url="sheet-2025")
    silver.import_observations(
        lake, misdated_df.union(readings(spark, "2024-01-05", "2025-01-06"))
    )
    unaffected_files = lake.silver.read([2024]).inputFiles()
    for _ in range(2):
        reloaded_df = builders.bronze(
            spark, ERA3, 2025, [{"timestamp_text": "2025-02-01", "tar_avg": "3"}]
        )
        silver.replace_sources(lake, reloaded_df)
        assert values(lake.silver.read(), "obs_year", "tar_avg") == [
            (2024, 10.0),
            (2025, 3.0),
            (2025, 10.0),
        ]
    assert lake.silver.read([2024]).inputFiles() == unaffected_files


def test_upsert_replaces_all_rows_for_timestamp_and_lowers_materialized_maximum(
    spark, lake
):
    silver.import_observations(
        lake,
        readings(spark, "2024-05-01 12:00", "2025-05-01 12:00", "2025-05-01 12:00"),
    )
    lake.gold.publish("daily_summary", "table")
    unaffected_files = (
        lake.silver.read([2024]).inputFiles()
        + lake.gold.table("daily_summary").read([2024]).inputFiles()
    )
    messages = [(1, "12:00", 9.0), (2, "12:00", 4.0), (3, "13:00", -6999.0)]
    rows = (
        {
            "message_id": message_id,
            "recorded_at": at(f"2025-05-01 {time}"),
            "tar_avg": value,
        }
        for message_id, time, value in messages
    )
    feed_df = table(
        spark, LOGGER_FEED, rows, station_id=1, received_at=at("2025-06-01")
    )

    assert values(
        silver.merge_feed(lake, feed_df), "merge_action", by=["recorded_at"]
    ) == ["updated", "inserted"]
    silver.merge_feed(lake, feed_df)
    daily_df = lake.gold.read("daily_summary")
    assert values(daily_df, "tar_max", "obs_count", by=["obs_date"]) == [
        (10.0, 1),
        (4.0, 2),
    ]
    assert set(unaffected_files) <= {
        *lake.silver.read().inputFiles(),
        *daily_df.inputFiles(),
    }


def make_feed_messages(spark, received_at, *messages):
    rows = (
        {"message_id": message_id, "recorded_at": at(timestamp), "tar_avg": value}
        for message_id, timestamp, value in messages
    )
    return table(spark, LOGGER_FEED, rows, station_id=1, received_at=at(received_at))


@pytest.mark.parametrize("sizes", ["small", "large"])
def test_merged_readings_persist_after_merge_retry_stale_messages_and_reloads(
    spark, lake, request, sizes
):
    if sizes == "large":
        request.getfixturevalue("no_broadcasts")
    files_df = downloads(
        spark, [make_temperature_sheet(2024, 15), make_temperature_sheet(2025, 20)]
    )
    transform.refresh(lake, files_df, current_year=2025)[1].raise_on_failure()
    feed_df = make_feed_messages(
        spark,
        "2025-07-02",
        (5, "2025-06-01 03:00", 25.0),
        (6, "2025-06-01 04:00", 26.0),
    )
    with interrupted_at_commit(2), pytest.raises(SimulatedCrash):
        silver.merge_feed(lake, feed_df)
    assert values(lake.silver.read(), "tar_avg") == [15.0, 20.0]
    silver.merge_feed(lake, feed_df)
    silver.merge_feed(
        lake, make_feed_messages(spark, "2025-07-01", (9, "2025-06-01 03:00", 1.0))
    )

    transform.refresh(lake, files_df, current_year=2025)[1].raise_on_failure()
    assert values(lake.silver.read(), "tar_avg") == [15.0, 25.0, 26.0]
    assert values(
        lake.gold.read("extreme_events").filter("category = 'hottest_day'"), "value"
    ) == [15.0, 26.0]
    silver.replace_sources(lake, lake.bronze(ERA3))
    assert values(lake.silver.read(), "tar_avg") == [15.0, 25.0, 26.0]


def test_sql_views_join_across_layers_and_reflect_reloads(spark, lake):
    transform.refresh(lake, downloads(spark, [make_temperature_sheet(2024, 10)]))[
        1
    ].raise_on_failure()
    lake.attach()
    query = """
        SELECT b.tar_avg, s.tar_avg, g.tar_max FROM dev_bronze_raw_2024 b
        JOIN dev_silver_weather_data s USING (station_id) JOIN dev_gold_daily_summary g USING (station_id)"""
    assert spark.sql(query).collect() == [("10", 10.0, 10.0)]
    transform.refresh(
        lake, downloads(spark, [make_temperature_sheet(2024, 12)]), force=True
    )[1].raise_on_failure()
    assert spark.sql(query).collect() == [("12", 12.0, 12.0)]


def test_gold_build_computes_daily_summary_once_and_reconciliation_detects_stale_marts(
    spark, lake
):
    silver.import_observations(
        lake, readings(spark, "2024-05-01 12:00", "2024-05-02 12:00")
    )
    with mock.patch.object(
        marts, "daily_summary", wraps=marts.daily_summary
    ) as daily_summary_spy:
        report = transform.build_gold(lake.gold, kinds={"daily_climatology": "table"})
        verify.control_totals(report.tables)
    assert (daily_summary_spy.call_count, report.errors) == (1, {})

    silver.import_observations(
        lake, readings(spark, "2024-05-02 12:00", "2024-05-03 12:00", tar_avg=11.0)
    )
    reconciliation_df = verify.reconcile_marts(lake.gold)
    assert values(reconciliation_df, *reconciliation_df.columns[1:]) == [
        ("daily_climatology", 1, 1, 1, 1, False),
        ("extreme_events", 0, 0, 11, 10, False),
    ]


def test_quality_control_quarantines_conflicts_spikes_and_stuck_values(spark, lake):
    rows = [
        {
            "recorded_at": at(f"2024-05-01 {hour:02}:00"),
            "tar_avg": 10.0 + hour,
            "ur_inst": 50.0,
        }
        for hour in range(13)
    ]
    rows[3]["tar_avg"], rows[12]["ur_inst"] = 40.0, 51.0
    duplicate_rows = [
        rows[12],
        *({**rows[12], "chuva_mm": rain} for rain in (1.0, 2.0, 3.0)),
    ]
    null_row = {"recorded_at": at("2024-05-01 10:30")}
    qc_df = silver.publish_quality_controlled(
        lake, observations(spark, [*rows, *duplicate_rows, null_row])
    )
    actual = values(
        qc_df, "n_rows", "tar_avg", "ur_inst", "chuva_mm", "flags", by=["recorded_at"]
    )
    assert [actual[index] for index in (0, 3, 11, 13)] == [
        (1, 10.0, None, None, ["ur_inst:stuck"]),
        (1, None, None, None, ["tar_avg:spike", "ur_inst:stuck"]),
        (1, None, None, None, []),
        (5, 22.0, 51.0, None, ["chuva_mm:conflict"]),
    ]
    quarantined = values(lake.table("silver/withheld_values").read(), "reason", "value")
    assert quarantined == [
        *[("conflict", rain) for rain in (1.0, 2.0, 3.0)],
        ("spike", 40.0),
        *[("stuck", 50.0)] * 12,
    ]


def test_views_reflect_silver_updates_and_tables_stay_stale_until_republished(
    spark, lake, tmp_path
):
    silver.import_observations(lake, readings(spark, "2024-05-01"))
    transform.build_gold(lake.gold, kinds={"reference_et": "table"}).raise_on_failure()
    lake.gold.attach()
    silver.import_observations(
        lake, readings(spark, "2024-05-01", "2024-05-02", tar_avg=30.0)
    )

    new_session_gold = Lakehouse(spark.newSession(), str(tmp_path / "lake")).gold
    materialized_marts = [
        name for name, kind in new_session_gold.published().items() if kind == "table"
    ]
    assert materialized_marts == ["extreme_events", "reference_et"]
    assert values(new_session_gold.read("daily_summary"), "tar_max") == [30.0, 30.0]
    assert values(spark.table("dev_gold_daily_summary"), "tar_max") == [30.0, 30.0]
    assert spark.table("dev_gold_growing_degree_days").count() == 2 * 11
    assert spark.table("dev_gold_reference_et").count() == 1
    lake.gold.publish("reference_et")
    assert lake.gold.published()["reference_et"] == "table"
    assert spark.table("dev_gold_reference_et").count() == 2


def test_rejects_unknown_marts_unpublished_marts_and_missing_dependencies(lake):
    with pytest.raises(ValueError, match="no mart"):
        lake.gold.read("daily_summary; --")
    with pytest.raises(LookupError, match="not been published"):
        lake.gold.read("daily_summary")
    with pytest.raises(LookupError, match="Publish daily_summary"):
        lake.gold.publish("reference_et")


def test_failed_silver_build_skips_marts_and_preserves_existing_data(spark, lake):
    transform.refresh(lake, downloads(spark, [make_temperature_sheet(2024, 10)]))[
        1
    ].raise_on_failure()
    bronze.ingest(
        lake, downloads(spark, [make_temperature_sheet(2024, "ERR", 30)]), force=True
    )

    report = transform.transform(lake, strict=True)
    assert report.statuses == {
        "weather_data": "failed",
        **dict.fromkeys(MART_NAMES, "skipped"),
    }
    assert values(lake.gold.read("daily_summary"), "tar_max") == [10.0]
    with pytest.raises(RuntimeError, match="weather_data"):
        report.raise_on_failure()

    transform.transform(lake).raise_on_failure()
    assert values(
        lake.gold.read("extreme_events").filter("category = 'hottest_day'"), "value"
    ) == [30.0]


def test_failed_crop_load_skips_only_dependent_mart(spark, lake):
    report = transform.transform(lake, crops=table(spark, CROP_SEED, [{"crop": "oat"}]))
    assert {
        name: status for name, status in report.statuses.items() if status != "built"
    } == {
        "crops": "failed",
        "growing_degree_days": "skipped",
    }
