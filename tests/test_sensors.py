"""Test gap, coverage, stuck sensor and spike checks. Results must not depend on time slice boundaries."""

from datetime import timedelta

import pytest

from fieldsky.operators import sensors
from fieldsky.queries import quality_sql
from fieldsky.schema import STATIONS
from fieldsky.sources.dataset import Dataset
from tests.builders import at, observations, parse_date, table, values
from tests.support import assert_matches_sql

START = at("2020-01-01 12:00")


def make_temperature_series(spark, points):
    return observations(
        spark,
        (
            {"recorded_at": START + timedelta(minutes=m), "tar_avg": t}
            for m, t in points
        ),
    )


@pytest.mark.parametrize("slice_seconds", [600, 10_000, 10**9])
def test_results_are_independent_of_slice_size(spark, hostile_tables, slice_seconds):
    dataset = Dataset(spark, hostile_tables)
    observations_df = dataset.observations()
    results_by_sql = {
        quality_sql.OBSERVATION_GAPS: sensors.observation_gaps(
            observations_df, dataset.stations(), slice_seconds
        ),
        quality_sql.STUCK_SENSOR_RUNS: sensors.stuck_sensor_runs(
            observations_df, slice_seconds=slice_seconds
        ),
        quality_sql.TEMPERATURE_SPIKES: sensors.temperature_spikes(
            observations_df, slice_seconds=slice_seconds
        ),
    }
    for sql, result_df in results_by_sql.items():
        actual = result_df.toArrow()
        assert actual.num_rows > 0
        assert_matches_sql(actual, sql, hostile_tables)


def test_gap_must_exceed_two_sampling_intervals(spark):
    stations_df = table(spark, STATIONS, [{"station_id": 1, "interval_minutes": 10}])
    readings_df = make_temperature_series(
        spark, [(0, None), (20, None), (20, 1.0), (40.5, None), (100.5, None)]
    )
    gaps_df = sensors.observation_gaps(readings_df, stations_df)
    assert values(gaps_df, "gap_minutes", "missing_readings") == [(20.5, 2), (60.0, 5)]


def test_nulls_and_long_gaps_do_not_end_stuck_run(spark):
    points = [
        (0, 1.0),
        (1, 7.0),
        (2, None),
        (3, 7.0),
        (3, 2.0),
        (100_000, 7.0),
        (100_001, 1.0),
        (100_002, 7.0),
    ]
    runs_df = sensors.stuck_sensor_runs(
        make_temperature_series(spark, points), min_points=2
    )
    assert values(runs_df, "measure", "n_points", "stuck_value") == [
        ("tar_avg", 3, 7.0)
    ]


def test_spike_must_deviate_in_same_direction_from_both_nearby_readings(spark):
    points = [
        (0, 40.0),
        (60, 20.0),
        (120, 28.1),
        (180, 20.1),
        (181, 30.0),
        (182, 40.0),
        (243, 10.0),
        (244, 40.0),
    ]
    assert values(
        sensors.temperature_spikes(make_temperature_series(spark, points)),
        "tar_before",
        "tar_avg",
        "tar_after",
    ) == [(40.0, 20.0, 28.1)]


def test_coverage_includes_months_without_readings(spark):
    coverage_df = sensors.sensor_coverage(
        make_temperature_series(
            spark, [(0, 1.0), (0, 2.0), (5, 1.0), (90 * 24 * 60, 1.0)]
        )
    )
    assert values(
        coverage_df.filter("measure = 'tar_avg'"),
        "obs_month",
        "n_instants",
        "day_share",
    ) == [
        (parse_date("2020-01-01"), 2, 1 / 31),
        (parse_date("2020-02-01"), 0, 0.0),
        (parse_date("2020-03-01"), 1, 1 / 31),
    ]
