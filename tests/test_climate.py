"""Tests for spells, rain intensity, soil water, plantings and SPI against plain Python reference results."""

import math
import random
from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pytest
from pytest import approx

from fieldsky.operators import drought, plantings, spells, summaries
from fieldsky.operators.rainfall import rain_intensity_maxima
from fieldsky.operators.soil import soil_water_bucket
from fieldsky.queries import climate
from fieldsky.schema import CROPS, PLANTINGS
from tests.builders import at, days, observations, parse_date, table, values

WATER_BALANCE_SCHEMA = "station_id bigint, obs_date date, et0_mm_day double, precip_mm double, water_balance_mm double"
TRAILING_PRECIP_SCHEMA = (
    "station_id bigint, obs_month date, window_months smallint, precip_window_mm double"
)


def test_dry_spell_spans_year_boundary_and_flags_if_ended_by_rain(spark):
    rain = [0.0] * 5 + [0.1 + 0.2 + 0.7] + [0.9] * 6 + [None] + [0.0] * 4
    rows = (
        {"obs_date": date(2020, 12, 29) + timedelta(n), "chuva_mm_sum": mm}
        for n, mm in enumerate(rain)
    )
    daily = days(spark, rows)
    assert values(
        spells.dry_spells(daily), "start_date", "n_days", "ended_by_rain"
    ) == [
        (parse_date("2020-12-29"), 5, True),
        (parse_date("2021-01-04"), 6, False),
    ]


def test_heat_wave_spans_month_boundary(spark):
    dates = [date(2020, 1, 1) + timedelta(n) for n in range(60)]
    hot_days = {
        parse_date("2020-01-30"): 31.0,
        parse_date("2020-01-31"): 35.0,
        parse_date("2020-02-01"): 32.0,
        parse_date("2020-02-10"): 40.0,
    }
    daily = days(
        spark, ({"obs_date": day, "tar_max": hot_days.get(day, 30.0)} for day in dates)
    )
    assert values(
        spells.heat_waves(daily), "n_days", "peak_c", "excess_degree_days"
    ) == [(3, 35.0, 8.0)]


def test_wind_sector_lower_bounds_are_inclusive(spark):
    winds = [
        (0.4, 90.0),
        (0.5, 22.5),
        (1.0, 337.5),
        (3.0, 360.0),
        (None, 0.0),
        (9.0, None),
    ]
    df = observations(
        spark,
        ({"vvento_ms_avg": speed, "dvento_g": direction} for speed, direction in winds),
    )
    assert values(summaries.wind_rose(df), "sector", "share") == [
        ("N", 0.5),
        ("NE", 0.25),
        ("calm", 0.25),
    ]


def test_annual_rain_maximum_window_can_start_in_previous_year(spark):
    rain = {
        "2020-01-01 01:00": 4.0,
        "2020-01-01 02:00": 3.0,
        "2020-01-01 03:00": 0.0,
        "2020-01-01 04:00": 0.0,
    }
    df = observations(
        spark, ({"recorded_at": at(ts), "chuva_mm": mm} for ts, mm in rain.items())
    )
    assert values(
        rain_intensity_maxima(df, [1, 6]),
        "obs_year",
        "duration_hours",
        "max_rain_mm",
        "ended_at",
    ) == [
        (2019, 1, 4.0, at("2020-01-01 01:00")),
        (2019, 6, 7.0, at("2020-01-01 02:00")),
        (2020, 1, 0.0, at("2020-01-01 03:00")),
        (2020, 6, 7.0, at("2020-01-01 03:00")),
    ]


@pytest.mark.parametrize("swing", [0.5, 8.0, 150.0])
def test_soil_water_bucket_matches_sequential_reference(spark, swing):
    rng = random.Random(swing)
    changes = [
        rng.choice([None, rng.gauss(-0.2, swing), rng.gauss(-0.2, swing)])
        for _ in range(400)
    ]
    rows = (
        {"obs_date": date(2000, 1, 1) + timedelta(n * 9), "water_balance_mm": c}
        for n, c in enumerate(changes)
    )
    result = soil_water_bucket(table(spark, WATER_BALANCE_SCHEMA, rows, station_id=1))

    storage, expected = 100.0, []
    for change in changes:
        unclamped = storage + (change or 0)
        storage = min(max(unclamped, 0), 100)
        expected.append(
            approx((storage, max(unclamped - 100, 0), max(-unclamped, 0)), abs=1e-9)
        )
    assert (
        values(result, "storage_mm", "runoff_mm", "unmet_mm", by=["obs_date"])
        == expected
    )


@pytest.fixture
def fields(spark):
    """Return plantings and crops: a duplicated planting, one without weather data, and one with an unknown crop."""
    crop = {"crop": "oat", "base_temp_c": 5.0, "season_days": 8, "maturity_gdd": 30.0}
    cases = [
        {"crop": "oat"},
        {"crop": " OAT "},
        {"crop": "oat", "station_id": 2},
        {"crop": "rye"},
    ]
    planting_rows = ({"planting_id": n, **case} for n, case in enumerate(cases))
    return (
        table(
            spark,
            PLANTINGS,
            planting_rows,
            station_id=1,
            planted_on=parse_date("2020-12-29"),
            area_ha=2.0,
        ),
        table(spark, CROPS, [crop], kc_ini=0.5, kc_mid=2.0, kc_end=1.0),
    )


DAYS_SPANNING_SEASON = [
    {"obs_date": date(2020, 12, 25) + timedelta(n)} for n in range(20)
]


def test_gdd_since_planting_accumulates_across_year_boundary(spark, fields):
    daily = days(
        spark,
        ({**day, "tar_max": 20.0, "tar_min": 5.0} for day in DAYS_SPANNING_SEASON),
    )
    gdd = plantings.gdd_since_planting(*fields, daily)
    result = values(gdd, "n_days", "gdd_total", "maturity_date", by=["planting_id"])
    assert result == [(8, 60.0, parse_date("2021-01-01"))] * 2 + [(0, 0.0, None)]


def test_water_requirement_follows_growth_stages_and_irrigation_resets_deficit(
    spark, fields
):
    balance = table(
        spark,
        WATER_BALANCE_SCHEMA,
        DAYS_SPANNING_SEASON,
        station_id=1,
        et0_mm_day=10.0,
        precip_mm=1.0,
    )
    requirements = plantings.crop_water_requirement(*fields, balance)
    assert values(requirements, "need_mm", "shortfall_m3", by=["planting_id"]) == [
        (110.0, 2040.0)
    ] * 2 + [(0.0, 0.0)]
    schedule = plantings.irrigation_schedule(*fields, balance).filter("planting_id = 1")
    assert values(schedule, "irrigation_no", "obs_date", "amount_mm") == [
        (1, parse_date("2021-01-01"), 46.0),
        (2, parse_date("2021-01-04"), 47.0),
    ]


def fit_gamma_shape_mle(sample):
    """Estimate the gamma shape parameter by ternary search on the log-likelihood."""
    mean = np.mean(sample)
    mean_log = np.mean(np.log(sample))

    def log_likelihood(shape):
        return shape * (mean_log - 1 - math.log(mean / shape)) - math.lgamma(shape)

    low, high = math.log(1e-3), math.log(1e7)
    for _ in range(200):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(math.exp(left)) < log_likelihood(math.exp(right))
            else (low, right)
        )
    return math.exp(low)


def numerical_gamma_cdf(value, shape, scale):
    """Compute the gamma CDF by numerically integrating the density in log space."""
    if value == 0:
        return 0.0
    upper = math.log(value / scale)
    log_grid = np.linspace(
        min(upper, math.log(shape)) - 12 / math.sqrt(shape) - 25 / shape, upper, 100_001
    )
    return float(
        np.trapezoid(
            np.exp(shape * log_grid - np.exp(log_grid) - math.lgamma(shape)), log_grid
        )
    )


def assert_spi_matches_gamma_fit(rows):
    totals = [row.precip_window_mm for row in rows]
    positive = [total for total in totals if total > 0]
    if len(positive) < 5 or max(positive) <= 1.01 * min(positive):
        assert {(row.gamma_shape, row.gamma_scale, row.spi) for row in rows} == {
            (None, None, None)
        }
        return
    shape = rows[0].gamma_shape
    scale = rows[0].gamma_scale
    zero_prob = 1 - len(positive) / len(totals)
    assert (shape, shape * scale) == (
        approx(fit_gamma_shape_mle(positive), rel=1e-4),
        approx(np.mean(positive)),
    )
    for row in rows:
        cdf = zero_prob + (1 - zero_prob) * numerical_gamma_cdf(
            row.precip_window_mm, shape, scale
        )
        assert row.spi == approx(
            np.clip(NormalDist().inv_cdf(np.clip(cdf, 1e-9, 1 - 1e-9)), -3.09, 3.09),
            abs=1e-4,
        )


def assert_all_seasons_match_gamma_fit(spi_df):
    rows_by_season = {}
    for row in spi_df.collect():
        rows_by_season.setdefault(
            (row.station_id, row.window_months, row.obs_month.month), []
        ).append(row)
    for season_rows in rows_by_season.values():
        assert_spi_matches_gamma_fit(season_rows)


def test_spi_handles_skewed_low_variance_and_degenerate_samples(spark):
    samples = [
        [0.0, 0.0, 12.0, 30.0, 55.0, 80.0, 200.0],
        [0.001, 0.1, 0.2, 3.0, 900.0],
        [100.0, 100.0, 100.0, 100.0, 101.5],
        [50.0] * 28 + [5000.0],
        [100.0, 100.0, 100.0, 100.0, 100.9],
        [0.0, 1.0, 2.0, 3.0, 4.0],
    ]
    rows = (
        {
            "station_id": station_id,
            "obs_month": date(1990 + year_offset, 3, 1),
            "precip_window_mm": total,
        }
        for station_id, sample in enumerate(samples)
        for year_offset, total in enumerate(sample)
    )
    assert_all_seasons_match_gamma_fit(
        drought.spi_gamma(table(spark, TRAILING_PRECIP_SCHEMA, rows, window_months=1))
    )


def test_spi_matches_reference_on_sample_dataset(spark, data_root):
    assert_all_seasons_match_gamma_fit(
        climate.spi_gamma(spark, str(data_root / "sf0.001"))
    )
