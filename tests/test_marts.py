"""Tests for the marts against hand-computed expected values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pytest import approx

from fieldsky.operators import (
    degree_days,
    drought,
    evapotranspiration,
    extremes,
    summaries,
)
from fieldsky.operators.climatology import daily_anomalies, daily_climatology
from fieldsky.schema import CROP_SEED
from fieldsky.sources.seeds import default_crops
from tests.builders import at, days, observations, parse_date, table, values
from tests.support import assert_same_rows

FAIR_WEATHER_DAY = {
    "tar_max": 30.0,
    "tar_min": 20.0,
    "rn_sum_mj_m2": 15.0,
    "vvento_avg": 2.0,
    "ur_avg": 60.0,
}
CONDENSATION_DAY = {
    "tar_max": 20.0,
    "tar_min": 10.0,
    "rn_sum_mj_m2": -2.0,
    "vvento_avg": 0.0,
    "ur_avg": 100.0,
}


def test_daily_summary_uses_local_date_scales_mean_radiation_and_keeps_missing_rain_null(
    spark,
):
    rows = [
        {
            "recorded_at": at("2020-06-01 03:00"),
            "tar_avg": 20.0,
            "dvento_g": 350.0,
            "rn_avg": 100.0,
        },
        {
            "recorded_at": at("2020-06-02 02:59"),
            "tar_avg": 30.0,
            "dvento_g": 10.0,
            "rn_avg": 200.0,
        },
    ]
    (day,) = summaries.daily_summary(observations(spark, rows)).collect()
    assert (day.obs_date, day.tar_avg, day.dvento_avg, day.obs_count) == (
        parse_date("2020-06-01"),
        25.0,
        180.0,
        2,
    )
    assert (day.rn_sum_mj_m2, day.chuva_mm_sum) == (approx(12.96), None)


def test_climatology_interpolates_percentiles_and_counts_null_years(spark):
    means = [10.0, 20.0, 30.0, 40.0, None]
    daily = days(
        spark,
        (
            {"obs_date": date(2001 + n, 1, 5), "tar_avg": mean}
            for n, mean in enumerate(means)
        ),
    )
    (normal,) = daily_climatology(daily).collect()
    assert (normal.n_years, normal.tar_avg_mean, normal.ur_avg_p50) == (5, 25.0, None)
    assert (normal.tar_avg_p10, normal.tar_avg_p50, normal.tar_avg_p90) == approx(
        (13.0, 25.0, 37.0)
    )
    assert values(
        daily_anomalies(daily), "tar_anomaly", "tar_band", by=["obs_date"]
    ) == [
        (-15.0, "cold"),
        (-5.0, "normal"),
        (5.0, "normal"),
        (15.0, "warm"),
        (None, None),
    ]


def test_day_of_year_60_groups_leap_day_with_march_first(spark):
    daily = days(
        spark,
        [
            {"obs_date": parse_date("2020-02-29")},
            {"obs_date": parse_date("2021-03-01")},
        ],
    )
    assert values(daily_climatology(daily), "doy", "n_years") == [(60, 2)]


def test_extreme_events_tie_at_six_decimals_and_rank_nulls_last(spark):
    minima = {"2017-10-14": 5.0000001, "2017-10-15": None, "2017-10-16": 5.0}
    daily = days(
        spark,
        ({"obs_date": parse_date(day), "tar_min": low} for day, low in minima.items()),
    )
    coldest = extremes.extreme_events(
        observations(spark, []), daily, categories=[extremes.COLDEST_DAY]
    )
    assert values(coldest, "event_at", "rank") == [
        (at("2017-10-14 03:00"), 1),
        (at("2017-10-15 03:00"), 3),
        (at("2017-10-16 02:00"), 2),
    ]


def test_degree_days_skip_null_temperatures_and_reset_each_year(spark):
    dates = ["2020-12-29", "2020-12-31", "2021-01-01"]
    mild_days = (
        {"obs_date": parse_date(day), "tar_max": 20.0, "tar_min": 10.0} for day in dates
    )
    gdd = degree_days.growing_degree_days(
        days(spark, [*mild_days, {"obs_date": parse_date("2020-12-30")}]),
        default_crops(spark),
    )
    gdd_by_crop = dict(values(gdd, "crop", "gdd_daily"))
    assert [gdd_by_crop[crop] for crop in ("wheat", "corn", "citrus", "sugarcane")] == [
        10.0,
        5.0,
        2.5,
        0.0,
    ]
    assert values(
        gdd.filter("crop = 'corn'"), "gdd_cumulative_year", by=["obs_date"]
    ) == [5.0, 10.0, 5.0]


def test_degree_days_are_unchanged_when_crops_exceed_inline_limit(
    spark, monkeypatch, no_broadcasts
):
    rows = (
        {
            "obs_date": date(2020, 12, 20) + timedelta(n),
            "tar_max": n * 2.0,
            "tar_min": 0.0,
        }
        for n in range(24)
    )
    daily = days(spark, rows)
    inlined = degree_days.growing_degree_days(daily, default_crops(spark))
    monkeypatch.setattr(degree_days, "INLINE_CROPS", 3)
    assert_same_rows(
        degree_days.growing_degree_days(daily, default_crops(spark)), inlined
    )
    assert (
        degree_days.growing_degree_days(daily, table(spark, CROP_SEED, [])).count() == 0
    )


def test_psychrometric_terms(spark):
    terms = evapotranspiration.psychrometrics(
        days(spark, [{**FAIR_WEATHER_DAY, "patm_kpa_avg": 95.0}])
    )
    assert values(terms, "es_kpa", "ea_kpa", "delta_kpa_c", "gamma_kpa_c") == [
        approx((3.167778, 1.900667, 0.188682, 0.063175), abs=1e-6)
    ]


@pytest.mark.parametrize(
    ("day", "et0", "complete"),
    [
        ({**FAIR_WEATHER_DAY, "patm_kpa_avg": 95.0}, 5.556875, True),
        (FAIR_WEATHER_DAY, 5.560683, False),
        ({**FAIR_WEATHER_DAY, "vvento_avg": None, "patm_kpa_avg": 95.0}, None, True),
        (CONDENSATION_DAY, -0.519952, False),
    ],
)
def test_penman_monteith(spark, day, et0, complete):
    result = evapotranspiration.reference_et(days(spark, [day]))
    assert values(result, "et0_mm_day", "inputs_complete") == [
        (approx(et0, abs=1e-6), complete)
    ]


def test_rolling_water_balance_uses_row_based_window_across_date_gaps(spark):
    zero_et_day = {
        **FAIR_WEATHER_DAY,
        "rn_sum_mj_m2": 0.0,
        "vvento_avg": 0.0,
        "chuva_mm_sum": 1.0,
    }
    daily = days(
        spark,
        (
            {"obs_date": date(2020, 1, 1) + timedelta(n * 20), **zero_et_day}
            for n in range(31)
        ),
    )
    result = evapotranspiration.reference_et(daily)
    assert values(result, "water_balance_30d_mm", by=["obs_date"]) == [
        *range(1, 31),
        30,
    ]


def test_trailing_window_counts_observed_months_including_null_rain(spark):
    rain = {"2020-01-05": 10.0, "2020-02-05": None, "2020-04-05": 30.0}
    monthly = summaries.monthly_precip(
        days(
            spark,
            ({"obs_date": parse_date(d), "chuva_mm_sum": mm} for d, mm in rain.items()),
        )
    )
    assert values(
        drought.trailing_precip(monthly),
        "window_months",
        "obs_month",
        "precip_window_mm",
    ) == [
        (1, parse_date("2020-01-01"), 10.0),
        (1, parse_date("2020-04-01"), 30.0),
        (3, parse_date("2020-04-01"), 40.0),
    ]


def make_january_rainfall(spark, *totals):
    return days(
        spark,
        (
            {"obs_date": date(2001 + n, 1, 9), "chuva_mm_sum": mm}
            for n, mm in enumerate(totals)
        ),
    )


def test_z_scores_use_population_stddev(spark):
    index = drought.drought_index(
        make_january_rainfall(spark, 100.0, 200.0, 300.0), windows=[1]
    )
    assert values(index, "z_score") == approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert values(index, "category", by=["z_score"]) == [
        "moderate drought",
        "near normal",
        "moderately wet",
    ]


def test_drought_class_thresholds_tolerate_floating_point_error(spark):
    scores = table(
        spark,
        "z double",
        ({"z": z} for z in [-2.0, -1.5, -1 + 1e-12, 0.999, 1 - 1e-12, 1.5, 2.0]),
    )
    classes = values(
        scores.withColumn("category", drought.classify_drought(F.col("z"))),
        "category",
        by=["z"],
    )
    assert classes == list(drought.DROUGHT_CLASSES)


@pytest.mark.parametrize("undefined", ["extremely wet", None])
def test_zero_variance_totals_have_null_z_score(spark, undefined):
    index = drought.drought_index(
        make_january_rainfall(spark, 0.3, 0.1 + 0.2), [1], undefined_category=undefined
    )
    assert (
        values(index, "precip_window_std_mm", "z_score", "category")
        == [(0.0, None, undefined)] * 2
    )
