"""Model tests: exact fits are compared with NumPy; other models are checked by holdout error and injected faults."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from fieldsky.functions.clock import local_date
from fieldsky.models import (
    faults,
    forecast,
    homogenize,
    radiation,
    training,
    trend,
    zones,
)
from fieldsky.operators.sensors import temperature_spikes
from fieldsky.queries import marts, models
from fieldsky.schema import MEASURES
from fieldsky.sources.dataset import Dataset
from fieldsky.sources.table import Manifest
from tests.builders import at, days, observations, parse_date, make_stations_at, values
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def daily(spark, folder):
    return marts.daily_summary(spark, folder)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def test_trend_matches_least_squares_and_fits_only_stations_with_enough_history(daily):
    fits = {row.station_id: row[1:] for row in trend.temperature_trend(daily).collect()}
    assert fits
    for station_id, history in (
        daily.where("tar_avg IS NOT NULL").toPandas().groupby("station_id")
    ):
        dates = list(history.obs_date)
        if (
            len({day.month for day in dates}) == 12
            and (max(dates) - min(dates)).days >= 730
        ):
            x = np.array([(day - date(2010, 1, 1)).days / 365.25 for day in dates])
            design = np.column_stack(
                [np.ones_like(x), x, np.cos(math.tau * x), np.sin(math.tau * x)]
            )
            coefs = np.linalg.lstsq(design, history.tar_avg)[0]
            assert fits.pop(station_id) == approx(
                (len(x), *coefs, rmse(design @ coefs - history.tar_avg)), abs=1e-8
            )
    assert not fits


def test_net_radiation_matches_saved_model_and_is_competitive_with_linear_baseline(
    spark, folder, tmp_path
):
    readings = Dataset(spark, folder).observations()
    backtest = radiation.backtest_net_radiation(readings, str(tmp_path))
    result = backtest.predictions.toPandas()
    train, test = (result[result.data_split == split] for split in ("train", "test"))
    linear_rmse = rmse(
        np.polyval(np.polyfit(train.qg_avg, train.rn_avg, 1), test.qg_avg) - test.rn_avg
    )

    assert train.recorded_at.max() < at("2018-01-01 02:00") <= test.recorded_at.min()
    assert list(result.data_split == "fill") == list(result.rn_avg.isna())
    assert result.rn_estimate.between(-200, 1500).all()
    assert (backtest.model_error, backtest.baseline_error) == approx(
        (rmse(test.rn_estimate - test.rn_avg), linear_rmse)
    )
    assert backtest.model_error <= 1.05 * linear_rmse
    assert Manifest(spark, str(tmp_path)).load()["model_error"] == backtest.model_error

    saved_model = training.load_model(str(tmp_path))
    rescored = radiation.estimate_net_radiation(
        readings.dropna(subset=list(radiation.FEATURES)), saved_model
    )
    assert values(rescored, "rn_estimate") == sorted(result.rn_estimate)


def get_examples_from_2018(daily, column):
    observed = {
        (row.station_id, row.obs_date): row[column]
        for row in daily.dropna(subset=[column]).collect()
    }
    pairs = {
        (s, day): (observed.get((s, day - timedelta(1))), value)
        for (s, day), value in observed.items()
    }
    return {
        key: pair
        for key, pair in pairs.items()
        if pair[0] is not None and key[1].year >= 2018
    }


def test_temperature_forecast_beats_persistence_baseline(daily, tmp_path):
    backtest = forecast.backtest_temperature(daily, str(tmp_path))
    result = backtest.predictions.collect()
    expected = get_examples_from_2018(daily, "tar_avg")
    assert {
        (r.station_id, r.target_date): approx((r.previous_c, r.actual_c))
        for r in result
    } == expected
    assert backtest.model_error == approx(
        rmse([row.forecast_c - row.actual_c for row in result])
    )
    assert backtest.model_error < backtest.baseline_error


def test_rain_forecast_beats_wet_day_base_rate(daily, tmp_path):
    backtest = forecast.backtest_rain(daily, str(tmp_path))
    result = backtest.predictions.collect()
    examples = get_examples_from_2018(daily, "chuva_mm_sum")
    expected = {
        key: tuple(round(mm, 6) >= 1 for mm in pair) for key, pair in examples.items()
    }
    assert {
        (row.station_id, row.target_date): (row.wet_before, row.wet) for row in result
    } == expected
    assert backtest.model_error == approx(
        np.mean([(row.wet_probability - row.wet) ** 2 for row in result])
    )
    assert backtest.model_error < backtest.baseline_error


@pytest.mark.parametrize(
    ("backtest", "figure", "output"),
    [
        (forecast.backtest_temperature, "tar_avg", "forecast_c"),
        (forecast.backtest_rain, "chuva_mm_sum", "wet_probability"),
    ],
)
def test_forecast_has_no_leakage_from_target_date_or_later(
    daily, tmp_path, backtest, figure, output
):
    cutoff = sorted(day for _, day in get_examples_from_2018(daily, figure))[100]
    perturbed = daily.withColumn(
        figure, F.col(figure) + F.when(F.col("obs_date") >= cutoff, 7).otherwise(0)
    )
    original_preds, perturbed_preds = (
        backtest(df, str(tmp_path / name)).predictions.where(
            F.col("target_date") <= cutoff
        )
        for name, df in [("honest", daily), ("misled", perturbed)]
    )
    assert_same_rows(
        *(
            df.select("station_id", "target_date", output)
            for df in (original_preds, perturbed_preds)
        )
    )


@pytest.mark.parametrize("first_day", ["2017-12-29", "2017-12-30", "2018-06-01"])
def test_models_handle_constant_or_empty_training_data(spark, tmp_path, first_day):
    dates = [parse_date(first_day) + timedelta(n) for n in range(6)]
    constant_df = days(
        spark,
        ({"obs_date": day, "tar_avg": 20.0, "chuva_mm_sum": 0.0} for day in dates),
    )
    assert set(
        values(
            forecast.backtest_temperature(constant_df, str(tmp_path / "t")).predictions,
            "forecast_c",
        )
    ) == {20.0}
    assert set(
        values(
            forecast.backtest_rain(constant_df, str(tmp_path / "r")).predictions,
            "wet_probability",
        )
    ) <= {0.0, 0.5}

    constant_measures = {
        "qg_avg": 100.0,
        "tar_avg": 20.0,
        "ur_inst": 50.0,
        "rn_avg": 30.0,
    }
    readings = observations(
        spark,
        ({"recorded_at": at(f"{day} 12:00"), **constant_measures} for day in dates),
    )
    estimates = values(
        radiation.backtest_net_radiation(readings, str(tmp_path / "n")).predictions,
        "rn_estimate",
    )
    assert estimates == [approx(30.0) if first_day < "2018" else None] * 6


def test_climate_zones_are_converged_numbered_by_station_and_deterministic(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    result = models.climate_zones(spark, data_dir).orderBy("station_id").toPandas()
    scaled = (
        result[list(zones.FEATURES)] / result[list(zones.FEATURES)].std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [scaled[result.zone == zone].mean(axis=0) for zone in (1, 2, 3, 4)]
    )
    assert list(result.zone.unique()) == [1, 2, 3, 4]
    assert list(
        np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1) + 1
    ) == list(result.zone)
    repartitioned = zones.climate_zones(
        marts.daily_summary(spark, data_dir).repartition(5)
    )
    assert values(repartitioned, "zone", by=["station_id"]) == list(result.zone)


@pytest.mark.parametrize(
    ("warmths", "expected"),
    [
        ([], []),
        ([9, 9], [1, 1]),
        ([9, 20, 9], [1, 2, 1]),
        ([9] * 40 + [9.001, 9.002, 45], [1] * 40 + [2, 3, 4]),
    ],
)
def test_zone_count_equals_distinct_climates_up_to_four(spark, warmths, expected):
    base_row = {
        "obs_date": parse_date("2020-01-01"),
        "tar_min": 1.0,
        "tar_max": 2.0,
        "ur_avg": 50.0,
        "chuva_mm_sum": 0.0,
    }
    daily = days(
        spark,
        (
            {"station_id": station_id, "tar_avg": temp, **base_row}
            for station_id, temp in enumerate(warmths)
        ),
    )
    assert (
        values(zones.climate_zones(daily, min_days=1), "zone", by=["station_id"])
        == expected
    )


def test_homogenization_locates_injected_breaks_and_preserves_shared_trend(spark):
    rng = random.Random(1)
    steps = {
        (1, parse_date("2004-07-01")): 1.0,
        (1, parse_date("2009-02-01")): -0.6,
        (2, parse_date("2007-01-01")): -0.8,
    }
    dates = [date(2001, 1, 1) + timedelta(n) for n in range(0, 12 * 365, 3)]
    regional_temp = {
        day: 20 + (day.year - 2001) * 0.2 + rng.gauss(0, 3) for day in dates
    }

    def offset(station, day):
        return station + sum(
            size
            for (step_station, step_date), size in steps.items()
            if step_station == station and day >= step_date
        )

    rows = [
        {
            "station_id": station,
            "obs_date": day,
            "tar_avg": regional_temp[day] + offset(station, day) + rng.gauss(0, 0.3),
        }
        for station in range(1, 7)
        for day in dates
    ]
    daily = days(spark, [*rows, {"obs_date": parse_date("2001-01-02")}])
    stations = make_stations_at(
        spark, {station: (-22 + station / 50, -47.0) for station in range(1, 6)}
    )

    detected = values(
        homogenize.detect_temperature_breaks(daily, stations),
        "station_id",
        "break_month",
        "step_c",
    )
    assert len(detected) == len(steps)
    for (station, month, size), ((step_station, step_date), step_size) in zip(
        detected, steps.items()
    ):
        assert (station, (month - step_date).days, size) == (
            step_station,
            approx(0, abs=62),
            approx(step_size, abs=0.15),
        )

    adjusted = homogenize.homogenize_temperature(daily, stations).collect()
    assert len(adjusted) == len(rows) + 1
    assert {row.adjustment_c for row in adjusted if row.station_id > 2} == {0.0}
    residuals = [
        offset(r.station_id, r.obs_date)
        + r.adjustment_c
        - offset(r.station_id, dates[-1])
        for r in adjusted
    ]
    assert rmse(residuals) < 0.08


def test_injected_fault_is_flagged_and_attributed_to_its_sensor(spark):
    rng = random.Random(2)
    rows = []
    for hour in range(1_500):
        irradiance = rng.uniform(0, 900)
        radiation_sensors = {
            "qg_avg": irradiance,
            "par_avg": 2 * irradiance + rng.gauss(0, 5),
            "rn_avg": 0.7 * irradiance - 50,
        }
        air_sensors = {
            "tar_avg": 15 + irradiance / 100 + rng.gauss(0, 2),
            "ur_inst": rng.choice([None, rng.uniform(40, 90)]),
        }
        rows.append(
            {
                "recorded_at": at("2020-01-01") + timedelta(hours=hour),
                **radiation_sensors,
                **air_sensors,
            }
        )
    rows[700] |= {"qg_avg": 800.0, "par_avg": 300.0, "rn_avg": 510.0, "tar_avg": 23.0}
    empty_reading = {"recorded_at": at("2021-01-01")}
    new_station_reading = {**rows[700], "station_id": 2}

    scores = faults.sensor_fault_scores(
        observations(spark, [*rows, empty_reading, new_station_reading])
    ).collect()
    suspects = [row for row in scores if row.is_suspect]
    assert sorted((suspect.station_id, suspect.model) for suspect in suspects) == [
        (1, "station"),
        (2, "network"),
    ]
    for suspect in suspects:
        assert (suspect.recorded_at, suspect.worst_measure) == (
            rows[700]["recorded_at"],
            "par_avg",
        )
        assert (suspect.observed_value, suspect.expected_value) == (
            300.0,
            approx(1_600, abs=30),
        )
    assert len(scores) == 1_502
    assert [row.recorded_at for row in scores if row.fault_score is None] == [
        empty_reading["recorded_at"]
    ]


def test_detects_faults_in_any_sensor_when_station_is_fitted_in_chunks(spark, folder):
    assert {sensor for group in faults.SENSOR_GROUPS for sensor in group} == set(
        MEASURES
    )
    readings = Dataset(spark, folder).observations()
    complete = readings.dropna(subset=list(MEASURES)).where(
        "vvento_ms_avg > 1 AND ur_inst < 70"
    )
    station_id = complete.agg(F.mode("station_id")).first()[0]
    valid_row = (
        complete.where(F.col("station_id") == station_id)
        .orderBy("recorded_at")
        .first()
        .asDict()
    )
    cases = [
        ({}, None),
        ({"dvento_g": 359.0, "dvento_d1_wvt": 1.0}, None),
        ({"dvento_g": 180.0, "dvento_d1_wvt": 1.0}, "dvento"),
        ({"battv_avg": 0.5}, "battv"),
        ({"patm_kpa_avg": 105.0}, "patm"),
        ({"qsup_avg": 5.0}, "qsup"),
        ({"albedo_avg": 0.9}, "albedo"),
    ]
    timestamps = [
        valid_row["recorded_at"] + timedelta(seconds=n + 1) for n in range(len(cases))
    ]
    injected = observations(
        spark,
        (
            {**valid_row, **fault, "recorded_at": t}
            for t, (fault, _) in zip(timestamps, cases)
        ),
    )
    scores = faults.sensor_fault_scores(
        readings.union(injected), readings_per_fit=3_000
    )
    injected_scores = scores.join(
        injected.select("station_id", "recorded_at"), ["station_id", "recorded_at"]
    )
    result = values(injected_scores, "is_suspect", "worst_measure", by=["recorded_at"])
    assert [
        measure.split("_")[0] if is_suspect else None for is_suspect, measure in result
    ] == [name for _, name in cases]


def test_imputes_injected_net_radiation_gaps_and_leaves_other_days_unchanged(
    spark, folder, tmp_path
):
    readings = Dataset(spark, folder).observations()
    join_keys = ["station_id", "obs_date"]
    in_gap = F.dayofmonth(local_date("recorded_at")) % 5 == 0
    readings.withColumn("rn_avg", F.when(~in_gap, F.col("rn_avg"))).write.parquet(
        str(tmp_path / "observations.parquet")
    )
    ground_truth = marts.reference_et(spark, folder).select(
        *join_keys, F.col("et0_mm_day").alias("truth")
    )
    filled = (
        models.reference_et_filled(spark, str(tmp_path))
        .join(ground_truth, join_keys, "full")
        .collect()
    )

    assert all(
        row.et0_mm_day == approx(row.et0_unfilled_mm_day)
        for row in filled
        if row.n_estimated == 0
    )
    gaps = [
        row
        for row in filled
        if row.obs_date.day % 5 == 0 and row.truth is not None and row.n_estimated > 0
    ]
    assert len(gaps) > 100 and all(
        (row.n_measured, row.et0_unfilled_mm_day) == (0, None) for row in gaps
    )
    assert np.median([abs(row.et0_mm_day - row.truth) for row in gaps]) < 0.2


def test_fault_scores_flag_most_temperature_spikes_and_few_other_readings(
    spark, folder
):
    scores = models.sensor_fault_scores(spark, folder)
    assert 0 < scores.agg(F.avg(F.col("is_suspect").cast("int"))).first()[0] < 0.02
    spikes = temperature_spikes(Dataset(spark, folder).observations())
    spike_scores = scores.join(spikes, ["station_id", "recorded_at"])
    assert spike_scores.agg(F.avg(F.col("is_suspect").cast("int"))).first()[0] > 0.8


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (models.net_radiation_model, "rn_estimate BETWEEN -200 AND 1500"),
        (models.temperature_forecast, "forecast_c BETWEEN -5 AND 50"),
        (models.rain_forecast, "wet_probability BETWEEN 0 AND 1"),
        (models.climate_zones, "zone BETWEEN 1 AND 4"),
        (
            models.homogenize_temperature,
            "tar_homogenized <=> tar_avg AND segment_no = 1",
        ),
        (
            models.sensor_fault_scores,
            "NOT isnan(fault_score) AND isnull(fault_score) = isnull(worst_measure)",
        ),
    ],
)
def test_model_outputs_stay_within_bounds_on_edge_case_data(
    spark, hostile_tables, query, rule
):
    assert values(
        query(spark, hostile_tables).selectExpr(f"{rule} AS holds").distinct(), "holds"
    ) == [True]
