"""Queries that fit statistical models to the archive. Trained models are saved in the session's shared folder."""

from pyspark.sql import DataFrame, SparkSession

from fieldsky.models import faults, forecast, homogenize, radiation, trend, zones
from fieldsky.operators import evapotranspiration
from fieldsky.queries.common import station_days
from fieldsky.session import new_scratch_path
from fieldsky.sources.dataset import Dataset


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the temperature trend and annual seasonality for each station."""
    return trend.temperature_trend(station_days(spark, folder))


def temperature_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect change points in each station's temperature series relative to neighbouring stations."""
    return homogenize.detect_temperature_breaks(
        station_days(spark, folder), Dataset(spark, folder).stations()
    )


def homogenize_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust daily mean temperatures for level shifts caused by equipment changes and station relocations."""
    return homogenize.homogenize_temperature(
        station_days(spark, folder), Dataset(spark, folder).stations()
    )


def net_radiation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict net radiation from solar radiation, temperature and humidity; return predicted and measured values."""
    observations = Dataset(spark, folder).observations()
    return radiation.backtest_net_radiation(
        observations, new_scratch_path(spark, "net-radiation")
    ).predictions


def reference_et_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily evapotranspiration and water balance, imputing missing net radiation with the saved model."""
    observations = Dataset(spark, folder).observations()
    model = radiation.fit_net_radiation(
        observations, new_scratch_path(spark, "net-radiation")
    )
    return evapotranspiration.reference_et_filled(
        observations, radiation.net_radiation_estimate(model)
    )


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-day temperature forecasts for the holdout years."""
    return forecast.backtest_temperature(
        station_days(spark, folder), new_scratch_path(spark, "temperature")
    ).predictions


def rain_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-day rain probabilities for the holdout years."""
    return forecast.backtest_rain(
        station_days(spark, folder), new_scratch_path(spark, "rain")
    ).predictions


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stations into four climate zones."""
    return zones.climate_zones(station_days(spark, folder))


def sensor_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score per reading, based on how far one sensor deviates from the station's other sensors."""
    return faults.sensor_fault_scores(Dataset(spark, folder).observations())
