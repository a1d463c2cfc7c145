"""Climate and agronomy queries not covered by the marts."""

from pyspark.sql import DataFrame, SparkSession

from fieldsky.operators import (
    climatology,
    drought,
    evapotranspiration,
    extremes,
    plantings,
    rainfall,
    sketches,
    soil,
    spells,
    storms,
    summaries,
)
from fieldsky.queries import marts
from fieldsky.queries.common import station_days
from fieldsky.sources.dataset import Dataset


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate observations by station and UTC hour, regardless of the logging interval."""
    return summaries.hourly_summary(Dataset(spark, folder).observations())


def hourly_et0(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reference evapotranspiration per station and hour."""
    return evapotranspiration.hourly_et0(hourly_summary(spark, folder))


def daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily temperature and rainfall anomalies relative to each station's normals."""
    return climatology.daily_anomalies(station_days(spark, folder))


def annual_climate_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Count frost, hot and heavy-rain days per station and year."""
    return summaries.annual_climate_indices(station_days(spark, folder))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Compute wind frequency and speed per station and direction sector."""
    return summaries.wind_rose(Dataset(spark, folder).observations())


def extremes_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Count extreme events by category and equipment era."""
    observations = Dataset(spark, folder).observations()
    return extremes.extremes_by_era(
        extremes.extreme_events(observations, station_days(spark, folder)), observations
    )


def rain_intensity_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum rolling 1, 6, 24 and 72-hour rainfall per station and year."""
    return rainfall.rain_intensity_maxima(Dataset(spark, folder).observations())


def rain_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rainfall return levels per station and duration for return periods of 2 to 100 years."""
    return rainfall.rain_return_levels(Dataset(spark, folder).observations())


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of five or more consecutive dry days."""
    return spells.dry_spells(station_days(spark, folder))


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of three or more consecutive days that are unusually hot for the station and month."""
    return spells.heat_waves(station_days(spark, folder))


def storm_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster heavy-rain days into storm systems across neighbouring stations and consecutive dates."""
    return storms.storm_systems(
        station_days(spark, folder), Dataset(spark, folder).stations()
    )


def drought_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive drought months, with their duration and severity."""
    return drought.drought_episodes(drought.drought_index(station_days(spark, folder)))


def regional_drought_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of stations in drought per region and month."""
    drought_index_df = drought.drought_index(station_days(spark, folder))
    return drought.regional_drought_share(
        drought_index_df, Dataset(spark, folder).stations()
    )


def spi_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standardised precipitation index (SPI) from fitted gamma distributions."""
    return drought.spi_gamma(marts.trailing_precip(spark, folder))


def soil_water_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate soil water storage, runoff and unmet demand over each station's full history."""
    return soil.soil_water_bucket(marts.water_balance(spark, folder))


def gdd_since_planting(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accumulated growing degree days and the maturity date for each planting."""
    data = Dataset(spark, folder)
    return plantings.gdd_since_planting(
        data.plantings(), data.crops(), station_days(spark, folder)
    )


def crop_water_requirement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seasonal water requirement, rainfall and shortfall for each planting."""
    data = Dataset(spark, folder)
    return plantings.crop_water_requirement(
        data.plantings(), data.crops(), marts.water_balance(spark, folder)
    )


def irrigation_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the required irrigation dates and amounts for each planting."""
    data = Dataset(spark, folder)
    return plantings.irrigation_schedule(
        data.plantings(), data.crops(), marts.water_balance(spark, folder)
    )


def sowing_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the water shortfall and probability of reaching maturity per station, crop and sowing date."""
    return plantings.sowing_calendar(
        Dataset(spark, folder).crops(), station_days(spark, folder)
    )


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles per measure and calendar month, for reviewing the valid ranges."""
    return sketches.measure_quantiles(Dataset(spark, folder).observations())


def approx_regional_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate day-of-year normals per region."""
    return sketches.regional_climatology(
        station_days(spark, folder), Dataset(spark, folder).stations()
    )


def approx_coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct station-days and readings per region and year, with totals."""
    data = Dataset(spark, folder)
    return sketches.coverage_counts(data.observations(), data.stations())
