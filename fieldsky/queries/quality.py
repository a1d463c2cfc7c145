"""Queries for sensor fault detection and data quality checks on the archive and marts."""

from pyspark.sql import DataFrame, SparkSession

from fieldsky.layouts import EQUIPMENT_ERAS
from fieldsky.operators import checks, neighbours, sensors
from fieldsky.plans import verify
from fieldsky.plans.marts import CROPS, SILVER, Marts
from fieldsky.queries.common import station_days
from fieldsky.schema import MEASURES
from fieldsky.sources.dataset import Dataset


def _build_marts(spark: SparkSession, folder: str) -> Marts:
    dataset = Dataset(spark, folder)
    return Marts(
        {SILVER: dataset.observations, CROPS: dataset.crops}
    ).with_days_computed_once()


def schema_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared data quality checks on the archive and the six marts, and return one result per check."""
    return checks.run_checks(_build_marts(spark, folder), verify.DECLARED_TESTS)


def mart_spot_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return selected per-station metrics from each mart for manual verification of a build."""
    return verify.spot_checks(_build_marts(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations with a null timestamp or equipment era."""
    invalid_df = checks.find_null_rows(
        Dataset(spark, folder).observations(), ["recorded_at", "equipment_era"]
    )
    return invalid_df.select("column_name", "station_id", "recorded_at", "source_url")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate (station, timestamp) keys, distinguishing exact duplicates from conflicting values."""
    return checks.find_duplicate_keys(
        Dataset(spark, folder).observations(), ["station_id", "recorded_at"], MEASURES
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's ``equipment_era`` values that are not in ``EQUIPMENT_ERAS``."""
    observations = Dataset(spark, folder).observations()
    return checks.find_unaccepted_values(
        observations, "equipment_era", EQUIPMENT_ERAS, within=["station_id"]
    )


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each station's time series and count the missing readings in each gap."""
    dataset = Dataset(spark, folder)
    return sensors.observation_gaps(dataset.observations(), dataset.stations())


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly data coverage per station and measure, including months with no data."""
    return sensors.sensor_coverage(Dataset(spark, folder).observations())


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive identical values from a temperature, humidity or wind sensor."""
    return sensors.stuck_sensor_runs(Dataset(spark, folder).observations())


def temperature_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find isolated temperature readings that deviate sharply from both the previous and next readings."""
    return sensors.temperature_spikes(Dataset(spark, folder).observations())


def neighbor_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily mean temperatures from the nearest stations for comparison and to impute missing values."""
    return neighbours.neighbor_gap_fill(
        station_days(spark, folder), Dataset(spark, folder).stations()
    )
