"""Queries for the gold marts and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from fieldsky.operators import (
    degree_days,
    drought,
    evapotranspiration,
    extremes,
    summaries,
)
from fieldsky.plans.marts import CROPS, DAILY, TABLE, GoldLayer, find_mart
from fieldsky.queries.common import station_days
from fieldsky.session import new_scratch_path
from fieldsky.sources.dataset import Dataset


def _publish_and_read_mart(
    spark: SparkSession, folder: str, name: str, kind: str | None = None
) -> DataFrame:
    """Publish a mart to a new gold layer, register it as ``gold_<name>`` in Spark SQL, and return it."""
    dataset = Dataset(spark, folder)
    dependencies = find_mart(name).needs
    gold = GoldLayer(spark, new_scratch_path(spark, "gold"), dataset.observations)
    if CROPS in dependencies:
        gold.crops.overwrite(dataset.crops())
    if DAILY in dependencies:
        gold.publish(DAILY)
    gold.publish(name, kind)
    return gold.attach()[name]


def publish(
    spark: SparkSession, folder: str, mart: str = DAILY, kind: str = TABLE
) -> DataFrame:
    """Publish a mart as a view or table and return it. Defaults to the daily summary, partitioned by year."""
    return _publish_and_read_mart(spark, folder, mart, kind)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate temperature, humidity, wind, radiation, precipitation and pressure by station and local date."""
    return _publish_and_read_mart(spark, folder, DAILY)


def daily_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Compute climate normals for six daily metrics per station and day of year."""
    return _publish_and_read_mart(spark, folder, "daily_climatology")


def extreme_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten events per station in each of the six categories, materialized as a table."""
    return _publish_and_read_mart(spark, folder, "extreme_events")


def _get_extreme_events(
    spark: SparkSession, folder: str, category: extremes.ExtremeCategory
) -> DataFrame:
    dataset = Dataset(spark, folder)
    return extremes.extreme_events(
        dataset.observations(), station_days(spark, folder), categories=[category]
    )


def hottest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest daily maximum temperatures per station."""
    return _get_extreme_events(spark, folder, extremes.HOTTEST_DAY)


def coldest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest daily minimum temperatures per station."""
    return _get_extreme_events(spark, folder, extremes.COLDEST_DAY)


def wettest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest daily precipitation totals per station."""
    return _get_extreme_events(spark, folder, extremes.WETTEST_DAY)


def wettest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten readings with the highest precipitation per station."""
    return _get_extreme_events(spark, folder, extremes.WETTEST_HOUR)


def windiest_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten readings with the highest wind speed per station."""
    return _get_extreme_events(spark, folder, extremes.WINDIEST_HOUR)


def driest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest monthly precipitation totals per station, including incomplete months."""
    return _get_extreme_events(spark, folder, extremes.DRIEST_MONTH)


def gdd_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily growing degree days per station and crop."""
    gdd_df = degree_days.growing_degree_days(
        station_days(spark, folder), Dataset(spark, folder).crops()
    )
    return gdd_df.drop("gdd_cumulative_year")


def growing_degree_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute growing degree days per station, date and crop, with a running total per calendar year."""
    return _publish_and_read_mart(spark, folder, "growing_degree_days")


def et_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily inputs for the evapotranspiration and water balance calculations."""
    return evapotranspiration.et_inputs(station_days(spark, folder))


def psychrometrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily evapotranspiration inputs with their vapour pressure terms."""
    return evapotranspiration.psychrometrics(station_days(spark, folder))


def water_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily water balance: precipitation minus reference evapotranspiration."""
    return evapotranspiration.water_balance(station_days(spark, folder))


def et0(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily reference evapotranspiration without the precipitation and water balance columns."""
    return water_balance(spark, folder).drop("precip_mm", "water_balance_mm")


def reference_et(spark: SparkSession, folder: str) -> DataFrame:
    """Return reference evapotranspiration with the daily and rolling 30-day water balance."""
    return _publish_and_read_mart(spark, folder, "reference_et")


def monthly_precip(spark: SparkSession, folder: str) -> DataFrame:
    """Sum precipitation by station and month, and count the days contributing to each total."""
    return summaries.monthly_precip(station_days(spark, folder))


def trailing_precip(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling precipitation totals per station over windows of 1, 3, 6 and 12 observed months."""
    return drought.trailing_precip(monthly_precip(spark, folder))


def seasonal_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Compute z-scores of the rolling precipitation totals against the same calendar month across all years."""
    return drought.seasonal_zscore(trailing_precip(spark, folder))


def drought_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rolling precipitation totals with their z-scores and drought categories."""
    return _publish_and_read_mart(spark, folder, "drought_index")
