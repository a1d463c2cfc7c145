"""Enrich data with station attributes. The data may reference stations missing from the stations table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.functions import geo
from fieldsky.operators.relational import join_lookup

UNKNOWN_REGION = "unknown"
DEFAULT_INTERVAL_MINUTES = 60


def with_region(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``region_name``, defaulting to "unknown" if the station has no region or is not listed."""
    joined = join_lookup(
        df, stations.select("station_id", "region_name"), ["station_id"]
    )
    return joined.fillna({"region_name": UNKNOWN_REGION})


def with_interval(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``interval_minutes``, defaulting to one hour if the station has no valid interval."""
    valid_intervals = stations.filter(F.col("interval_minutes") > 0).select(
        "station_id", "interval_minutes"
    )
    return join_lookup(df, valid_intervals, ["station_id"]).fillna(
        {"interval_minutes": DEFAULT_INTERVAL_MINUTES}
    )


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the ``station_id`` and ``position`` of each station with finite coordinates."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return stations.filter(geo.is_finite(latitude) & geo.is_finite(longitude)).select(
        "station_id", geo.position(latitude, longitude).alias("position")
    )
