"""Profile the full archive using mergeable sketches, whose size stays bounded as the row count grows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE, local_date
from fieldsky.operators.climatology import NORMAL_METRICS, NORMAL_QUANTILES
from fieldsky.operators.stations import with_region
from fieldsky.schema import MEASURES

PROFILE_QUANTILES = {"p01": 0.01, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _sketch_distributions(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    sketch_size: int,
) -> DataFrame:
    """Compute the exact count, range and mean, plus KLL sketch quantiles, per key and non-empty column ``name``.

    The rank error is below ``3 / sketch_size`` with 99% confidence.
    """

    def build_stats(name: str) -> Column:
        return F.expr(
            f"struct('{name}' AS name, count({name}) AS n_values, min({name}) AS min_value, max({name}) AS max_value, "
            f"avg({name}) AS mean_value, kll_sketch_agg_double({name}, {sketch_size:d}) AS sketch)"
        )

    return (
        df.groupBy(*keys)
        .agg(F.array(*map(build_stats, columns)).alias("columns"))
        .select(*keys, F.inline("columns"))
        .filter(F.col("n_values") > 0)
        .withColumns(
            {
                name: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
                for name, p in quantiles.items()
            }
        )
    )


def measure_quantiles(
    observations: DataFrame, sketch_size: int = 2048, timezone: str = STATION_TIMEZONE
) -> DataFrame:
    """Compute each measure's count, range and approximate quantiles per calendar month across all stations."""
    with_month = observations.withColumn(
        "month_no", F.month(local_date("recorded_at", timezone))
    )
    return _sketch_distributions(
        with_month, ["month_no"], MEASURES, PROFILE_QUANTILES, sketch_size
    ).select(
        F.col("name").alias("measure"),
        "month_no",
        "n_values",
        "min_value",
        "max_value",
        *PROFILE_QUANTILES,
    )


def regional_climatology(
    daily: DataFrame, stations: DataFrame, sketch_size: int = 1024
) -> DataFrame:
    """Compute day-of-year normals over each region's station-days, with exact means and approximate percentiles."""
    station_days = with_region(daily, stations).withColumn(
        "doy", F.dayofyear("obs_date").cast("short")
    )
    return _sketch_distributions(
        station_days,
        ["region_name", "doy"],
        NORMAL_METRICS,
        NORMAL_QUANTILES,
        sketch_size,
    ).select(
        "region_name",
        "doy",
        F.col("name").alias("figure"),
        "n_values",
        "mean_value",
        *NORMAL_QUANTILES,
    )


def coverage_counts(
    observations: DataFrame,
    stations: DataFrame,
    log2_entries: int = 14,
    timezone: str = STATION_TIMEZONE,
) -> DataFrame:
    """Count rows, distinct station-days and distinct readings at region-year, region and network grain.

    Distinct counts use theta sketches: exact up to ``2 ** log2_entries``, with a standard error of 0.8% above
    that at the default size. The rollup merges the yearly sketches, which avoids a second scan.
    """
    readings = observations.select(
        "station_id",
        "recorded_at",
        local_date("recorded_at", timezone).alias("obs_date"),
    )
    yearly_sketches = (
        with_region(readings, stations)
        .groupBy("region_name", F.year("obs_date").alias("obs_year"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg(
                F.xxhash64("station_id", "obs_date"), log2_entries
            ).alias("station_days"),
            F.theta_sketch_agg(
                F.xxhash64("station_id", "recorded_at"), log2_entries
            ).alias("readings"),
        )
    )
    grain = (
        F.when(F.grouping_id() == 0, "region_year")
        .when(F.grouping_id() == 1, "region")
        .otherwise("network")
    )
    totals = yearly_sketches.rollup("region_name", "obs_year").agg(
        grain.alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("station_days", log2_entries)).alias(
            "approx_station_days"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("readings", log2_entries)).alias(
            "approx_readings"
        ),
    )
    return totals.fillna({"region_name": "all", "obs_year": 0}).select(
        "grain",
        "region_name",
        "obs_year",
        "n_rows",
        "approx_station_days",
        "approx_readings",
    )
