"""Hourly, daily, monthly and annual aggregations of the observations.

Duplicate rows are included and nulls are ignored. A metric with no values is null, including rainfall totals.
Daily and coarser summaries use partial aggregation before the shuffle, so a station's shuffle size does not
grow with its reporting frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE, hour_start, local_date
from fieldsky.functions.numeric import round_for_comparison
from fieldsky.operators.relational import estimate_num_partitions

# Converts a mean flux in W/m² to a daily total in MJ/m².
MJ_PER_WATT_DAY = 0.0864

WET_DAY_MM = 1.0
HEAVY_RAIN_DAY_MM = 20.0
FROST_C = 0.0
TROPICAL_NIGHT_C = 20.0
HOT_DAY_C = 30.0

CALM_M_S = 0.5
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def daily_summary(
    observations: DataFrame, zone: str = STATION_TIMEZONE, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate observations by station and local date. All other marts depend on this summary.

    Radiation totals are extrapolated from the daily mean, regardless of coverage. Wind direction is an
    arithmetic mean, so 350 and 10 average to 180; use :func:`wind_rose` for the actual distribution.
    ``also`` lists additional aggregate expressions to compute in the same pass.
    """
    return observations.groupBy(
        "station_id", local_date("recorded_at", zone).alias("obs_date")
    ).agg(
        F.min("tar_avg").alias("tar_min"),
        F.avg("tar_avg").alias("tar_avg"),
        F.max("tar_avg").alias("tar_max"),
        F.min("ur_inst").alias("ur_min"),
        F.avg("ur_inst").alias("ur_avg"),
        F.max("ur_inst").alias("ur_max"),
        F.avg("vvento_ms_avg").alias("vvento_avg"),
        F.max("vvento_ms_avg").alias("vvento_max"),
        F.avg("dvento_g").alias("dvento_avg"),
        (F.avg("qg_avg") * MJ_PER_WATT_DAY).alias("qg_sum_mj_m2"),
        F.avg("par_avg").alias("par_avg"),
        (F.avg("rn_avg") * MJ_PER_WATT_DAY).alias("rn_sum_mj_m2"),
        F.sum("chuva_mm").alias("chuva_mm_sum"),
        F.avg("patm_kpa_avg").alias("patm_kpa_avg"),
        F.count("*").alias("obs_count"),
        *also,
    )


def hourly_summary(observations: DataFrame) -> DataFrame:
    """Aggregate observations by station and UTC hour, making loggers with different intervals comparable.

    There may be nearly as many groups as readings, so partial aggregation would hold a task's entire input in memory.
    The data is therefore first repartitioned by station and day into partitions of bounded size.
    """
    grouped = (
        observations.withColumns(
            {
                "hour_start": hour_start("recorded_at"),
                "day": F.col("recorded_at").cast("date"),
            }
        )
        .repartition(estimate_num_partitions(observations), "station_id", "day")
        .groupBy("station_id", "day", "hour_start")
    )
    hourly = grouped.agg(
        F.min("tar_avg").alias("tar_min"),
        F.avg("tar_avg").alias("tar_avg"),
        F.max("tar_avg").alias("tar_max"),
        F.avg("ur_inst").alias("ur_avg"),
        F.avg("vvento_ms_avg").alias("vvento_avg"),
        F.max("vvento_ms_avg").alias("vvento_max"),
        F.avg("qg_avg").alias("qg_avg"),
        F.avg("rn_avg").alias("rn_avg"),
        F.avg("patm_kpa_avg").alias("patm_kpa_avg"),
        F.sum("chuva_mm").alias("chuva_mm_sum"),
        F.count("*").alias("obs_count"),
    )
    return hourly.drop("day")


def monthly_precip(daily: DataFrame) -> DataFrame:
    """Sum rainfall by station and calendar month. Incomplete months are not extrapolated; day counts show coverage."""
    return daily.groupBy(
        "station_id", F.trunc("obs_date", "month").alias("obs_month")
    ).agg(
        F.sum("chuva_mm_sum").alias("precip_month_mm"),
        F.count("*").alias("days_observed"),
        F.count("chuva_mm_sum").alias("days_with_rain_value"),
    )


def annual_climate_indices(daily: DataFrame) -> DataFrame:
    """Count frost, heat and rain days by station and year, along with the number of days with non-null values."""
    min_temp = F.col("tar_min")
    max_temp = F.col("tar_max")
    rain = F.col("chuva_mm_sum")
    return daily.groupBy("station_id", F.year("obs_date").alias("obs_year")).agg(
        F.count(min_temp).alias("temp_days"),
        F.count(rain).alias("rain_days"),
        F.count_if(min_temp < FROST_C).alias("frost_days"),
        F.count_if(min_temp > TROPICAL_NIGHT_C).alias("tropical_nights"),
        F.count_if(max_temp > HOT_DAY_C).alias("hot_days"),
        F.count_if(round_for_comparison(rain) >= WET_DAY_MM).alias("wet_days"),
        F.count_if(round_for_comparison(rain) >= HEAVY_RAIN_DAY_MM).alias(
            "heavy_rain_days"
        ),
        F.avg(max_temp - min_temp).alias("mean_range_c"),
        F.sum(rain).alias("rain_total_mm"),
        F.max(rain).alias("max_day_rain_mm"),
    )


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute each station's share of readings and wind speeds by compass sector, with calm as a ninth sector."""
    speed = F.col("vvento_ms_avg")
    direction = F.col("dvento_g")
    sector_width = 360 / len(COMPASS_SECTORS)
    sector_index = (
        F.floor((direction + sector_width / 2) / sector_width) % len(COMPASS_SECTORS)
    ).cast("int")
    sector = F.when(speed < CALM_M_S, "calm").otherwise(
        F.get(F.lit(list(COMPASS_SECTORS)), sector_index)
    )
    sector_stats = (
        observations.filter(speed.isNotNull() & direction.isNotNull())
        .groupBy("station_id", sector.alias("sector"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(speed).alias("speed_mean"),
            F.max(speed).alias("speed_max"),
        )
    )
    share = F.col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy("station_id")
    )
    return sector_stats.select(
        "station_id",
        "sector",
        "n_readings",
        share.alias("share"),
        "speed_mean",
        "speed_max",
    )
