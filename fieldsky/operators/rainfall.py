"""Rainfall intensity over rolling windows, and its return levels."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.clock import (
    SECONDS_PER_HOUR,
    STATION_TIMEZONE,
    epoch_micros,
    local_date,
    local_year,
)
from fieldsky.functions.numeric import round_for_comparison
from fieldsky.operators.relational import explode_records
from fieldsky.operators.slices import with_overlapping_slices

DURATION_HOURS = (1, 6, 24, 72)
RETURN_YEARS = (2, 5, 10, 25, 50, 100)
_DURATIONS_PER_SLICE = 8
_EULER_GAMMA = 0.5772156649
_MIN_SPREAD_MM = 1e-6


def _select_peak_candidates(observations: DataFrame, timezone: str) -> DataFrame:
    """Return the timestamps at which an annual maximum can first occur, with their rainfall.

    A rolling total never increases at a dry reading, so only the first dry reading of each year is needed.
    Partial aggregation collapses the dry readings into that one row before the shuffle.
    """
    rain = F.col("chuva_mm")
    return (
        observations.filter(rain.isNotNull())
        .groupBy(
            "station_id",
            local_year("recorded_at", timezone).alias("obs_year"),
            F.when(rain > 0, F.col("recorded_at")).alias("wet_at"),
        )
        .agg(F.min("recorded_at").alias("recorded_at"), F.sum(rain).alias("chuva_mm"))
        .drop("wet_at")
    )


def rain_intensity_maxima(
    observations: DataFrame,
    durations: Sequence[int] = DURATION_HOURS,
    timezone: str = STATION_TIMEZONE,
) -> DataFrame:
    """Return the maximum rolling rainfall and its earliest end time per station, local year and duration in hours.

    A window is assigned to the year in which it ends and may start in the previous year. Each total is the
    difference of two cumulative sums, so its cost does not grow with the duration.
    """
    lookback_seconds = max(durations) * SECONDS_PER_HOUR
    sliced = with_overlapping_slices(
        _select_peak_candidates(observations, timezone),
        lookback_seconds * _DURATIONS_PER_SLICE,
        before=lookback_seconds,
    )
    slice_window = Window.partitionBy("station_id", "slice").orderBy("micros")

    def cumulative_rain(hours_ago: int) -> Column:
        frame = slice_window.rangeBetween(
            Window.unboundedPreceding, -hours_ago * SECONDS_PER_HOUR * 1_000_000
        )
        return F.coalesce(F.sum("chuva_mm").over(frame), F.lit(0.0))

    cumulative_sums = sliced.withColumn(
        "micros", epoch_micros("recorded_at")
    ).withColumns(
        {
            f"until_{hours_ago}": cumulative_rain(hours_ago)
            for hours_ago in (0, *durations)
        }
    )
    rolling_totals = cumulative_sums.filter("at_home").select(
        "station_id",
        "obs_year",
        "recorded_at",
        explode_records(
            {"duration_hours": d, "rain_mm": F.col("until_0") - F.col(f"until_{d}")}
            for d in durations
        ),
    )
    first_peak = F.min(F.struct(-round_for_comparison(F.col("rain_mm")), "recorded_at"))
    return rolling_totals.groupBy("station_id", "obs_year", "duration_hours").agg(
        round_for_comparison(F.max("rain_mm"), 9).alias("max_rain_mm"),
        first_peak["recorded_at"].alias("ended_at"),
    )


def rain_return_levels(
    observations: DataFrame,
    durations: Sequence[int] = DURATION_HOURS,
    return_years: Sequence[int] = RETURN_YEARS,
    min_years: int = 5,
    timezone: str = STATION_TIMEZONE,
) -> DataFrame:
    """Estimate the rainfall exceeded on average once per return period, for each station and duration.

    Fits a Gumbel distribution to at least ``min_years`` annual maxima by the method of moments. Incomplete years
    are included and bias the levels low; ``mean_days``, the days per year with a rain value, reports completeness.
    """
    join_keys = ["station_id", "obs_year"]
    coverage = (
        observations.filter(F.col("chuva_mm").isNotNull())
        .select("station_id", local_date("recorded_at", timezone).alias("obs_date"))
        .groupBy("station_id", F.year("obs_date").alias("obs_year"))
        .agg(F.count_distinct("obs_date").alias("days"))
    )
    stddev = F.stddev_samp("max_rain_mm")
    scale = F.when(stddev >= _MIN_SPREAD_MM, stddev * math.sqrt(6) / math.pi).otherwise(
        0.0
    )
    depth = F.col("location_mm") - F.col("scale_mm") * F.log(
        -F.log(1 - 1 / F.col("return_years"))
    )
    return (
        rain_intensity_maxima(observations, durations, timezone)
        .join(coverage, join_keys)
        .groupBy("station_id", "duration_hours")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("days").alias("mean_days"),
            (F.avg("max_rain_mm") - _EULER_GAMMA * scale).alias("location_mm"),
            scale.alias("scale_mm"),
        )
        .filter(F.col("n_years") >= min_years)
        .withColumn("return_years", F.explode(F.lit(list(return_years))))
        .select(
            *(
                "station_id",
                "duration_hours",
                "return_years",
                "n_years",
                "mean_days",
                "location_mm",
                "scale_mm",
            ),
            depth.alias("depth_mm"),
            (depth / F.col("duration_hours")).alias("intensity_mm_h"),
        )
    )
