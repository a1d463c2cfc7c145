"""Detect and correct breakpoints in temperature series caused by sensor replacements and station moves.

Neighbouring stations share weather and climate, so their difference series is stable unless one of the two
changed. A break is attributed to the station that shows it against more of its other neighbours (pairwise
homogenization, Menne and Williams 2009); without a third station, it is attributed to neither. Real trends
are common to all stations and are preserved.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.operators.neighbours import with_nearest_donors
from fieldsky.operators.relational import union_by_name
from fieldsky.session import checkpoint

# Converts the median absolute month-to-month change to the standard deviation of a single month.
_MEDIAN_CHANGE_TO_SIGMA = 1.4826 / math.sqrt(2)
_SENSOR_NOISE_C = 0.02


@dataclass(frozen=True)
class BreakDetectionConfig:
    """Neighbour selection settings and break detection thresholds. Only months with data are counted.

    Breaks less than ``window_months`` apart are reported as one.
    """

    neighbours: int = 5
    max_km: float = 100.0
    min_days_per_month: int = 2
    window_months: int = 24
    min_months: int = 12
    min_step_c: float = 0.3
    min_score: float = 6.0


def _monthly_differences(
    daily: DataFrame, stations: DataFrame, config: BreakDetectionConfig
) -> DataFrame:
    """Return the median same-day difference per station, neighbour and month, robust to spikes and partial days."""
    values = daily.select(
        "station_id", F.col("obs_date").alias("period"), F.col("tar_avg").alias("value")
    ).dropna()
    return (
        with_nearest_donors(values, stations, config.neighbours, config.max_km)
        .withColumn("donor", F.explode("donors"))
        .groupBy(
            "station_id",
            "donor.donor_id",
            F.trunc("period", "month").alias("break_month"),
        )
        .agg(
            F.median(F.col("value") - F.col("donor.value")).alias("difference"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= config.min_days_per_month)
    )


def _compute_pair_shifts(
    differences: DataFrame, config: BreakDetectionConfig
) -> DataFrame:
    """Compute the shift in each pair's difference between the window before each month and the one starting at it.

    ``shift`` compares medians, so it is robust to a few outlier months. ``score`` compares means, in units of
    their standard error, and peaks sharply at the month of a break.
    """
    by_pair = Window.partitionBy("station_id", "donor_id")
    by_month = by_pair.orderBy("break_month")
    before = by_month.rowsBetween(-config.window_months, -1)
    after = by_month.rowsBetween(0, config.window_months - 1)
    mean = F.avg("difference")
    median = F.percentile("difference", 0.5)
    sigma = F.greatest(
        F.median("change").over(by_pair) * _MEDIAN_CHANGE_TO_SIGMA,
        F.lit(_SENSOR_NOISE_C),
    )
    return (
        differences.withColumns(
            {
                "change": F.abs(
                    F.col("difference") - F.lag("difference").over(by_month)
                ),
                "shift": median.over(after) - median.over(before),
                "mean_shift": mean.over(after) - mean.over(before),
                "n_before": F.count("*").over(before),
                "n_after": F.count("*").over(after),
            }
        )
        .withColumn("sigma", sigma)
        .filter(F.least("n_before", "n_after") >= config.min_months)
        .withColumn(
            "score", F.expr("mean_shift / (sigma * sqrt(1 / n_before + 1 / n_after))")
        )
    )


def _flag_break_evidence(shifts: DataFrame, config: BreakDetectionConfig) -> DataFrame:
    """Flag pairs with a negligible shift (``steady``) and pairs whose break is attributed to the station (``witness``).

    Attribution requires a significant shift (``clear``) and a higher ``guilt`` for the station than for the
    neighbour. ``guilt`` is the fraction of a station's pairs with a significant shift, with ties broken by count.
    """
    by_station_month = Window.partitionBy("station_id", "break_month")
    is_steady = F.abs("shift") < config.min_step_c
    is_significant = F.col("clear")
    pairs = checkpoint(
        shifts.withColumns(
            {
                "steady": is_steady,
                "clear": ~is_steady & (F.abs("score") >= config.min_score),
            }
        ).withColumn(
            "guilt",
            F.array(
                F.avg(is_significant.cast("int")).over(by_station_month),
                F.count_if(is_significant).over(by_station_month),
            ),
        )
    )
    donor_scores = (
        pairs.filter(is_significant)
        .selectExpr("station_id AS donor_id", "break_month", "guilt AS donor_guilt")
        .distinct()
    )
    return pairs.join(donor_scores, ["donor_id", "break_month"], "left").withColumn(
        "witness",
        is_significant & F.coalesce(F.col("guilt") > F.col("donor_guilt"), F.lit(True)),
    )


def detect_temperature_breaks(
    daily: DataFrame,
    stations: DataFrame,
    config: BreakDetectionConfig = BreakDetectionConfig(),
) -> DataFrame:
    """Return one row per break with the first month at the new level, the step size and supporting neighbour count."""
    differences = _monthly_differences(daily, stations, config).repartition(
        "station_id"
    )
    supports_break = F.col("witness")
    is_upward = F.col("shift") > 0
    by_station = Window.partitionBy("station_id")
    candidates = (
        _flag_break_evidence(_compute_pair_shifts(differences, config), config)
        .groupBy("station_id", "break_month")
        .agg(
            F.median(F.when(supports_break, F.col("shift"))).alias("step_c"),
            F.abs(F.median(F.when(supports_break, F.col("score")))).alias("score"),
            F.abs(F.median("mean_shift")).alias("sharpness"),
            F.greatest(
                F.count_if(supports_break & is_upward),
                F.count_if(supports_break & ~is_upward),
            ).alias("n_witnesses"),
            F.count_if("steady").alias("n_steady"),
            F.count("*").alias("n_neighbours"),
        )
        .withColumn("month_no", F.row_number().over(by_station.orderBy("break_month")))
        .filter(F.col("n_witnesses") > F.col("n_steady"))
    )
    radius = config.window_months - 1
    peak_window = by_station.orderBy("month_no").rangeBetween(-radius, radius)
    peak_month = F.max(F.struct("sharpness", "break_month")).over(peak_window)[
        "break_month"
    ]
    peaks = candidates.withColumn("is_peak", F.col("break_month") == peak_month).filter(
        "is_peak"
    )
    return peaks.select(
        "station_id", "break_month", "step_c", "score", "n_witnesses", "n_neighbours"
    )


def homogenize_temperature(
    daily: DataFrame,
    stations: DataFrame,
    config: BreakDetectionConfig = BreakDetectionConfig(),
) -> DataFrame:
    """Return each station-day's mean temperature, both raw and adjusted to the level of the station's latest segment.

    ``segment_no`` numbers a station's segments between breaks, starting at 1. A station without enough
    neighbours has a single segment and is not adjusted.
    """
    daily_temps = checkpoint(daily.select("station_id", "obs_date", "tar_avg"))
    breaks = detect_temperature_breaks(daily_temps, stations, config).selectExpr(
        "station_id", "break_month AS obs_date", "step_c"
    )
    by_date = Window.partitionBy("station_id").orderBy(
        "obs_date", F.col("step_c").isNull()
    )
    running_window = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step = F.coalesce("step_c", F.lit(0.0))
    return (
        union_by_name([daily_temps, breaks])
        .withColumns(
            {
                "segment_no": (F.count("step_c").over(running_window) + 1).cast("int"),
                "adjustment_c": F.sum(step).over(full_window)
                - F.sum(step).over(running_window),
            }
        )
        .filter(F.col("step_c").isNull())
        .withColumn("tar_homogenized", F.col("tar_avg") + F.col("adjustment_c"))
        .drop("step_c")
    )
