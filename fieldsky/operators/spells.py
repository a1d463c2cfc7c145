"""Detect dry spells and heat waves. A missing day or a null value ends a run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.numeric import EPSILON, round_for_comparison
from fieldsky.operators.relational import with_run_id
from fieldsky.operators.summaries import WET_DAY_MM


def _find_spells(days: DataFrame, min_days: int, *extra_aggs: Column) -> DataFrame:
    return (
        with_run_id(days, ["station_id"], F.unix_date("obs_date"))
        .groupBy("station_id", "run_id")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_days"),
            *extra_aggs,
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run_id")
    )


def dry_spells(
    daily: DataFrame, min_days: int = 5, wet_mm: float = WET_DAY_MM
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with less than ``wet_mm`` of rain each.

    ``ended_by_rain`` is false when the spell is cut off by a gap or by the end of the data.
    """
    next_obs_date = F.lead("obs_date").over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    dry_days = (
        daily.filter(F.col("chuva_mm_sum").isNotNull())
        .withColumn(
            "tomorrow_known", next_obs_date.eqNullSafe(F.date_add("obs_date", 1))
        )
        .filter(round_for_comparison(F.col("chuva_mm_sum")) < wet_mm)
    )
    return _find_spells(
        dry_days,
        min_days,
        F.max_by("tomorrow_known", "obs_date").alias("ended_by_rain"),
    )


def heat_waves(daily: DataFrame, min_days: int = 3, quantile: float = 0.9) -> DataFrame:
    """Find runs of at least ``min_days`` days whose maximum exceeds the station's ``quantile`` for that month."""
    threshold = F.percentile("tar_max", quantile).over(
        Window.partitionBy("station_id", F.month("obs_date"))
    )
    hot_days = (
        daily.filter(F.col("tar_max").isNotNull())
        # Repartition by station so the thresholds, run detection and aggregation share one shuffle.
        .repartition("station_id")
        .withColumn("excess", F.col("tar_max") - threshold)
        .filter(F.col("excess") > EPSILON)
    )
    return _find_spells(
        hot_days,
        min_days,
        F.max("tar_max").alias("peak_c"),
        F.sum("excess").alias("excess_degree_days"),
    )
