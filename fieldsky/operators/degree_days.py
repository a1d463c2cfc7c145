"""Daily and cumulative growing degree days (GDD) per crop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fieldsky.functions.numeric import clamp_non_negative
from fieldsky.operators.relational import join_lookup

# Maximum number of crops to inline in the query plan as literals.
INLINE_CROPS = 32


def midrange_temperature() -> Column:
    """Return the mean of a daily summary row's maximum and minimum temperature."""
    return (F.col("tar_max") + F.col("tar_min")) / 2


def degree_days(temperature_c: Column, base_c: Column | float) -> Column:
    """Return the degrees above a crop's base temperature, floored at zero and with no upper cap."""
    return clamp_non_negative(temperature_c - base_c)


def _year_to_date_sum(value: Column, *keys: str) -> Column:
    year_window = Window.partitionBy("station_id", "obs_year", *keys).orderBy(
        "obs_date"
    )
    return F.sum(value).over(
        year_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _accumulate_gdd_wide(days: DataFrame, crops: Sequence[Row]) -> DataFrame:
    """Compute all crops' running totals in one array, so that the shuffle and sort happen before the explode."""
    crop_names, base_temps = map(list, zip(*crops))
    running_totals = F.array(
        *[
            _year_to_date_sum(degree_days(F.col("t_mean_c"), base_temp))
            for base_temp in base_temps
        ]
    )
    return (
        days.withColumn("totals", running_totals)
        .select("*", F.posexplode("totals").alias("index", "gdd_cumulative_year"))
        .withColumns(
            {
                "crop": F.get(F.lit(crop_names), "index"),
                "base_temp_c": F.get(F.lit(base_temps), "index"),
            }
        )
    )


def cross_join_crops(days: DataFrame, crops: DataFrame) -> DataFrame:
    """Cross join days with crops by hashing crops into buckets, replicating days per bucket and joining on it."""
    num_buckets = crops.count() // INLINE_CROPS + 1
    bucketed_crops_df = crops.withColumn(
        "bundle", F.pmod(F.hash("crop"), F.lit(num_buckets))
    )
    replicated_days_df = days.withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return join_lookup(replicated_days_df, bucketed_crops_df, ["bundle"], "inner").drop(
        "bundle"
    )


def _accumulate_gdd_long(days: DataFrame, crops: DataFrame) -> DataFrame:
    running_total = _year_to_date_sum(
        degree_days(F.col("t_mean_c"), F.col("base_temp_c")), "crop"
    )
    return cross_join_crops(days, crops).withColumn(
        "gdd_cumulative_year", running_total
    )


def growing_degree_days(daily_df: DataFrame, crops: DataFrame) -> DataFrame:
    """Compute degree days per station, day and crop, with a running total within each calendar year.

    Days with no temperature are dropped rather than counted as zero.
    """
    days = daily_df.select(
        "station_id",
        "obs_date",
        F.year("obs_date").alias("obs_year"),
        midrange_temperature().alias("t_mean_c"),
    ).filter(F.col("t_mean_c").isNotNull())
    crops = crops.select("crop", "base_temp_c")
    crop_rows = crops.limit(INLINE_CROPS + 1).collect()
    per_crop_df = (
        _accumulate_gdd_wide(days, crop_rows)
        if 0 < len(crop_rows) <= INLINE_CROPS
        else _accumulate_gdd_long(days, crops)
    )
    gdd = degree_days(F.col("t_mean_c"), F.col("base_temp_c")).alias("gdd_daily")
    return per_crop_df.select(
        "station_id", "obs_date", "crop", "base_temp_c", gdd, "gdd_cumulative_year"
    )
