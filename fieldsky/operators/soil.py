"""A bucket model of soil water."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.numeric import clamp_non_negative, clamp


def soil_water_bucket(balance: DataFrame, capacity_mm: float = 100.0) -> DataFrame:
    """Simulate daily soil water storage per station, starting full. Overflow is runoff; deficit is unmet demand.

    A null balance is treated as 0, and storage is carried forward across gaps.

    Each day depends on the previous one, but no task needs a station's full daily history. A year maps an
    initial storage ``s`` to ``s`` plus the year's net balance, clamped between the final storages reached when
    starting empty and starting full. Folding these three values per year gives each year's initial storage,
    so the years can be computed in parallel.
    """
    empty = F.lit(0.0)
    full = F.lit(float(capacity_mm))

    def apply_day(storage: Column, day: Column) -> Column:
        return clamp(storage + day["change"], empty, full)

    def apply_year(storage: Column, year: Column) -> Column:
        return clamp(storage + year["change"], year["from_empty"], year["from_full"])

    change = F.coalesce("water_balance_mm", empty)
    yearly = balance.groupBy("station_id", F.year("obs_date").alias("obs_year")).agg(
        F.sort_array(
            F.collect_list(F.struct("obs_date", change.alias("change")))
        ).alias("days"),
        F.sum(change).alias("change"),
    )
    year_summary = F.struct(
        "change",
        F.aggregate("days", empty, apply_day).alias("from_empty"),
        F.aggregate("days", full, apply_day).alias("from_full"),
    )
    prior_years_window = (
        Window.partitionBy("station_id")
        .orderBy("obs_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_storage = F.aggregate(
        F.collect_list(year_summary).over(prior_years_window), full, apply_year
    )
    storage_levels = F.aggregate(
        "days",
        F.array("opening"),
        lambda acc, day: F.array_append(acc, apply_day(F.element_at(acc, -1), day)),
    )
    daily = (
        yearly.withColumn("opening", initial_storage)
        .withColumn("level", F.slice(storage_levels, 1, F.size("days")))
        .select("station_id", F.inline(F.arrays_zip("days", "level")))
    )
    unclamped_storage = F.col("level") + F.col("days.change")
    return daily.select(
        "station_id",
        "days.obs_date",
        clamp(unclamped_storage, empty, full).alias("storage_mm"),
        clamp_non_negative(unclamped_storage - full).alias("runoff_mm"),
        clamp_non_negative(empty - unclamped_storage).alias("unmet_mm"),
    )
