"""Extreme weather events per station, ranked by reading, day or month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE, local_date, start_of_day
from fieldsky.functions.numeric import case_when, round_for_comparison
from fieldsky.operators.relational import (
    top_n_per_key,
    join_lookup,
    explode_records,
    with_shuffle_hint,
    union_by_name,
    estimate_num_partitions,
)
from fieldsky.session import checkpoint

HIGHEST, LOWEST = 1, -1


@dataclass(frozen=True)
class ExtremeCategory:
    """A category that ranks a station's readings, days or months by the highest or lowest ``figure`` column value.

    Monthly values are the sum of the daily values.
    """

    name: str
    period: str
    figure: str
    unit: str
    sign: int = HIGHEST


HOTTEST_DAY = ExtremeCategory("hottest_day", "day", "tar_max", "C")
COLDEST_DAY = ExtremeCategory("coldest_day", "day", "tar_min", "C", LOWEST)
WETTEST_DAY = ExtremeCategory("wettest_day", "day", "chuva_mm_sum", "mm")
# Despite their names, these two rank individual readings, regardless of the logging interval.
WETTEST_HOUR = ExtremeCategory("wettest_hour", "reading", "chuva_mm", "mm")
WINDIEST_HOUR = ExtremeCategory("windiest_hour", "reading", "vvento_ms_avg", "m/s")
DRIEST_MONTH = ExtremeCategory("driest_month", "month", "chuva_mm_sum", "mm", LOWEST)

CATEGORIES = (
    HOTTEST_DAY,
    COLDEST_DAY,
    WETTEST_DAY,
    WETTEST_HOUR,
    WINDIEST_HOUR,
    DRIEST_MONTH,
)


def _rank_candidates(
    candidates: DataFrame, keys: Sequence[str], score: Column, top: int
) -> DataFrame:
    return top_n_per_key(
        candidates,
        keys,
        [round_for_comparison(score).desc_nulls_last(), "event_at"],
        top,
    )


def _top_readings(
    observations: DataFrame, category: ExtremeCategory, top: int
) -> DataFrame:
    """Rank one category's readings. A separate three-column pass sorts faster than unpivoting all categories."""
    candidates = observations.selectExpr(
        "station_id", "recorded_at AS event_at", f"{category.figure} AS value"
    )
    ranked = _rank_candidates(
        candidates, ["station_id"], F.col("value") * category.sign, top
    )
    return ranked.withColumns(
        {"category": F.lit(category.name), "unit": F.lit(category.unit)}
    )


def _top_periods(
    daily: DataFrame,
    categories: Sequence[ExtremeCategory],
    timezone: str,
    top: int,
    num_partitions: int,
) -> DataFrame:
    """Rank days and months in a single pass, since the daily summary may be a view over the whole silver table.

    Daily rows are small in the shuffle but are exploded after it, so ``num_partitions`` is set explicitly to stop
    Spark from coalescing the partitions by size.
    """
    period_start = {"day": F.col("obs_date"), "month": F.trunc("obs_date", "month")}
    values = explode_records(
        {
            "kind": index,
            "event_at": period_start[category.period],
            "value": F.col(category.figure),
        }
        for index, category in enumerate(categories)
    )
    candidates = (
        daily.repartition(num_partitions, "station_id")
        .select("station_id", values)
        .groupBy("station_id", "kind", "event_at")
        .agg(F.sum("value").alias("value"))
    )

    def get_category_attr(attribute: str) -> Column:
        return F.get(
            F.lit([getattr(category, attribute) for category in categories]), "kind"
        )

    return _rank_candidates(
        candidates,
        ["station_id", "kind"],
        F.col("value") * get_category_attr("sign"),
        top,
    ).withColumns(
        {
            "category": get_category_attr("name"),
            "unit": get_category_attr("unit"),
            "event_at": start_of_day("event_at", timezone),
        }
    )


def extreme_events(
    observations: DataFrame,
    daily: DataFrame,
    timezone: str = STATION_TIMEZONE,
    categories: Sequence[ExtremeCategory] = CATEGORIES,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` most extreme events per station and category.

    Values equal to six decimal places are tied, and the earlier event ranks first. Null values are kept but
    rank last. ``event_at`` is the reading's timestamp or the start of the local day or month.
    """
    ranked_dfs = [
        _top_readings(observations, c, top) for c in categories if c.period == "reading"
    ]
    if calendar_categories := [c for c in categories if c.period != "reading"]:
        # Estimate from the observations: they are cheaper to count than the daily rows and give an upper bound.
        ranked_dfs.append(
            _top_periods(
                daily,
                calendar_categories,
                timezone,
                top,
                estimate_num_partitions(observations),
            )
        )
    return union_by_name(
        df.select("station_id", "category", "rank", "event_at", "value", "unit")
        for df in ranked_dfs
    )


def extremes_by_era(
    events: DataFrame, observations: DataFrame, timezone: str = STATION_TIMEZONE
) -> DataFrame:
    """Count extreme events per category and equipment era, to show whether new sensors account for the extremes.

    An event's era is the minimum ``equipment_era`` among the station's observations for that reading, day or month.
    """
    period = case_when((F.col("category") == c.name, c.period) for c in CATEGORIES)
    valid_events = checkpoint(
        events.filter(F.col("value").isNotNull()).select(
            "station_id", "category", "rank", "event_at", period.alias("period")
        )
    )
    with_era = observations.filter(F.col("equipment_era").isNotNull())
    is_reading = F.col("period") == "reading"
    reading_matches = join_lookup(
        with_era.select(
            "station_id", F.col("recorded_at").alias("event_at"), "equipment_era"
        ),
        valid_events.filter(is_reading),
        ["station_id", "event_at"],
        "inner",
    )

    first_day = local_date("event_at", timezone)
    last_day = F.when(F.col("period") == "month", F.last_day(first_day)).otherwise(
        first_day
    )
    event_days = valid_events.filter(~is_reading).withColumn(
        "obs_date", F.explode(F.sequence(first_day, last_day))
    )
    daily_eras = with_era.select(
        "station_id",
        local_date("recorded_at", timezone).alias("obs_date"),
        "equipment_era",
    )
    day_matches = daily_eras.distinct().join(
        with_shuffle_hint(event_days), ["station_id", "obs_date"]
    )

    event_eras = (
        union_by_name([reading_matches, day_matches, valid_events])
        .groupBy("station_id", "category", "rank")
        .agg(
            F.coalesce(F.min("equipment_era"), F.lit("unknown")).alias("equipment_era")
        )
    )
    return event_eras.groupBy("category", "equipment_era").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("rank") == 1).alias("n_first"),
        F.count_distinct("station_id").alias("n_stations"),
    )
