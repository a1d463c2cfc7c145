"""Build, read and update the silver table, which is partitioned by local year and sorted by timestamp."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import (
    to_zoned_datetime,
    local_date,
    local_year,
    timestamp_literal,
)
from fieldsky.operators.audit import rejected_rows
from fieldsky.operators.conform import Bronze, conform, filter_near_years
from fieldsky.operators.feed import (
    READING_KEY,
    YearReader,
    feed_to_observations,
    get_latest_corrections,
    apply_corrections,
    exclude_corrected,
)
from fieldsky.operators.quality_control import controlled_archive, withheld_values
from fieldsky.operators.relational import broadcast_if_small, union_by_name
from fieldsky.operators.summaries import daily_summary
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.plans.marts import DAILY, TABLE, GoldLayer
from fieldsky.schema import OBSERVATION_COLUMNS
from fieldsky.session import checkpoint


def with_obs_year(df: DataFrame, zone: str) -> DataFrame:
    """Add the ``obs_year`` partition column: the local year of ``recorded_at``."""
    return df.withColumn("obs_year", local_year("recorded_at", zone))


def _make_year_reader(bronze: Bronze, zone: str) -> YearReader:
    return lambda years: conform(filter_near_years(bronze, years), zone)


def rebuild(lake: Lakehouse, bronze: Bronze, strict: bool = False) -> None:
    """Fully rebuild silver from bronze, reapplying all merged logger messages as corrections.

    Bronze is already partitioned by year, so it needs no shuffle.
    """
    observations = conform(bronze, lake.zone, strict)
    if lake.merged_feed.exists():
        observations = apply_corrections(
            observations,
            lake.merged_feed.read(),
            lake.zone,
            _make_year_reader(bronze, lake.zone),
        )
    lake.silver.overwrite(with_obs_year(observations, lake.zone))


def sheet_rows(lake: Lakehouse, bronze: Bronze) -> DataFrame:
    """Conform bronze rows for writing to silver, excluding readings superseded by a merged logger message."""
    observations = conform(bronze, lake.zone)
    if lake.merged_feed.exists():
        observations = exclude_corrected(
            observations,
            lake.merged_feed.read(),
            lake.zone,
            _make_year_reader(bronze, lake.zone),
        )
    return with_obs_year(observations, lake.zone)


def quarantine(lake: Lakehouse, bronze: Bronze) -> None:
    """Overwrite the rejects table with the bronze rows that a rebuild rejects."""
    lake.rejects.overwrite(rejected_rows(bronze).hint("rebalance"))


def import_observations(lake: Lakehouse, observations: DataFrame) -> None:
    """Overwrite silver with typed observations. They may be in any order, so rebalance by year for even file sizes."""
    lake.silver.overwrite(
        with_obs_year(observations, lake.zone).hint("rebalance", "obs_year")
    )


def _filter_time_range(
    observations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    recorded_at = F.col("recorded_at")
    return observations.filter(
        (recorded_at >= timestamp_literal(start))
        & (recorded_at < timestamp_literal(end))
    )


def read_time_range(
    lake: Lakehouse, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Read observations from ``start`` (inclusive) to ``end`` (exclusive). Dates and naive datetimes are local time.

    Only the overlapping year partitions are read, and Parquet statistics skip out-of-range data within them.
    """
    start = to_zoned_datetime(start, lake.zone)
    end = to_zoned_datetime(end, lake.zone)
    inclusive_end = to_zoned_datetime(
        end.astimezone(UTC) - timedelta(microseconds=1), lake.zone
    )
    observations = lake.silver.read(range(start.year, inclusive_end.year + 1))
    return _filter_time_range(observations, start, end).select(*OBSERVATION_COLUMNS)


def replace_sources(lake: Lakehouse, reloaded: Bronze) -> None:
    """Replace the silver rows of each reloaded station and source URL, across all year partitions."""
    source_keys = checkpoint(
        union_by_name(
            df.select("station_id", "source_url") for df in reloaded.values()
        ).distinct()
    )
    lake.silver.replace_matching(sheet_rows(lake, reloaded), keys=source_keys)


def merge_feed(lake: Lakehouse, feed: DataFrame) -> DataFrame:
    """Upsert logger messages into silver. The latest message per station and timestamp replaces all matching rows.

    The latest messages are also stored in ``merged_feed``, so they survive rebuilds and cannot be overwritten by
    older, late-arriving messages. The daily summary is also refreshed if it is materialized. Returns the merged
    station and timestamp keys, each with its ``merge_action``: updated or inserted.
    """
    incoming = checkpoint(with_obs_year(feed_to_observations(feed), lake.zone))
    keys = incoming.select(*READING_KEY, "obs_year")
    years = [row.obs_year for row in keys.select("obs_year").distinct().collect()]
    corrections = incoming
    if lake.merged_feed.exists():
        existing_corrections = lake.merged_feed.read(years).join(
            broadcast_if_small(keys), READING_KEY, "left_semi"
        )
        corrections = checkpoint(
            get_latest_corrections(union_by_name([incoming, existing_corrections]))
        )

    silver_before = lake.silver.read(years)
    lake.merged_feed.replace_matching(corrections, keys)
    lake.silver.replace_matching(corrections, keys)
    if lake.gold.published().get(DAILY) == TABLE:
        refresh_daily_summary(lake.gold, lake.silver.read(years), corrections)

    existing_keys = (
        silver_before.join(broadcast_if_small(keys), READING_KEY, "left_semi")
        .select(*READING_KEY)
        .distinct()
    )
    actions = keys.join(
        existing_keys.withColumn("merge_action", F.lit("updated")), READING_KEY, "left"
    )
    return actions.fillna({"merge_action": "inserted"}).drop("obs_year")


def refresh_daily_summary(
    gold: GoldLayer, observations: DataFrame, changed: DataFrame
) -> DataFrame:
    """Recompute the stored daily summary for the station-days of the ``changed`` readings, and return those days.

    Each day is fully recomputed from ``observations``, which must already include the change, because a correction
    can lower a maximum. Only the date range of the affected days is scanned.
    """
    obs_date = local_date("recorded_at", gold.zone).alias("obs_date")
    affected_days = checkpoint(
        changed.select("station_id", obs_date)
        .distinct()
        .withColumn("obs_year", F.year("obs_date"))
    )
    min_date, max_date = affected_days.agg(F.min("obs_date"), F.max("obs_date")).first()
    if min_date is not None:
        readings_in_range = _filter_time_range(
            observations,
            to_zoned_datetime(min_date, gold.zone),
            to_zoned_datetime(max_date + timedelta(days=1), gold.zone),
        )
        affected_readings = readings_in_range.select("*", obs_date).join(
            broadcast_if_small(affected_days), ["station_id", "obs_date"], "left_semi"
        )
        updated_summary = daily_summary(affected_readings, gold.zone).withColumn(
            "obs_year", F.year("obs_date")
        )
        gold.table(DAILY).replace_matching(updated_summary, keys=affected_days)
    return affected_days.drop("obs_year")


def publish_quality_controlled(
    lake: Lakehouse, observations: DataFrame | None = None
) -> DataFrame:
    """Store and return the quality-controlled archive of silver, or of the given observations.

    The values that it withholds go to ``silver/withheld_values``. Both tables are replaced; silver is not changed.
    """
    observations = lake.silver.read() if observations is None else observations
    archive = lake.table("silver/controlled_archive", partition_by="obs_year")
    archive.overwrite(with_obs_year(controlled_archive(observations), lake.zone))
    lake.table("silver/withheld_values").overwrite(
        withheld_values(observations, archive.read())
    )
    return archive.read().drop("obs_year")
