"""Validation, deduplication and upsert logic for logger messages, shared by the batch and streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE, hours, local_year
from fieldsky.layouts import ERA3
from fieldsky.operators.conform import mask_out_of_range
from fieldsky.operators.relational import top_n_per_key, fits_broadcast, union_by_name
from fieldsky.schema import FEED_MEASURES, MEASURES, OBSERVATION_COLUMNS

LATE_AFTER_HOURS = 48
READING_KEY = ["station_id", "recorded_at"]

YearReader = Callable[[list[int]], DataFrame]


def message_rejection_reason() -> Column:
    """Return a message's rejection reason (``invalid``, ``future`` or ``late``), or null if it is accepted."""
    recorded_at = F.col("recorded_at")
    received_at = F.col("received_at")
    return (
        F.when(F.col("station_id").isNull() | recorded_at.isNull(), "invalid")
        .when(recorded_at > received_at, "future")
        .when(received_at - recorded_at > hours(LATE_AFTER_HOURS), "late")
    )


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Keep messages with a station ID and a non-future timestamp, even late ones, and mask out-of-range values."""
    return mask_out_of_range(
        feed.filter(
            F.col("station_id").isNotNull()
            & (F.col("recorded_at") <= F.col("received_at"))
        )
    )


def get_latest_corrections(messages: DataFrame) -> DataFrame:
    """Return the most recently received message for each station and timestamp."""
    return top_n_per_key(
        messages, READING_KEY, [F.desc("received_at"), F.desc("message_id")], 1
    ).drop("rank")


def feed_to_observations(feed: DataFrame) -> DataFrame:
    """Convert the latest valid message per reading key to the silver schema, plus ``received_at`` and ``message_id``."""
    missing_measures = dict.fromkeys(
        MEASURES[len(FEED_MEASURES) :], F.lit(None).cast("double")
    )
    metadata_columns = {
        "equipment_era": F.lit(ERA3.equipment_era),
        "source_url": F.lit(None).cast("string"),
    }
    latest = get_latest_corrections(filter_valid_messages(feed)).withColumns(
        {**missing_measures, **metadata_columns}
    )
    return latest.select(*OBSERVATION_COLUMNS, "received_at", "message_id")


def exclude_corrected(
    observations: DataFrame,
    corrections: DataFrame,
    timezone: str = STATION_TIMEZONE,
    read_years: YearReader | None = None,
) -> DataFrame:
    """Return the observations that have no correction for their station and timestamp.

    If the corrections are too large to broadcast, only observations in the affected local years are shuffled.
    Selecting them takes a second full scan, unless ``read_years`` is given to read a subset covering those years.
    """
    corrected_keys = corrections.select(*READING_KEY)
    if fits_broadcast(corrected_keys):
        return observations.join(F.broadcast(corrected_keys), READING_KEY, "left_anti")
    year = local_year("recorded_at", timezone)
    years = [row[0] for row in corrected_keys.select(year).distinct().collect()]
    is_affected = year.isin(years)
    candidates = read_years(years) if read_years else observations
    return union_by_name(
        [
            observations.filter(~is_affected),
            candidates.filter(is_affected).join(
                corrected_keys, READING_KEY, "left_anti"
            ),
        ]
    )


def apply_corrections(
    observations: DataFrame,
    corrections: DataFrame,
    timezone: str = STATION_TIMEZONE,
    read_years: YearReader | None = None,
) -> DataFrame:
    """Upsert corrections into the observations, replacing all rows with the same station and timestamp."""
    return union_by_name(
        [
            exclude_corrected(observations, corrections, timezone, read_years),
            corrections,
        ]
    )
