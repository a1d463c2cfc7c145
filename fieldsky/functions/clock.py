"""Conversions between UTC instants and the stations' local wall-clock time.

Instants are TIMESTAMP_NTZ values in UTC, and nothing here depends on the session time zone. Offsets
come from ``from_utc_timestamp``, which resolves the zone once per task; ``convert_timezone`` parses both
zone names for every row and is several times slower.
"""

from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_TIMEZONE = "America/Sao_Paulo"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _add_seconds(timestamp: Column | str, seconds: Column) -> Column:
    return _to_column(timestamp) + F.expr("INTERVAL 1 SECOND") * seconds


def _local_seconds(seconds: Column, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def _utc_offset(seconds: Column, zone: str) -> Column:
    return _local_seconds(seconds, zone) - seconds


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. Timezone-aware datetimes are converted to UTC first."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_zoned_datetime(value: date | datetime, zone: str = STATION_TIMEZONE) -> datetime:
    """Convert a date or datetime to an aware datetime in ``zone``. Dates and naive datetimes are treated as local."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return (
        value.astimezone(ZoneInfo(zone))
        if value.tzinfo
        else value.replace(tzinfo=ZoneInfo(zone))
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    # The cast truncates towards zero, so measure from an origin that precedes every reading.
    since_year_one = _to_column(timestamp) - F.expr(
        "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    )
    return since_year_one.cast("long") - _SECONDS_FROM_YEAR_ONE_TO_1970


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch, for use in window range frames."""
    day = _to_column(timestamp).cast("date")
    micros_of_day = (
        (_to_column(timestamp) - day.cast("timestamp_ntz")) * 1_000_000
    ).cast("long")
    return F.unix_date(day) * (SECONDS_PER_DAY * 1_000_000) + micros_of_day


def event_time(timestamp: Column | str) -> Column:
    """Convert an instant to the zoned TIMESTAMP that streaming watermarks require, at second precision."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + (_to_column(timestamp) - midnight).cast("interval hour")


def to_wall_clock(instant: Column | str, zone: str = STATION_TIMEZONE) -> Column:
    """Convert a UTC instant to wall-clock time in ``zone``."""
    return _add_seconds(instant, _utc_offset(epoch_seconds(instant), zone))


def to_instant(wall_time: Column | str, zone: str = STATION_TIMEZONE) -> Column:
    """Convert a wall-clock time in ``zone`` to a UTC instant.

    An ambiguous time (DST overlap) resolves to the later instant, and a nonexistent time (DST gap) uses the
    offset before the transition, so both are treated as standard time. Applying the next day's offset gives
    an estimate on the correct side of any transition, and the offset at that estimate is used to convert.
    """
    wall_seconds = epoch_seconds(wall_time)
    estimated_utc_seconds = wall_seconds - _utc_offset(
        wall_seconds + SECONDS_PER_DAY, zone
    )
    return _add_seconds(wall_time, -_utc_offset(estimated_utc_seconds, zone))


def to_earliest_instant(
    wall_time: Column | str, zone: str = STATION_TIMEZONE
) -> Column:
    """Like :func:`to_instant`, but resolve an ambiguous time to the earlier instant."""
    wall_seconds = epoch_seconds(wall_time)
    return _add_seconds(
        wall_time,
        F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(wall_seconds), zone))
        - wall_seconds,
    )


def start_of_day(day: Column | str, zone: str = STATION_TIMEZONE) -> Column:
    """Return the first instant of a local date, even when a DST transition skips midnight."""
    return to_earliest_instant(_to_column(day).cast("timestamp_ntz"), zone)


def local_date(instant: Column | str, zone: str = STATION_TIMEZONE) -> Column:
    """Return the date of an instant in ``zone``."""
    return F.date_from_unix_date(
        F.floor(_local_seconds(epoch_seconds(instant), zone) / SECONDS_PER_DAY).cast(
            "int"
        )
    )


def local_year(instant: Column | str, zone: str = STATION_TIMEZONE) -> Column:
    """Return the calendar year of an instant in ``zone``."""
    return F.year(local_date(instant, zone))


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)
