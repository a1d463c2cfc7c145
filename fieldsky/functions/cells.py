"""Parse numbers and timestamps from a sheet's string cells."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsky.schema import VALID_RANGES

# Tokens that loggers write for missing values. Cells are trimmed and upper-cased before comparison.
NULL_TOKENS = ("", "NAN", "NONE", "NULL")

# Stricter than Spark's cast, which also accepts "INF", "1d", hexadecimal and tabs. These are invalid in a sheet.
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = (
    _DATE_PATTERN
    + r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)? *\z"
)
_END_OF_DAY_PATTERN = _DATE_PATTERN + r"[ T]24:00(?::00)? *\z"


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or contains a null token."""
    return cell.isNull() | F.upper(F.trim(cell)).isin(*NULL_TOKENS)


def is_malformed_number(cell: Column) -> Column:
    """Check whether the cell is neither a valid number nor missing."""
    return ~(cell.rlike(_NUMBER_PATTERN) | is_missing(cell))


def number(cell: Column) -> Column:
    """Parse the cell as a double, returning null if it is not a decimal number."""
    return F.when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def in_range(value: Column, measure: str) -> Column:
    """Check whether a value is in the measure's physically valid range. NaN and sentinels such as -6999 are not."""
    return value.between(*VALID_RANGES[measure])


def valid_ranges(measures: Sequence[str]) -> Column:
    """Return the measures' valid ranges as a literal array of ``(low, high)`` structs."""
    ranges_sql = ", ".join(
        "struct({}D AS low, {}D AS high)".format(*VALID_RANGES[measure])
        for measure in measures
    )
    return F.expr(f"array({ranges_sql})")


def parse_julian_timestamp(year: Column, day_of_year: Column, hhmm: Column) -> Column:
    """Build a wall-clock timestamp from a day of year (1 to 366) and an HHMM number (0 to 2400); null if out of range.

    Uses arithmetic rather than format parsing, so values roll over: 2400 is the next midnight, 1275 is 13:15,
    and day 366 of a non-leap year is the next 1 January. Fractional values are not truncated.
    """
    minutes = (day_of_year - 1) * 1440 + (hhmm - 40 * F.floor(hhmm / 100))
    year_start = F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp_ntz")
    return F.when(
        day_of_year.between(1, 366) & hhmm.between(0, 2400),
        year_start + F.expr("INTERVAL 1 MINUTE") * minutes,
    )


def looks_like_date(cell: Column) -> Column:
    """Check whether the cell starts with an ISO date pattern, without validating the date."""
    return cell.rlike(_DATE_PATTERN)


def parse_iso_timestamp(cell: Column) -> Column:
    """Parse an ISO date and optional time as a wall-clock timestamp; null if invalid. 24:00 is the next midnight."""
    next_midnight = F.date_add(F.substring(cell, 1, 10).try_cast("date"), 1).cast(
        "timestamp_ntz"
    )
    return F.when(cell.rlike(_DATETIME_PATTERN), cell.try_cast("timestamp_ntz")).when(
        cell.rlike(_END_OF_DAY_PATTERN), next_midnight
    )
