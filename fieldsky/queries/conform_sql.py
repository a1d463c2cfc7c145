"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.conform`."""

from fieldsky.layouts import ERA3, LAYOUTS, Layout
from fieldsky.queries.marts_sql import LOCAL_DATE, local_time, utc_time
from fieldsky.schema import MEASURES, VALID_RANGES

_MEASURES = ", ".join(MEASURES)
_KEY = "station_id, source_year, row_no"


def number(cell: str) -> str:
    """Return SQL that parses a text cell as a number, or null if it is not numeric."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return (
        f"if(regexp_full_match({cell}, '{pattern}'), try_cast({cell} AS DOUBLE), NULL)"
    )


def within(value: str, low: float, high: float) -> str:
    """Return SQL that sets a value to null if it is outside an inclusive range."""
    return f"if({value} BETWEEN {low} AND {high}, {value}, NULL)"


def missing(cell: str) -> str:
    """Return a SQL predicate that checks whether a text cell is null, blank or a missing-value marker."""
    return f"regexp_full_match(coalesce({cell}, ''), '(?i) *(nan|none|null)? *')"


def iso_timestamp_sql(cell: str) -> str:
    """Return SQL that parses an ISO timestamp cell as a wall-clock time."""
    pattern = r"\d{4}-\d\d-\d\d([ T](([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?|24:00(:00)?))? *"
    time_expr = f"try_cast(coalesce(nullif(trim({cell}[12:]), ''), '00:00') AS TIME)"
    timestamp_expr = f"try_cast({cell}[:10] AS DATE) + {time_expr}"
    return f"if(regexp_full_match({cell}, '{pattern}') AND {cell} NOT LIKE '0000%', {timestamp_expr}, NULL)"


def wall_time(layout: Layout) -> str:
    """Return SQL that parses the wall-clock time of a bronze row in the given layout."""
    if layout.has_timestamp:
        return iso_timestamp_sql("timestamp_text")
    day = within(number(layout.time_cells[0]), 1, 366)
    hhmm = within(number(layout.time_cells[1]), 0, 2400)
    micros = f"({day} - 1) * 864e8 + floor({hhmm} / 100) * 36e8 + {hhmm} % 100 * 6e7"
    return (
        f"make_date(source_year::INT, 1, 1) + to_microseconds(round({micros})::BIGINT)"
    )


def _raw_cells_sql(layout: Layout) -> str:
    cells = ", ".join(
        f"{layout.measure_cells.get(measure, 'NULL::VARCHAR')} AS {measure}"
        for measure in MEASURES
    )
    return f"""
SELECT '{layout.name}' AS layout, {_KEY}, {wall_time(layout)} AS wall_time, '{layout.equipment_era}' AS equipment_era,
       {cells}, source_url
FROM bronze_{layout.name}"""


_RAW_CELLS = " UNION ALL ".join(map(_raw_cells_sql, LAYOUTS))
_PARSED_MEASURES = f"SELECT * REPLACE ({', '.join(f'{number(m)} AS {m}' for m in MEASURES)}) FROM ({_RAW_CELLS})"
_VALIDATED_MEASURES = f"SELECT * REPLACE ({', '.join(f'{within(m, *VALID_RANGES[m])} AS {m}' for m in MEASURES)}) FROM ({_PARSED_MEASURES})"

PARSE_NUMERIC = f"SELECT layout, {_KEY}, {_MEASURES} FROM ({_PARSED_MEASURES})"
MASK_OUT_OF_RANGE = f"SELECT layout, {_KEY}, {_MEASURES} FROM ({_VALIDATED_MEASURES})"

LOCALIZE = f"""
SELECT layout, {_KEY}, wall_time, {utc_time("wall_time")} AS recorded_at FROM ({_RAW_CELLS}) WHERE wall_time IS NOT NULL"""
JULIAN_TIMESTAMP = (
    f"SELECT * EXCLUDE (recorded_at) FROM ({LOCALIZE}) WHERE layout <> 'era3'"
)
ISO_TIMESTAMP = (
    f"SELECT * EXCLUDE (recorded_at) FROM ({LOCALIZE}) WHERE layout = 'era3'"
)

_INSTALLED_MEASURES = ", ".join(
    f"if(source_year = '2016', NULL, {m}) AS {m}" if m in ERA3.installed_in else m
    for m in MEASURES
)
CONFORMED = f"""
SELECT {_KEY}, {utc_time("wall_time")} AS recorded_at, equipment_era, {_INSTALLED_MEASURES}, source_url
FROM ({_VALIDATED_MEASURES}) WHERE wall_time IS NOT NULL"""

CONFORM_ERA1A = f"FROM ({CONFORMED}) WHERE equipment_era = 'Era 1a'"
CONFORM_ERA1B = f"FROM ({CONFORMED}) WHERE equipment_era = 'Era 1b'"
CONFORM_ERA1 = f"FROM ({CONFORMED}) WHERE equipment_era IN ('Era 1a', 'Era 1b')"
CONFORM_ERA2 = f"FROM ({CONFORMED}) WHERE equipment_era = 'Era 2'"
CONFORM_ERA3 = f"FROM ({CONFORMED}) WHERE equipment_era = 'Era 3'"
CONFORM_ERA3_PARTIAL = f"FROM ({CONFORM_ERA3}) WHERE source_year = '2016'"

_MEASURE_CELLS = " UNION ALL ".join(
    f"SELECT '{layout.name}' AS layout, station_id, source_year, '{measure}' AS measure, {cell} AS cell, "
    f"{VALID_RANGES[measure][0]} AS low, {VALID_RANGES[measure][1]} AS high FROM bronze_{layout.name}"
    for layout in LAYOUTS
    for measure, cell in layout.measure_cells.items()
)
_CLASSIFIED_CELLS = f"""
SELECT *, {number("cell")} AS x, if(x BETWEEN low AND high, x, NULL) AS good FROM ({_MEASURE_CELLS})"""

BRONZE_CELL_PROFILE = f"""
SELECT layout, station_id, source_year, measure, count(*) FILTER ({missing("cell")}) AS n_missing,
       count(*) - count(x) - n_missing AS n_junk, count(x) - count(good) AS n_out_of_range, count(good) AS n_valid,
       min(good) AS min_valid, avg(good) AS mean_valid, max(good) AS max_valid
FROM ({_CLASSIFIED_CELLS}) GROUP BY 1, 2, 3, 4"""

FREQUENT_BAD_CELLS = f"""
SELECT layout, trim(cell, ' ') AS cell_text, count(*) AS approx_count,
       (sum(count(*)) OVER (PARTITION BY layout))::BIGINT AS n_bad_cells
FROM ({_CLASSIFIED_CELLS}) WHERE cell IS NOT NULL AND good IS NULL
GROUP BY 1, 2 QUALIFY approx_count >= 0.0075 * n_bad_cells"""

CLOCK_CHANGE_AUDIT = f"""
SELECT layout, {_KEY}, wall_time, if(shown = 0, 'skipped', 'repeated') AS kind,
       wall_time + INTERVAL 3 HOUR AS recorded_at
FROM (SELECT *, ({local_time("wall_time + INTERVAL 2 HOUR")} = wall_time)::INT
                + ({local_time("wall_time + INTERVAL 3 HOUR")} = wall_time)::INT AS shown FROM ({_RAW_CELLS}))
WHERE shown <> 1"""

_READING_MAXIMA = "SELECT station_id, recorded_at, true AS here, max(tar_avg) AS warmth, max(chuva_mm) AS rain"
BRONZE_SILVER_RECONCILIATION = f"""
SELECT station_id, year({LOCAL_DATE})::INT AS obs_year, count(*) FILTER (s.here IS NULL) AS bronze_only,
       count(*) FILTER (b.here IS NULL) AS silver_only, count(*) FILTER (b.here AND s.here) AS in_both,
       count(*) FILTER (b.here AND s.here AND (abs(coalesce(b.warmth, 999) - coalesce(s.warmth, 999)) > 1e-9
                                               OR abs(coalesce(b.rain, 999) - coalesce(s.rain, 999)) > 1e-9))
           AS differing
FROM ({_READING_MAXIMA} FROM ({CONFORMED}) GROUP BY 1, 2) b
FULL JOIN ({_READING_MAXIMA} FROM observations GROUP BY 1, 2) s USING (station_id, recorded_at) GROUP BY 1, 2"""
