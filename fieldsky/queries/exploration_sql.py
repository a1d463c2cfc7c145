"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.exploration`."""

from itertools import product

from fieldsky.layouts import KNOWN_COLUMNS, LAYOUTS
from fieldsky.operators.exploration import PROFILE_METRICS, PROFILED_HEADERS
from fieldsky.queries.conform_sql import iso_timestamp_sql, number, wall_time
from fieldsky.queries.marts_sql import LOCAL_DATE
from fieldsky.queries.sheets_sql import TO_BRONZE
from fieldsky.schema import MEASURES

_KEY = "layout, station_id, source_year, row_no"
_ALL_CELLS = ", ".join(KNOWN_COLUMNS)

TIMED_BRONZE_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{layout.name}' AS layout, *, {wall_time(layout)} AS wall_time FROM bronze_{layout.name}"
    for layout in LAYOUTS
)

UNION_DRIFTING = f"""
SELECT {_KEY}, source_year::INT AS year_ref, {_ALL_CELLS}, source_url, ingested_at FROM ({TIMED_BRONZE_ROWS})"""

COALESCE_ALIASES = f"""
SELECT {_KEY}, timestamp_text, if(timestamp_text IS NULL, coalesce(dia_juliano, dia), dia) AS dia,
       if(timestamp_text IS NULL, coalesce(horas, horario), horas) AS horas,
       coalesce(chuva_mm, chuva, precip) AS chuva_mm
FROM ({TIMED_BRONZE_ROWS})"""

SELECT_SOURCE_YEAR = f"""
SELECT {_KEY}, wall_time, {", ".join(MEASURES)}
FROM (SELECT * REPLACE (coalesce(chuva_mm, chuva, precip) AS chuva_mm) FROM ({TIMED_BRONZE_ROWS}))
WHERE source_year IN ('1997', '2016')"""

DROP_DUPLICATE_ROWS = f"""
SELECT layout, station_id, source_year, min(row_no) AS row_no, count(*) AS copies
FROM ({TIMED_BRONZE_ROWS}) GROUP BY layout, station_id, source_year, {_ALL_CELLS}"""


def _cell_value_sql(column_name: str) -> str:
    return f"(cell_values[list_position(column_names, '{column_name}')])"


_NAMED_CELLS = rf"""
SELECT * REPLACE (list_where(column_names, named) AS column_names, list_where(cell_values, named) AS cell_values)
FROM (SELECT *, list_transform(column_names, lambda name: NOT regexp_full_match(name, '_col_\d+')) AS named
      FROM ({TO_BRONZE}))"""

DROP_INCOMPLETE = f"""
SELECT station_id, table_name, row_no, column_names, cell_values FROM ({_NAMED_CELLS})
WHERE coalesce({_cell_value_sql("Chuva_mm")}, {_cell_value_sql("Chuva")}, {_cell_value_sql("Precip")}) IS NOT NULL
  AND coalesce({_cell_value_sql("TIMESTAMP")}, {_cell_value_sql("Horas")}, {_cell_value_sql("Horario")}) IS NOT NULL"""


def _daily_profile_sql(readings_sql: str) -> str:
    return f"""
SELECT station_id, obs_date, min(tar_avg) AS tar_avg_min, avg(tar_avg) AS tar_avg_mean, max(tar_avg) AS tar_avg_max,
       coalesce(sum(chuva_mm), 0) AS chuva_mm_sum, avg(ur_inst) AS ur_inst_mean,
       min(vvento_ms_avg) AS vvento_ms_avg_min, avg(vvento_ms_avg) AS vvento_ms_avg_mean,
       max(vvento_ms_avg) AS vvento_ms_avg_max
FROM ({readings_sql}) WHERE obs_date IS NOT NULL GROUP BY 1, 2"""


def _correlation_matrix_sql(profile_sql: str) -> str:
    pairs = ", ".join(
        f"{{col_a: '{a}', col_b: '{b}', x: {a}, y: {b}}}"
        for a, b in product(PROFILE_METRICS, repeat=2)
    )
    return f"""
SELECT station_id, col_a, col_b, count(a) AS n_days,
       if(max(a) - min(a) > 1e-9 AND max(b) - min(b) > 1e-9, nullif(corr(a, b), 'NaN'), NULL) AS corr
FROM (SELECT *, x + 0 * y AS a, y + 0 * x AS b
      FROM (SELECT station_id, unnest([{pairs}], recursive := true) FROM ({profile_sql})))
GROUP BY 1, 2, 3"""


DAILY_PROFILE = _daily_profile_sql(
    f"SELECT *, {LOCAL_DATE} AS obs_date FROM observations"
)
CORRELATION_MATRIX = _correlation_matrix_sql(DAILY_PROFILE)

_SHEET_READINGS = f"""
SELECT station_id, ({iso_timestamp_sql(_cell_value_sql("TIMESTAMP"))})::DATE AS obs_date,
       {", ".join(f"{number(_cell_value_sql(header))} AS {header.lower()}" for header in PROFILED_HEADERS)}
FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM ({_NAMED_CELLS}))
WHERE source_year::INT >= 2017 AND {_cell_value_sql("Chuva_mm")} IS NOT NULL"""
SHEET_EXPLORATION = _correlation_matrix_sql(_daily_profile_sql(_SHEET_READINGS))
