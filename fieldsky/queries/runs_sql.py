"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.runs`."""

from fieldsky.layouts import LAYOUTS, Layout
from fieldsky.queries.browse_sql import STORED_ROW_COUNTS, TABLE_ROW_COUNTS
from fieldsky.queries.conform_sql import CONFORM_ERA3, CONFORMED, missing
from fieldsky.queries.exploration_sql import TIMED_BRONZE_ROWS
from fieldsky.queries.marts_sql import LOCAL_DATE, daily_summary_sql
from fieldsky.queries.quality_sql import (
    STUCK_SENSOR_RUNS,
    TEMPERATURE_SPIKES,
    WITH_MARTS,
)
from fieldsky.queries.sheets_sql import WITH_SHEETS
from fieldsky.queries.streams_sql import LAST_CORRECTIONS
from fieldsky.schema import MEASURES

BRONZE_INGEST = (
    WITH_SHEETS
    + "SELECT station_id, table_name, file_id, status, row_count FROM outcomes WHERE newest"
)
WRITE_BRONZE = (
    WITH_SHEETS
    + "SELECT station_id, table_name, file_id, row_count, column_names FROM loaded"
)

_ATTEMPTED_LOADS_CTE = """
tried AS (
    SELECT v.* FROM outcomes v LEFT JOIN bronze_catalog c USING (station_id, table_name) WHERE newest
    QUALIFY source_year >= 2025 OR bool_or(c.table_name IS NULL) OVER (PARTITION BY file_id))"""

BRONZE_INGEST_INCREMENTAL = f"""{WITH_SHEETS}, {_ATTEMPTED_LOADS_CTE}
SELECT station_id, table_name,
       CASE WHEN status IS NULL THEN 'untouched' WHEN status <> 'loaded' THEN 'kept_after_error'
            WHEN c.table_name IS NULL THEN 'created' ELSE 'replaced' END AS action,
       row_count AS rows_written
FROM bronze_catalog c FULL JOIN tried USING (station_id, table_name)
WHERE c.table_name IS NOT NULL OR status = 'loaded'"""

BRONZE_LOAD_REPORT = f"""{WITH_SHEETS}, {_ATTEMPTED_LOADS_CTE},
known AS (
    SELECT station_id FROM stations UNION SELECT station_id FROM sheet_files
    UNION SELECT station_id FROM bronze_catalog),
years AS (
    SELECT station_id, unnest(range(1997, 2026))::INT AS source_year FROM known
    UNION SELECT station_id, source_year FROM sheet_files),
listed AS (
    SELECT station_id, source_year, count(c.table_name) = count(*) AS complete
    FROM (SELECT *, unnest(if(source_year = 2016, ['raw_2016_s1', 'raw_2016_s2'], ['raw_' || source_year])) table_name
          FROM years) LEFT JOIN bronze_catalog c USING (station_id, table_name) GROUP BY 1, 2)
SELECT station_id, source_year, if(complete AND source_year < 2025, 'skipped', coalesce(status, 'no_sheet')) AS outcome,
       file_id, sum(row_count)::BIGINT AS rows_written, complete OR outcome = 'loaded' AS in_bronze
FROM listed LEFT JOIN tried USING (station_id, source_year)
GROUP BY station_id, source_year, complete, status, file_id"""

BRONZE_RELOAD_YEAR = f"""{WITH_SHEETS}
SELECT station_id, table_name, row_count, true AS reloaded FROM loaded WHERE source_year = 2016 AND row_count > 0
UNION ALL
SELECT station_id, table_name, row_count, false FROM ({STORED_ROW_COUNTS})
WHERE source_year >= '2003'
  AND (source_year <> '2016' OR station_id NOT IN (SELECT station_id FROM loaded WHERE source_year = 2016))"""

BRONZE_REJECTS = f"""
SELECT layout, station_id, source_year, row_no,
       if(if(layout = 'era3', {missing("timestamp_text")}, {missing("day_text")} OR {missing("hhmm_text")}),
          'missing_time', 'bad_time') AS reason,
       day_text, hhmm_text, timestamp_text
FROM (SELECT *, coalesce(dia_juliano, dia) AS day_text, coalesce(horario, horas) AS hhmm_text
      FROM ({TIMED_BRONZE_ROWS}))
WHERE wall_time IS NULL"""

_OBS_YEAR = f"year({LOCAL_DATE})::INT AS obs_year"

WEATHER_DATA = f"SELECT * EXCLUDE (source_year, row_no), {_OBS_YEAR} FROM ({CONFORMED})"

WRITE_BY_YEAR = f"""
SELECT {_OBS_YEAR}, count(*) AS row_count, min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM observations GROUP BY 1"""

READ_TIME_RANGE = f"FROM observations WHERE {LOCAL_DATE} BETWEEN DATE '2016-10-01' AND DATE '2017-01-31'"

_SILVER_AFTER_REPLACE = f"""
FROM observations ANTI JOIN (FROM bronze_era3 WHERE source_year = '2025') USING (station_id, source_url)
UNION ALL BY NAME FROM ({CONFORM_ERA3}) WHERE source_year = '2025'"""

SILVER_REPLACE_SOURCES = f"""
SELECT station_id, {_OBS_YEAR}, count(*) AS row_count, count(row_no) AS inserted_rows, avg(r.tar_avg) AS tar_avg,
       sum(chuva_mm) AS chuva_mm_sum
FROM ({_SILVER_AFTER_REPLACE}) r GROUP BY 1, 2"""

SILVER_UPSERT_FEED = f"""
WITH corrections AS (SELECT *, 'Era 3' AS equipment_era FROM ({LAST_CORRECTIONS}))
SELECT *, 'kept' AS merge_action FROM observations ANTI JOIN corrections USING (station_id, recorded_at)
UNION ALL BY NAME
SELECT *, 'updated' AS merge_action FROM corrections SEMI JOIN observations USING (station_id, recorded_at)
UNION ALL BY NAME
SELECT *, 'inserted' AS merge_action FROM corrections ANTI JOIN observations USING (station_id, recorded_at)"""

DAILY_SUMMARY_INCREMENTAL = f"""
SELECT d.*, touched.station_id IS NOT NULL AS refreshed
FROM ({daily_summary_sql(f"({SILVER_UPSERT_FEED})")}) d
LEFT JOIN (SELECT DISTINCT station_id, {LOCAL_DATE} AS obs_date FROM ({LAST_CORRECTIONS})) touched
USING (station_id, obs_date)"""

_CONTROL_COLUMNS = {
    "weather_data": "tar_avg",
    "daily_summary": "tar_max",
    "daily_climatology": "tar_avg_p50",
    "extreme_events": "value",
    "growing_degree_days": "gdd_cumulative_year",
    "reference_et": "et0_mm_day",
    "drought_index": "precip_window_mm",
}
_CONTROL_TOTALS = WITH_MARTS + " UNION ALL ".join(
    f"""
SELECT station_id, '{table}' AS table_name, if(table_name = 'weather_data', 'silver', 'gold') AS layer,
       count(*) AS row_count, sum({column}) AS control_total FROM {table} GROUP BY 1"""
    for table, column in _CONTROL_COLUMNS.items()
)

GOLD_BUILD = f"SELECT * EXCLUDE (layer) FROM ({_CONTROL_TOTALS}) WHERE layer = 'gold'"
TRANSFORM_RUN = (
    f"WITH observations AS MATERIALIZED ({CONFORMED}) FROM ({_CONTROL_TOTALS})"
)

_MART_KEYS = {
    "daily_summary": "obs_date",
    "daily_climatology": "doy",
    "extreme_events": "category, rank",
    "growing_degree_days": "obs_date, crop",
    "reference_et": "obs_date",
    "drought_index": "obs_month, window_months",
}
_MART_ROWS = WITH_MARTS + " UNION ALL ".join(
    f"""
SELECT station_id, '{table}' AS table_name, concat_ws('|', {key}) AS row_key, {_CONTROL_COLUMNS[table]} AS control,
       {"event_at" if table == "extreme_events" else "NULL"} AS moment FROM {table}"""
    for table, key in _MART_KEYS.items()
)

SILVER_GOLD_RECONCILIATION = f"""
SELECT station_id, table_name, count(*) - count(e.row_key) AS gold_only, count(*) - count(s.row_key) AS silver_only,
       count(*) - gold_only - silver_only AS in_both,
       count(*) FILTER (s.row_key = e.row_key AND (s.moment <> e.moment OR abs(s.control - e.control) > 1e-6
                                                  OR (s.control IS NULL) <> (e.control IS NULL))) AS differing,
       gold_only + silver_only + differing = 0 AS in_step
FROM ({_MART_ROWS}) s
FULL JOIN (WITH observations AS MATERIALIZED ({_SILVER_AFTER_REPLACE}) FROM ({_MART_ROWS})) e
USING (station_id, table_name, row_key) GROUP BY 1, 2"""

LAKEHOUSE_CATALOG = f"""{WITH_MARTS}
SELECT 'bronze' AS layer, table_name, sum(t.row_count)::BIGINT AS row_count,
       count(*) FILTER (t.row_count > 0) AS n_stations
FROM ({TABLE_ROW_COUNTS}) t WHERE table_name SIMILAR TO 'raw_[0-9]{{4}}(_s1|_s2)?' GROUP BY table_name
UNION ALL SELECT 'silver', 'weather_data', count(*), count(DISTINCT station_id) FROM observations
UNION ALL SELECT 'gold', 'crop_base_temperatures', count(*), NULL FROM crops""" + "".join(
    f" UNION ALL SELECT 'gold', '{mart}', count(*), count(DISTINCT station_id) FROM {mart}"
    for mart in _MART_KEYS
)

_QC_PASSED_MEASURES = ", ".join(
    f"max(v) FILTER (measure = '{name}' AND reason IS NULL) AS {name}"
    for name in MEASURES
)
QUALITY_CONTROLLED_ARCHIVE = f"""
WITH spikes AS ({TEMPERATURE_SPIKES}), stuck AS ({STUCK_SENSOR_RUNS}),
cells AS (
    SELECT station_id, recorded_at, measure, max(x) AS v, count(DISTINCT x) AS versions
    FROM (UNPIVOT observations ON {", ".join(MEASURES)} INTO NAME measure VALUE x) GROUP BY ALL),
judged AS (
    SELECT c.*, CASE WHEN versions > 1 THEN 'conflict' WHEN s.station_id IS NOT NULL THEN 'spike'
                     WHEN r.station_id IS NOT NULL THEN 'stuck' END AS reason
    FROM cells c
    LEFT JOIN (SELECT *, 'tar_avg' AS measure FROM spikes) s USING (station_id, recorded_at, measure)
    LEFT JOIN stuck r ON r.station_id = c.station_id AND r.measure = c.measure
                     AND c.recorded_at BETWEEN run_start AND run_end)
SELECT station_id, recorded_at, n_rows, {_QC_PASSED_MEASURES},
       coalesce(list(measure || ':' || reason ORDER BY list_position({list(MEASURES)}, measure))
                FILTER (reason IS NOT NULL), []) AS flags
FROM (SELECT station_id, recorded_at, count(*) AS n_rows FROM observations GROUP BY ALL)
LEFT JOIN judged USING (station_id, recorded_at) GROUP BY 1, 2, 3"""


def _loaded_rows_sql(layout: Layout) -> str:
    rename_expr = "CASE lower(name) WHEN 'timestamp' THEN 'timestamp_text' WHEN 'record' THEN 'record_no' ELSE lower(name) END"
    names_expr = f"list_transform(column_names, lambda name: {rename_expr})"
    select_list = ", ".join(
        f"cell_values[list_position({names_expr}, '{column}')] AS {column}"
        for column in layout.cells
    )
    return f"""
SELECT station_id, row_no, {select_list}, source_year, source_url, ingested_at
FROM loaded_rows WHERE layout = '{layout.name}'"""


def _refreshed_rows_sql(layout: Layout) -> str:
    return f"""
FROM ({_loaded_rows_sql(layout)}) SEMI JOIN reloaded USING (station_id, source_year)
UNION ALL FROM bronze_{layout.name} ANTI JOIN reloaded USING (station_id, source_year)"""


_BACKFILLED_BRONZE_CTES = ", ".join(
    f"bronze_{layout.name} AS MATERIALIZED ({_loaded_rows_sql(layout)})"
    for layout in LAYOUTS
)
INITIAL_BACKFILL = f"{WITH_SHEETS}, {_BACKFILLED_BRONZE_CTES} {WEATHER_DATA}"

_REFRESHED_BRONZE_CTES = ", ".join(
    f"bronze_{layout.name} AS MATERIALIZED ({_refreshed_rows_sql(layout)})"
    for layout in LAYOUTS
)
_WITH_REFRESHED_BRONZE = f"""{WITH_SHEETS}, {_ATTEMPTED_LOADS_CTE},
reloaded AS (SELECT station_id, source_year::VARCHAR AS source_year FROM tried WHERE status = 'loaded'), {_REFRESHED_BRONZE_CTES}"""

DAILY_REFRESH = _WITH_REFRESHED_BRONZE + daily_summary_sql(f"({CONFORMED})")

REFRESH_WITH_FEED = f"""{_WITH_REFRESHED_BRONZE}, winners AS ({LAST_CORRECTIONS})
SELECT *, 'sheet' AS origin FROM ({WEATHER_DATA}) ANTI JOIN winners USING (station_id, recorded_at)
UNION ALL BY NAME SELECT *, 'Era 3' AS equipment_era, {_OBS_YEAR}, 'feed' AS origin FROM winners"""
