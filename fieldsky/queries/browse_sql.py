"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.browse`."""

from fieldsky.queries.exploration_sql import TIMED_BRONZE_ROWS
from fieldsky.queries.marts_sql import DAILY_SUMMARY, DROUGHT_INDEX
from fieldsky.schema import MEASURES

PENDING_SOURCES = """
WITH wanted AS (
    SELECT *, unnest(if(source_year = 2016, ['raw_2016_s1', 'raw_2016_s2'], ['raw_' || source_year])) AS table_name
    FROM (SELECT station_id, unnest(range(1997, 2026))::INT AS source_year FROM stations)),
classified AS (
    SELECT station_id, source_year,
           CASE WHEN source_year = 2025 THEN 'current_year' WHEN count(c.table_name) = 0 THEN 'missing'
                WHEN count(c.table_name) < count(*) THEN 'incomplete' END AS reason
    FROM wanted LEFT JOIN bronze_catalog c USING (station_id, table_name) GROUP BY 1, 2)
SELECT *, EXISTS (FROM sheet_files f WHERE f.station_id = j.station_id AND f.source_year = j.source_year)
              AS file_available
FROM classified j WHERE reason IS NOT NULL"""

STORED_ROW_COUNTS = f"""
SELECT station_id, source_year,
       'raw_' || source_year || CASE source_year || layout WHEN '2016era2' THEN '_s1' WHEN '2016era3' THEN '_s2'
                                     ELSE '' END AS table_name,
       count(*) AS row_count
FROM ({TIMED_BRONZE_ROWS}) GROUP BY 1, 2, 3"""

TABLE_ROW_COUNTS = f"""
SELECT station_id, table_name, coalesce(s.row_count, 0) AS row_count
FROM bronze_catalog LEFT JOIN ({STORED_ROW_COUNTS}) s USING (station_id, table_name)"""

LOADED_YEARS = """
SELECT DISTINCT station_id, regexp_extract(table_name, '^raw_([^_]*)', 1) AS year
FROM bronze_catalog WHERE starts_with(table_name, 'raw_')"""

LOAD_OVERVIEW = f"""
SELECT station_id, coalesce(found, []) AS years, len(years) AS years_loaded, years[1] AS first_year,
       years[-1] AS last_year, total_rows
FROM (SELECT station_id, sum(row_count)::BIGINT AS total_rows FROM ({TABLE_ROW_COUNTS}) GROUP BY 1)
LEFT JOIN (SELECT station_id, list(year ORDER BY year) AS found FROM ({LOADED_YEARS}) GROUP BY 1) USING (station_id)"""

LABEL_LAYOUT_ERA = r"""
SELECT station_id, table_name, try_cast(regexp_extract(table_name, 'raw_(\d{4})', 1) AS INT) AS source_year,
       CASE WHEN source_year < 1997 OR source_year > 9998 THEN 'Unknown'
            WHEN source_year < 2003 THEN 'Era 1 (1997–2002)' WHEN source_year < 2017 THEN 'Era 2 (2003–2016)'
            WHEN source_year < 2024 THEN 'Era 3 (2017–2023)' ELSE 'Era 4 (2024–present)' END AS layout_era
FROM bronze_catalog WHERE source_year IS NOT NULL"""

ROWS_PER_YEAR = f"""
SELECT source_year, layout_era, count(DISTINCT station_id) AS n_stations, count(*) AS n_tables,
       sum(row_count)::BIGINT AS row_count
FROM ({TABLE_ROW_COUNTS}) JOIN ({LABEL_LAYOUT_ERA}) USING (station_id, table_name) GROUP BY 1, 2"""

BRONZE_PREVIEW = """
FROM bronze_era3 WHERE source_year = '2025'
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY row_no) <= 500"""

PREVIEW_ROWS = f"""
SELECT * EXCLUDE (wall_time) FROM ({TIMED_BRONZE_ROWS})
QUALIFY row_number() OVER (PARTITION BY layout, station_id, source_year ORDER BY row_no) <= 500"""

PAGE_ROWS = f"""
SELECT row_number() OVER (ORDER BY station_id, obs_month, window_months) AS row_position, *
FROM ({DROUGHT_INDEX}) QUALIFY row_position <= 100"""

SILVER_PAGE = f"""
SELECT row_number() OVER (ORDER BY recorded_at, station_id, equipment_era, {", ".join(MEASURES)}, source_url)
           AS row_position, *
FROM observations QUALIFY row_position BETWEEN 2001 AND 2100"""

GOLD_PAGE = f"""
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS row_position,
       least(count(*) OVER (PARTITION BY station_id), 200) AS page_count, * EXCLUDE (station_id)
FROM ({DAILY_SUMMARY}) QUALIFY row_position <= 200"""
