"""DuckDB SQL that computes the final results of the queries in :mod:`fieldsky.queries.streams`."""

from fieldsky.queries.conform_sql import CONFORM_ERA3, within
from fieldsky.queries.marts_sql import LOCAL_DATE, daily_summary_sql
from fieldsky.queries.sheets_sql import WITH_SHEETS
from fieldsky.schema import FEED_MEASURES, VALID_RANGES

_MEASURES = ", ".join(FEED_MEASURES)
# Check NaN explicitly: Parquet min/max statistics exclude it, and DuckDB may use them to optimize away a range check.
_CHECKED = ", ".join(
    f"if(isnan({m}), NULL, {within(m, *VALID_RANGES[m])}) AS {m}" for m in FEED_MEASURES
)
_MESSAGES = f"SELECT DISTINCT message_id, station_id, recorded_at, received_at, {_CHECKED} FROM logger_feed"
_USABLE = (
    f"FROM ({_MESSAGES}) WHERE station_id IS NOT NULL AND recorded_at <= received_at"
)

LAST_CORRECTIONS = f"""
SELECT DISTINCT ON (station_id, recorded_at) station_id, recorded_at, {_MEASURES}
FROM ({_USABLE}) ORDER BY received_at DESC, message_id DESC"""

STREAM_SHEET_INGEST = f"""{WITH_SHEETS}
SELECT DISTINCT ON (station_id, table_name) station_id, table_name, file_id, row_count
FROM outcomes WHERE status = 'loaded' ORDER BY fetched_at DESC, file_id DESC"""

STREAM_BRONZE_TO_SILVER = (
    f"SELECT *, year({LOCAL_DATE})::INT AS obs_year FROM ({CONFORM_ERA3})"
)

STREAM_FEED_INTAKE = f"""
SELECT message_id,
       CASE WHEN station_id IS NULL OR recorded_at IS NULL THEN 'invalid' WHEN recorded_at > received_at THEN 'future'
            WHEN received_at > recorded_at + INTERVAL 48 HOUR THEN 'late'
            WHEN row_number() OVER arrivals = 1 THEN 'accepted' ELSE 'resent' END AS status,
       * EXCLUDE (message_id)
FROM ({_MESSAGES})
WINDOW arrivals AS (PARTITION BY station_id, recorded_at, recorded_at > received_at ORDER BY received_at, message_id)"""

STREAM_DAILY_SUMMARY = daily_summary_sql(f"({LAST_CORRECTIONS})")

STREAM_LATEST_CONDITIONS = f"""
SELECT DISTINCT ON (station_id, measure) station_id, measure, value, recorded_at, message_id
FROM (UNPIVOT ({_USABLE}) ON {_MEASURES} INTO NAME measure VALUE value)
ORDER BY recorded_at DESC, received_at DESC, message_id DESC"""

_RAIN = (
    f"FROM ({STREAM_FEED_INTAKE}) WHERE status = 'accepted' AND chuva_mm IS NOT NULL"
)

STREAM_RAIN_ALERTS = f"""
SELECT station_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, sum(chuva_mm) AS rain_mm,
       count(*) AS n_readings
FROM (SELECT *, date_trunc('hour', recorded_at) - to_hours(unnest([0, 1, 2])) AS window_start FROM ({_RAIN}))
GROUP BY 1, 2 HAVING round(rain_mm, 6) >= 10"""

STREAM_RAIN_EVENTS = f"""
WITH wet AS (SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY station_id ORDER BY recorded_at)
                                     + INTERVAL 6 HOUR AS fresh FROM ({_RAIN}) WHERE chuva_mm > 0)
SELECT station_id, min(recorded_at) AS event_start, max(recorded_at) AS event_end, count(*) AS n_readings,
       sum(chuva_mm) AS rain_mm, max(chuva_mm) AS peak_mm
FROM (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY station_id ORDER BY recorded_at) AS event_no FROM wet)
GROUP BY station_id, event_no"""

_MERITS = """
unnest(['hottest', 'coldest', 'wettest', 'windiest']) AS category, unnest([1, -1, 1, 1]) AS direction,
unnest([tar_avg, -tar_avg, chuva_mm, vvento_ms_avg]) AS merit"""

STREAM_RECORD_ALERTS = f"""
WITH archive AS (SELECT station_id, category, max(merit) AS best FROM (SELECT *, {_MERITS} FROM observations)
                 GROUP BY 1, 2 HAVING best IS NOT NULL)
SELECT message_id, category, station_id, recorded_at, direction * merit AS value,
       direction * greatest(best, max(merit) OVER earlier) AS previous_record
FROM (SELECT *, {_MERITS} FROM ({_USABLE})) JOIN archive USING (station_id, category)
WINDOW earlier AS (PARTITION BY station_id, category ORDER BY received_at, message_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY merit > direction * previous_record"""
