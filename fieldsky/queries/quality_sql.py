"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.quality`."""

from fieldsky.operators.checks import AcceptedValues, Check, Unique
from fieldsky.plans.verify import DECLARED_TESTS
from fieldsky.queries import marts_sql
from fieldsky.queries.marts_sql import DAILY_SUMMARY, LOCAL_DATE
from fieldsky.schema import MEASURES

_MEASURES = ", ".join(MEASURES)

WITH_MARTS = f"""
WITH weather_data AS (FROM observations), daily_summary AS ({DAILY_SUMMARY}),
daily_climatology AS ({marts_sql.DAILY_CLIMATOLOGY}), extreme_events AS ({marts_sql.EXTREME_EVENTS}),
growing_degree_days AS ({marts_sql.GROWING_DEGREE_DAYS}), reference_et AS ({marts_sql.REFERENCE_ET}),
drought_index AS ({marts_sql.DROUGHT_INDEX})"""


def _check_result_sql(check: Check) -> str:
    table, column = check.table, check.column
    if isinstance(check, Unique):
        failures_sql = f"SELECT 1 FROM {table} WHERE {column} IS NOT NULL GROUP BY station_id, {column} HAVING count(*) > 1"
    elif isinstance(check, AcceptedValues):
        failures_sql = f"SELECT DISTINCT {column} FROM {table} WHERE {column} NOT IN {check.values!r}"
    else:
        failures_sql = f"FROM {table} WHERE {column} IS NULL"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{check.name}' AS check_name, count(*) AS failures,
       count(*) = 0 AS passed FROM ({failures_sql})"""


SCHEMA_TESTS = WITH_MARTS + " UNION ALL ".join(map(_check_result_sql, DECLARED_TESTS))

MART_SPOT_CHECKS = f"""{WITH_MARTS}
SELECT station_id, 'coverage' AS check_name, min(obs_date) || '/' || max(obs_date) AS item, count(*)::DOUBLE AS value
FROM daily_summary GROUP BY 1
UNION ALL SELECT station_id, 'first_day_normal', unnest(['tar_avg_p10', 'tar_avg_p50', 'tar_avg_p90']),
                 unnest([tar_avg_p10, tar_avg_p50, tar_avg_p90]) FROM daily_climatology WHERE doy = 1
UNION ALL SELECT station_id, 'hottest', rank::VARCHAR, value FROM extreme_events
          WHERE category = 'hottest_day' AND rank <= 3
UNION ALL SELECT station_id, 'peak_gdd', crop, max(gdd_cumulative_year) FROM growing_degree_days GROUP BY 1, 3
UNION ALL SELECT station_id, 'latest_et0', obs_date::VARCHAR, et0_mm_day FROM reference_et
          QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_date DESC) <= 5
UNION ALL SELECT station_id, 'latest_drought', obs_month::VARCHAR, z_score FROM drought_index WHERE window_months = 12
          QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_month DESC) <= 6"""

CHECK_NOT_NULL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, station_id, recorded_at, source_url FROM observations WHERE {name} IS NULL"
    for name in ("recorded_at", "equipment_era")
)

CHECK_UNIQUE = f"""
SELECT station_id, recorded_at, count(*) AS n_records, count(DISTINCT [{_MEASURES}]) AS n_versions
FROM observations GROUP BY 1, 2 HAVING n_records > 1"""

CHECK_ACCEPTED_VALUES = """
SELECT station_id, equipment_era, count(*) AS n_records
FROM observations WHERE equipment_era NOT IN ('Era 1a', 'Era 1b', 'Era 2', 'Era 3') GROUP BY 1, 2"""

OBSERVATION_GAPS = """
WITH steps AS (
    SELECT station_id, lag(recorded_at) OVER (PARTITION BY station_id ORDER BY recorded_at) AS gap_start,
           recorded_at AS gap_end, date_diff('microsecond', gap_start, gap_end) / 6e7 AS gap_minutes,
           if(interval_minutes > 0, interval_minutes, 60) AS usual
    FROM (SELECT DISTINCT station_id, recorded_at FROM observations) LEFT JOIN stations USING (station_id))
SELECT * EXCLUDE (usual), ceil(gap_minutes / usual)::BIGINT - 1 AS missing_readings
FROM steps WHERE gap_minutes / 2 > usual"""

SENSOR_COVERAGE = f"""
WITH readings AS (SELECT *, {LOCAL_DATE} AS day, date_trunc('month', day)::DATE AS obs_month FROM observations),
months AS (SELECT station_id, unnest(generate_series(min(obs_month), max(obs_month), INTERVAL 1 MONTH))::DATE AS month
           FROM readings GROUP BY 1),
grid AS (SELECT station_id, month AS obs_month, unnest({list(MEASURES)}) AS measure FROM months),
measured AS (UNPIVOT readings ON {_MEASURES} INTO NAME measure VALUE value)
SELECT station_id, obs_month, measure, count(DISTINCT recorded_at) AS n_instants, count(DISTINCT day) AS n_days,
       n_days / day(last_day(obs_month)) AS day_share
FROM grid LEFT JOIN measured USING (station_id, obs_month, measure) GROUP BY 1, 2, 3"""

STUCK_SENSOR_RUNS = """
WITH points AS (
    SELECT station_id, measure, recorded_at, max(value) AS stuck_value
    FROM (UNPIVOT observations ON tar_avg, ur_inst, vvento_ms_avg INTO NAME measure VALUE value) GROUP BY 1, 2, 3),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY recorded_at)
              - row_number() OVER (PARTITION BY station_id, measure, stuck_value ORDER BY recorded_at) AS run
    FROM points)
SELECT station_id, measure, min(recorded_at) AS run_start, max(recorded_at) AS run_end, count(*) AS n_points,
       stuck_value
FROM runs GROUP BY station_id, measure, stuck_value, run HAVING n_points >= 12"""

TEMPERATURE_SPIKES = """
SELECT station_id, recorded_at, tar_avg, lag(tar_avg) OVER series AS tar_before, lead(tar_avg) OVER series AS tar_after
FROM (SELECT station_id, recorded_at, max(tar_avg) AS tar_avg FROM observations WHERE tar_avg IS NOT NULL GROUP BY 1, 2)
WINDOW series AS (PARTITION BY station_id ORDER BY recorded_at)
QUALIFY lag(recorded_at) OVER series >= recorded_at - INTERVAL 1 HOUR
    AND lead(recorded_at) OVER series <= recorded_at + INTERVAL 1 HOUR
    AND (round(tar_avg - greatest(tar_before, tar_after), 6) > 8
         OR round(least(tar_before, tar_after) - tar_avg, 6) > 8)"""

NEIGHBOURING_STATIONS = """
WITH sites AS (SELECT station_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations
               WHERE isfinite(latitude) AND isfinite(longitude))
SELECT a.station_id, b.station_id AS other_id,
       12742 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
                                  + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004 AND a.station_id <> b.station_id
WHERE km <= 25"""

NEIGHBOR_GAP_FILL = f"""
WITH days AS (SELECT station_id, obs_date, tar_avg FROM ({DAILY_SUMMARY})),
donors AS (
    SELECT n.station_id, d.obs_date, d.tar_avg AS lent, 1 / greatest(km, 1) ** 2 AS weight
    FROM ({NEIGHBOURING_STATIONS}) n JOIN days d ON d.station_id = other_id AND d.tar_avg IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY n.station_id, d.obs_date ORDER BY round(km, 9), other_id) <= 3)
SELECT station_id, obs_date, tar_avg, count(lent) AS n_donors, sum(lent * weight) / sum(weight) AS tar_estimate,
       coalesce(tar_avg, tar_estimate) AS tar_filled
FROM days LEFT JOIN donors USING (station_id, obs_date) GROUP BY 1, 2, 3"""
