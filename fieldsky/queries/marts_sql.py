"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.marts`."""

from fieldsky.functions.clock import STATION_TIMEZONE


def local_time(utc_timestamp: str) -> str:
    """Return SQL that converts a UTC timestamp to station local time."""
    return f"timezone('{STATION_TIMEZONE}', timezone('UTC', {utc_timestamp}))"


def utc_time(local_timestamp: str) -> str:
    """Return SQL that converts station local time to UTC. DuckDB resolves ambiguous times as standard time."""
    return f"timezone('UTC', timezone('{STATION_TIMEZONE}', {local_timestamp}))"


LOCAL_DATE = f"{local_time('recorded_at')}::DATE"


def daily_summary_sql(relation: str) -> str:
    """Return SQL that aggregates the readings in ``relation`` by station and local date."""
    return f"""
SELECT station_id, {LOCAL_DATE} AS obs_date,
       min(r.tar_avg) AS tar_min, avg(r.tar_avg) AS tar_avg, max(r.tar_avg) AS tar_max,
       min(ur_inst) AS ur_min, avg(ur_inst) AS ur_avg, max(ur_inst) AS ur_max,
       avg(vvento_ms_avg) AS vvento_avg, max(vvento_ms_avg) AS vvento_max, avg(dvento_g) AS dvento_avg,
       avg(qg_avg) * 0.0864 AS qg_sum_mj_m2, avg(r.par_avg) AS par_avg, avg(rn_avg) * 0.0864 AS rn_sum_mj_m2,
       sum(chuva_mm) AS chuva_mm_sum, avg(r.patm_kpa_avg) AS patm_kpa_avg, count(*) AS obs_count
FROM {relation} r GROUP BY 1, 2"""


DAILY_SUMMARY = daily_summary_sql("observations")
PUBLISH = DAILY_SUMMARY

_CLIMATOLOGY_AGGREGATES = ", ".join(
    f"avg({metric}) AS {metric}_mean, "
    + ", ".join(
        f"quantile_cont({metric}, {percentile / 100}) AS {metric}_p{percentile}"
        for percentile in (10, 50, 90)
    )
    for metric in (
        "tar_avg",
        "tar_min",
        "tar_max",
        "ur_avg",
        "chuva_mm_sum",
        "rn_sum_mj_m2",
    )
)
DAILY_CLIMATOLOGY = f"""
SELECT station_id, dayofyear(obs_date)::SMALLINT AS doy, count(*)::SMALLINT AS n_years, {_CLIMATOLOGY_AGGREGATES}
FROM ({DAILY_SUMMARY}) GROUP BY 1, 2"""

MONTHLY_PRECIP = f"""
SELECT station_id, make_date(year(day), month(day), 1) AS obs_month, sum(chuva_mm) AS precip_month_mm,
       count(DISTINCT day) AS days_observed,
       count(DISTINCT day) FILTER (chuva_mm IS NOT NULL) AS days_with_rain_value
FROM (SELECT *, {LOCAL_DATE} AS day FROM observations) GROUP BY 1, 2"""

EXTREME_EVENTS = f"""
WITH days AS (SELECT *, {utc_time("obs_date::TIMESTAMP")} AS began FROM ({DAILY_SUMMARY})),
candidates(station_id, category, event_at, value, unit, direction) AS (
    SELECT station_id, 'hottest_day', began, tar_max, 'C', -1 FROM days
    UNION ALL SELECT station_id, 'coldest_day', began, tar_min, 'C', 1 FROM days
    UNION ALL SELECT station_id, 'wettest_day', began, chuva_mm_sum, 'mm', -1 FROM days
    UNION ALL SELECT station_id, 'wettest_hour', recorded_at, chuva_mm, 'mm', -1 FROM observations
    UNION ALL SELECT station_id, 'windiest_hour', recorded_at, vvento_ms_avg, 'm/s', -1 FROM observations
    UNION ALL SELECT station_id, 'driest_month', {utc_time("obs_month::TIMESTAMP")}, precip_month_mm, 'mm', 1
              FROM ({MONTHLY_PRECIP}))
SELECT station_id, category, row_number() OVER standing AS rank, event_at, value, unit
FROM candidates
WINDOW standing AS (PARTITION BY station_id, category ORDER BY direction * round(value, 6) NULLS LAST, event_at)
QUALIFY rank <= 10"""

HOTTEST_DAY = f"FROM ({EXTREME_EVENTS}) WHERE category = 'hottest_day'"
COLDEST_DAY = f"FROM ({EXTREME_EVENTS}) WHERE category = 'coldest_day'"
WETTEST_DAY = f"FROM ({EXTREME_EVENTS}) WHERE category = 'wettest_day'"
WETTEST_HOUR = f"FROM ({EXTREME_EVENTS}) WHERE category = 'wettest_hour'"
WINDIEST_HOUR = f"FROM ({EXTREME_EVENTS}) WHERE category = 'windiest_hour'"
DRIEST_MONTH = f"FROM ({EXTREME_EVENTS}) WHERE category = 'driest_month'"

GDD_DAILY = f"""
SELECT station_id, obs_date, c.crop AS crop, c.base_temp_c AS base_temp_c,
       if(midrange > c.base_temp_c, midrange - c.base_temp_c, 0) AS gdd_daily
FROM (SELECT station_id, obs_date, (tar_min + tar_max) / 2 AS midrange, unnest((SELECT list(crops) FROM crops)) AS c
      FROM ({DAILY_SUMMARY}) WHERE tar_avg IS NOT NULL)"""

GROWING_DEGREE_DAYS = f"""
SELECT *, sum(gdd_daily) OVER (PARTITION BY station_id, crop, year(obs_date) ORDER BY obs_date) AS gdd_cumulative_year
FROM ({GDD_DAILY})"""

ET_INPUTS = f"""
SELECT station_id, {LOCAL_DATE} AS obs_date, (min(tar_avg) + max(tar_avg)) / 2 AS t_mean_c,
       avg(rn_avg) * 0.0864 AS rn_mj_m2_day, avg(vvento_ms_avg) AS u2_m_s, avg(ur_inst) AS rh_pct,
       coalesce(avg(patm_kpa_avg), 94) AS p_kpa, count(patm_kpa_avg) > 0 AS inputs_complete, sum(chuva_mm) AS precip_mm
FROM observations GROUP BY 1, 2"""

_VAPOUR_TERMS = """
0.6108 * exp(17.27 * t_mean_c / (t_mean_c + 237.3)) AS es_kpa, es_kpa * rh_pct / 100 AS ea_kpa,
4098 * es_kpa / (t_mean_c + 237.3) ** 2 AS delta_kpa_c, 0.000665 * p_kpa AS gamma_kpa_c"""

PSYCHROMETRICS = f"SELECT * EXCLUDE (precip_mm), {_VAPOUR_TERMS} FROM ({ET_INPUTS})"


def penman_monteith_sql(inputs_sql: str, energy_expr: str, wind_constant: int) -> str:
    """Return SQL that adds a Penman-Monteith ``et0`` column to a query of evapotranspiration inputs."""
    return f"""
SELECT *, {_VAPOUR_TERMS}, delta_kpa_c + gamma_kpa_c * (1 + 0.34 * u2_m_s) AS resistance,
       0.408 * delta_kpa_c * {energy_expr} / resistance AS by_radiation,
       gamma_kpa_c * {wind_constant} * u2_m_s * (es_kpa - ea_kpa) / (t_mean_c + 273) / resistance AS by_wind,
       by_radiation + by_wind AS et0
FROM ({inputs_sql})"""


WATER_BALANCE = f"""
SELECT station_id, obs_date, et0 AS et0_mm_day, precip_mm, precip_mm - et0 AS water_balance_mm, inputs_complete
FROM ({penman_monteith_sql(ET_INPUTS, "rn_mj_m2_day", 900)})"""

ET0 = f"SELECT station_id, obs_date, et0_mm_day, inputs_complete FROM ({WATER_BALANCE})"

REFERENCE_ET = f"""
SELECT * EXCLUDE (inputs_complete), sum(water_balance_mm) OVER recent AS water_balance_30d_mm, inputs_complete
FROM ({WATER_BALANCE}) WINDOW recent AS (PARTITION BY station_id ORDER BY obs_date ROWS 29 PRECEDING)"""

TRAILING_PRECIP = f"""
WITH months AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_month) AS n FROM ({MONTHLY_PRECIP}))
SELECT m.station_id, m.obs_month, m.w::SMALLINT AS window_months, sum(past.precip_month_mm) AS precip_window_mm
FROM (SELECT *, unnest([1, 3, 6, 12]) AS w FROM months) m
JOIN months past ON past.station_id = m.station_id AND m.n - past.n BETWEEN 0 AND m.w - 1
GROUP BY m.station_id, m.obs_month, m.w HAVING count(*) = m.w AND count(past.precip_month_mm) > 0"""

SEASONAL_ZSCORE = f"""
WITH totals AS (SELECT *, month(obs_month) AS month_no FROM ({TRAILING_PRECIP})),
seasons AS (SELECT station_id, window_months, month_no, avg(precip_window_mm) AS mu, stddev_pop(precip_window_mm) AS sd
            FROM totals GROUP BY ALL)
SELECT station_id, obs_month, window_months, precip_window_mm, mu AS precip_window_mean_mm,
       if(sd < 1e-9, 0, sd) AS precip_window_std_mm, if(sd < 1e-9, NULL, (precip_window_mm - mu) / sd) AS z_score
FROM totals JOIN seasons USING (station_id, window_months, month_no)"""

DROUGHT_INDEX = f"""
SELECT * EXCLUDE (z),
       ['extreme drought', 'severe drought', 'moderate drought', 'near normal', 'moderately wet', 'severely wet',
        'extremely wet'][coalesce(1 + (z > -2)::INT + (z > -1.5)::INT + (z > -1)::INT
                                    + (z >= 1)::INT + (z >= 1.5)::INT + (z >= 2)::INT, 7)] AS category
FROM (SELECT *, round(z_score, 9) AS z FROM ({SEASONAL_ZSCORE}))"""
