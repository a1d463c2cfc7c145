"""DuckDB SQL equivalents of the queries in :mod:`fieldsky.queries.climate` that can be expressed in SQL."""

from fieldsky.queries.marts_sql import (
    DAILY_CLIMATOLOGY,
    DAILY_SUMMARY,
    DROUGHT_INDEX,
    EXTREME_EVENTS,
    LOCAL_DATE,
    WATER_BALANCE,
    local_time,
    penman_monteith_sql,
)
from fieldsky.queries.quality_sql import NEIGHBOURING_STATIONS

HOURLY_SUMMARY = """
SELECT station_id, date_trunc('hour', recorded_at) AS hour_start,
       min(o.tar_avg) AS tar_min, avg(o.tar_avg) AS tar_avg, max(o.tar_avg) AS tar_max, avg(ur_inst) AS ur_avg,
       avg(vvento_ms_avg) AS vvento_avg, max(vvento_ms_avg) AS vvento_max, avg(o.qg_avg) AS qg_avg,
       avg(o.rn_avg) AS rn_avg, avg(o.patm_kpa_avg) AS patm_kpa_avg, sum(chuva_mm) AS chuva_mm_sum,
       count(*) AS obs_count
FROM observations o GROUP BY 1, 2"""

_HOURLY_INPUTS = f"""
SELECT *, tar_avg AS t_mean_c, ur_avg AS rh_pct, vvento_avg AS u2_m_s, coalesce(patm_kpa_avg, 94) AS p_kpa
FROM ({HOURLY_SUMMARY})"""

HOURLY_ET0 = f"""
SELECT station_id, hour_start, et0 AS et0_mm_hour, patm_kpa_avg IS NOT NULL AS inputs_complete
FROM ({penman_monteith_sql(_HOURLY_INPUTS, "rn_avg * 0.0036 * if(rn_avg > 0, 0.9, 0.5)", 37)})"""

DAILY_ANOMALIES = f"""
SELECT d.station_id, obs_date, n_years, tar_avg, tar_avg_mean AS tar_normal,
       if(abs(tar_avg - tar_normal) < 1e-9, 0, tar_avg - tar_normal) AS tar_anomaly,
       CASE WHEN tar_avg < tar_avg_p10 - 1e-9 THEN 'cold' WHEN tar_avg > tar_avg_p90 + 1e-9 THEN 'warm'
            WHEN tar_avg IS NOT NULL THEN 'normal' END AS tar_band,
       chuva_mm_sum, chuva_mm_sum_mean AS rain_normal,
       if(abs(chuva_mm_sum - rain_normal) < 1e-9, 0, chuva_mm_sum - rain_normal) AS rain_anomaly
FROM ({DAILY_SUMMARY}) d JOIN ({DAILY_CLIMATOLOGY}) n ON n.station_id = d.station_id AND doy = dayofyear(obs_date)"""

ANNUAL_CLIMATE_INDICES = f"""
SELECT station_id, year(obs_date)::INT AS obs_year, count(tar_min) AS temp_days, count(chuva_mm_sum) AS rain_days,
       count(*) FILTER (tar_min < 0) AS frost_days, count(*) FILTER (tar_min > 20) AS tropical_nights,
       count(*) FILTER (tar_max > 30) AS hot_days, count(*) FILTER (round(chuva_mm_sum, 6) >= 1) AS wet_days,
       count(*) FILTER (round(chuva_mm_sum, 6) >= 20) AS heavy_rain_days, avg(tar_max - tar_min) AS mean_range_c,
       sum(chuva_mm_sum) AS rain_total_mm, max(chuva_mm_sum) AS max_day_rain_mm
FROM ({DAILY_SUMMARY}) GROUP BY 1, 2"""

WIND_ROSE = """
SELECT station_id,
       CASE WHEN vvento_ms_avg < 0.5 THEN 'calm' WHEN dvento_g < 22.5 THEN 'N' WHEN dvento_g < 67.5 THEN 'NE'
            WHEN dvento_g < 112.5 THEN 'E' WHEN dvento_g < 157.5 THEN 'SE' WHEN dvento_g < 202.5 THEN 'S'
            WHEN dvento_g < 247.5 THEN 'SW' WHEN dvento_g < 292.5 THEN 'W' WHEN dvento_g < 337.5 THEN 'NW'
            ELSE 'N' END AS sector,
       count(*) AS n_readings, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share,
       avg(vvento_ms_avg) AS speed_mean, max(vvento_ms_avg) AS speed_max
FROM observations WHERE vvento_ms_avg IS NOT NULL AND dvento_g IS NOT NULL GROUP BY 1, 2"""

EXTREMES_BY_ERA = f"""
WITH labels AS MATERIALIZED (SELECT station_id, recorded_at, {LOCAL_DATE} AS day, equipment_era FROM observations),
records AS (SELECT *, {local_time("event_at")}::DATE AS day FROM ({EXTREME_EVENTS}) WHERE value IS NOT NULL),
eras AS (
    SELECT r.station_id, category, rank, coalesce(min(l.equipment_era), 'unknown') AS equipment_era
    FROM records r LEFT JOIN labels l
      ON l.station_id = r.station_id AND last_day(l.day) = last_day(r.day)
     AND CASE WHEN category LIKE '%hour' THEN recorded_at = event_at WHEN category LIKE '%day' THEN l.day = r.day
              ELSE true END
    GROUP BY 1, 2, 3)
SELECT category, equipment_era, count(*) AS n_events, count(*) FILTER (rank = 1) AS n_first,
       count(DISTINCT station_id) AS n_stations
FROM eras GROUP BY 1, 2"""

RAIN_INTENSITY_MAXIMA = f"""
WITH totals AS (
    SELECT station_id, year({LOCAL_DATE})::INT AS obs_year, duration_hours, recorded_at,
           sum(chuva_mm) OVER (PARTITION BY station_id, duration_hours ORDER BY epoch_us(recorded_at)
                               RANGE duration_hours * 3600000000 - 1 PRECEDING) AS rain
    FROM (SELECT *, unnest([1, 6, 24, 72]) AS duration_hours FROM observations WHERE chuva_mm IS NOT NULL))
SELECT station_id, obs_year, duration_hours, max(rain) AS max_rain_mm,
       first(recorded_at ORDER BY round(rain, 6) DESC, recorded_at) AS ended_at
FROM totals GROUP BY 1, 2, 3"""

RAIN_RETURN_LEVELS = f"""
WITH covered AS (
    SELECT station_id, year({LOCAL_DATE}) AS obs_year, count(DISTINCT {LOCAL_DATE}) AS days
    FROM observations WHERE chuva_mm IS NOT NULL GROUP BY 1, 2),
moments AS (
    SELECT station_id, duration_hours, count(*) AS n_years, avg(days) AS mean_days, avg(max_rain_mm) AS m,
           stddev_samp(max_rain_mm) AS s, unnest([2, 5, 10, 25, 50, 100]) AS return_years
    FROM ({RAIN_INTENSITY_MAXIMA}) JOIN covered USING (station_id, obs_year) GROUP BY 1, 2)
SELECT station_id, duration_hours, return_years, n_years, mean_days, m - 0.5772156649 * b AS location_mm, b AS scale_mm,
       location_mm - b * ln(ln(return_years / (return_years - 1))) AS depth_mm,
       depth_mm / duration_hours AS intensity_mm_h
FROM (SELECT *, if(s < 1e-6, 0, s) * sqrt(6) / pi() AS b FROM moments) WHERE n_years >= 5"""

_DATE_RUN_ID = "obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS run"

DRY_SPELLS = f"""
WITH days AS (SELECT station_id, obs_date, round(chuva_mm_sum, 6) >= 1 AS wet FROM ({DAILY_SUMMARY})),
spells AS (SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days
           FROM (SELECT *, {_DATE_RUN_ID} FROM days WHERE NOT wet) GROUP BY station_id, run)
SELECT s.*, coalesce(wet, false) AS ended_by_rain
FROM spells s LEFT JOIN days d ON d.station_id = s.station_id AND obs_date = end_date + 1 WHERE n_days >= 5"""

HEAT_WAVES = f"""
WITH days AS (SELECT *, tar_max - quantile_cont(tar_max, 0.9) OVER (PARTITION BY station_id, month(obs_date)) AS excess
              FROM ({DAILY_SUMMARY}))
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_days,
       max(tar_max) AS peak_c, sum(excess) AS excess_degree_days
FROM (SELECT *, {_DATE_RUN_ID} FROM days WHERE excess > 1e-9) GROUP BY station_id, run HAVING n_days >= 3"""

STORM_SYSTEMS = f"""
WITH RECURSIVE heavy AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY obs_date, station_id) AS id, station_id, obs_date, chuva_mm_sum
    FROM ({DAILY_SUMMARY}) WHERE round(chuva_mm_sum, 6) >= 10),
near AS (FROM (SELECT station_id, other_id FROM ({NEIGHBOURING_STATIONS})
               UNION SELECT station_id, station_id FROM heavy)),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other FROM heavy a JOIN near USING (station_id)
    JOIN heavy b ON b.station_id = other_id AND abs(a.obs_date - b.obs_date) <= 1),
reachable(id, other) AS (
    SELECT id, id FROM heavy UNION SELECT r.id, l.other FROM reachable r JOIN links l ON l.one = r.other)
SELECT min(obs_date) AS start_date, arg_min(station_id, id) AS first_station_id, max(obs_date) AS end_date,
       count(DISTINCT station_id) AS n_stations, count(*) AS n_station_days, max(chuva_mm_sum) AS max_day_rain_mm
FROM heavy JOIN (SELECT id, min(other) AS root FROM reachable GROUP BY id) USING (id) GROUP BY root"""

DROUGHT_EPISODES = f"""
SELECT station_id, window_months, min(obs_month) AS start_month, max(obs_month) AS end_month, count(*) AS n_months,
       min(z_score) AS lowest_z, -sum(z_score) AS severity
FROM (SELECT *, obs_month - to_months((row_number() OVER series)::INT) AS run FROM ({DROUGHT_INDEX})
      WHERE round(z_score, 9) <= -1 WINDOW series AS (PARTITION BY station_id, window_months ORDER BY obs_month))
GROUP BY station_id, window_months, run"""

REGIONAL_DROUGHT_SHARE = f"""
SELECT coalesce(s.region_name, 'unknown') AS region_name, obs_month, window_months, count(*) AS n_stations,
       count(*) FILTER (category LIKE '%drought') AS n_drought,
       count(*) FILTER (category = 'extreme drought') AS n_extreme, n_drought / n_stations AS drought_share
FROM ({DROUGHT_INDEX}) LEFT JOIN stations s USING (station_id) WHERE z_score IS NOT NULL GROUP BY 1, 2, 3"""

SOIL_WATER_BUCKET = f"""
WITH histories AS (
    SELECT station_id, list(obs_date ORDER BY obs_date) AS dates,
           list([coalesce(water_balance_mm, 0)] ORDER BY obs_date) AS changes
    FROM ({WATER_BALANCE}) GROUP BY 1),
days AS (
    SELECT station_id, unnest(dates) AS obs_date,
           unnest(list_reduce(changes, lambda xs, day: list_append(xs, least(greatest(xs[-1], 0), 100) + day[1]),
                              [100::DOUBLE])[2:]) AS x
    FROM histories)
SELECT station_id, obs_date, least(greatest(x, 0), 100) AS storage_mm, greatest(x - 100, 0) AS runoff_mm,
       greatest(-x, 0) AS unmet_mm
FROM days"""

_VALID_PLANTINGS = """
SELECT p.* EXCLUDE (crop), c.* FROM plantings p JOIN crops c ON c.crop = lower(trim(p.crop, ' '))
WHERE station_id IS NOT NULL AND planted_on IS NOT NULL AND season_days > 0"""
_IN_SEASON = "d.station_id = p.station_id AND obs_date - planted_on BETWEEN 0 AND season_days - 1"

GDD_SINCE_PLANTING = f"""
WITH days AS (
    SELECT p.*, obs_date, greatest((tar_max + tar_min) / 2 - base_temp_c, 0) AS gdd,
           sum(gdd) OVER (PARTITION BY planting_id ORDER BY obs_date) AS so_far
    FROM ({_VALID_PLANTINGS}) p LEFT JOIN ({DAILY_SUMMARY}) d ON {_IN_SEASON} AND tar_avg IS NOT NULL)
SELECT planting_id, station_id, crop, planted_on, count(obs_date) AS n_days, sum(gdd) AS gdd_total,
       min(obs_date) FILTER (round(so_far, 6) >= maturity_gdd) AS maturity_date
FROM days GROUP BY 1, 2, 3, 4"""

_WATER_NEEDS = f"""
SELECT planting_id, obs_date, precip_mm, greatest(kc * et0_mm_day, 0) AS need
FROM (SELECT *, CASE WHEN 4 * (obs_date - planted_on) < season_days THEN kc_ini
                     WHEN 4 * (obs_date - planted_on) < 3 * season_days THEN kc_mid ELSE kc_end END AS kc
      FROM ({_VALID_PLANTINGS}) p JOIN ({WATER_BALANCE}) d ON {_IN_SEASON})
WHERE kc IS NOT NULL AND water_balance_mm IS NOT NULL"""

CROP_WATER_REQUIREMENT = f"""
SELECT planting_id, count(obs_date) AS n_days, coalesce(sum(need), 0) AS need_mm,
       coalesce(sum(precip_mm), 0) AS rain_mm, greatest(need_mm - rain_mm, 0) AS shortfall_mm,
       10 * area_ha * shortfall_mm AS shortfall_m3
FROM ({_VALID_PLANTINGS}) LEFT JOIN ({_WATER_NEEDS}) USING (planting_id) GROUP BY planting_id, area_ha"""

IRRIGATION_SCHEDULE = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY planting_id ORDER BY obs_date) AS n FROM ({_WATER_NEEDS})),
deficits(planting_id, n, obs_date, deficit) AS (
    SELECT planting_id, n, obs_date, greatest(need - precip_mm, 0) FROM days WHERE n = 1
    UNION ALL
    SELECT d.planting_id, d.n, d.obs_date, greatest(if(deficit >= 40, 0, deficit) + need - precip_mm, 0)
    FROM deficits f JOIN days d ON d.planting_id = f.planting_id AND d.n = f.n + 1)
SELECT planting_id, (row_number() OVER (PARTITION BY planting_id ORDER BY n))::INT AS irrigation_no, obs_date,
       deficit AS amount_mm
FROM deficits WHERE deficit >= 40"""

SOWING_CALENDAR = f"""
WITH days AS (
    SELECT *, unnest((SELECT list(crops) FROM crops WHERE season_days > 0), recursive := true)
    FROM ({WATER_BALANCE}) JOIN (SELECT station_id, obs_date, tar_min, tar_max FROM ({DAILY_SUMMARY}))
    USING (station_id, obs_date)),
season_days AS (
    SELECT *, obs_date - i::INT AS sown,
           et0_mm_day * if(4 * i < season_days, kc_ini, if(4 * i < 3 * season_days, kc_mid, kc_end)) AS need
    FROM (SELECT *, unnest([n FOR n IN range(season_days) IF day(obs_date - n::INT) IN (1, 11, 21)]) AS i FROM days)),
seasons AS (
    SELECT station_id, crop, sown, greatest(sum(if(need < 0, 0, need) - precip_mm), 0) AS shortfall,
           round(sum(greatest((tar_min + tar_max) / 2 - base_temp_c, 0)), 6) >= any_value(maturity_gdd) AS matured
    FROM season_days GROUP BY 1, 2, 3 HAVING 5 * count(need + precip_mm) >= 4 * any_value(season_days))
SELECT station_id, crop, month(sown)::INT AS sowing_month, day(sown)::INT AS sowing_day, count(*) AS n_seasons,
       avg(shortfall) AS mean_shortfall_mm, quantile_cont(shortfall, 0.8) AS p80_shortfall_mm,
       avg(matured::INT) AS matured_share
FROM seasons GROUP BY 1, 2, 3, 4"""
