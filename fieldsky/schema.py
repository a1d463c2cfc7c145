"""Weather station measures, their valid ranges and the table schemas."""

# The 22 measures in column order, each with its physically valid range (inclusive).
VALID_RANGES: dict[str, tuple[float, float]] = {
    "tar_avg": (-5, 50),  # air temperature, °C
    "ur_inst": (0, 100),  # relative humidity, %
    "vvento_ms_avg": (0, 60),  # wind speed, m/s
    "dvento_g": (0, 360),  # wind direction, degrees
    "qg_avg": (0, 1500),  # global radiation, W/m²
    "par_avg": (0, 3000),  # photosynthetically active radiation, µmol/m²/s
    "rn_avg": (-200, 1500),  # net radiation, W/m²
    "chuva_mm": (0, 200),  # rainfall per logging interval, mm
    "dvento_sd1_wvt": (0, 360),  # standard deviation of wind direction, degrees
    "battv_avg": (0, 20),  # battery voltage, V
    "patm_kpa_avg": (90, 105),  # air pressure, kPa
    "rqg_avg": (0, 1500),  # reflected radiation, W/m²
    "qatm_avg": (0, 700),  # downward longwave radiation, W/m²
    "qsup_avg": (0, 700),  # upward longwave radiation, W/m²
    "boc_avg": (-500, 500),  # thermal sensor
    "bol_avg": (-500, 500),  # thermal sensor
    "albedo_avg": (0, 1),  # albedo
    "qatmc_avg": (0, 700),  # corrected downward longwave radiation, W/m²
    "qsupc_avg": (0, 700),  # corrected upward longwave radiation, W/m²
    "vvento_ms_s_wvt": (0, 60),  # scalar wind speed, m/s
    "dvento_d1_wvt": (0, 360),  # vector wind direction, degrees
    "painelt": (-10, 80),  # logger panel temperature, °C
}

MEASURES = tuple(VALID_RANGES)
# Connected loggers send only the first eleven measures.
FEED_MEASURES = MEASURES[:11]


def columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


OBSERVATION_COLUMNS = (
    "station_id",
    "recorded_at",
    "equipment_era",
    *MEASURES,
    "source_url",
)

# All timestamps are stored as TIMESTAMP_NTZ in UTC, so results do not depend on the session time zone.
OBSERVATIONS = (
    "station_id bigint, recorded_at timestamp_ntz, equipment_era string, "
    f"{columns_ddl(MEASURES, 'double')}, source_url string"
)
LOGGER_FEED = (
    "message_id bigint, station_id bigint, recorded_at timestamp_ntz, received_at timestamp_ntz, "
    f"{columns_ddl(FEED_MEASURES, 'double')}"
)
SHEET_FILES = "file_id bigint, station_id bigint, source_year int, source_url string, fetched_at timestamp_ntz, content binary"
BRONZE_CATALOG = "station_id bigint, table_name string, created_at timestamp_ntz"
STATIONS = (
    "station_id bigint, station_name string, region_name string, latitude double, longitude double, "
    "elevation_m double, interval_minutes int"
)
CROP_SEED = "crop string, base_temp_c double, notes string"
CROPS = f"{CROP_SEED}, season_days int, maturity_gdd double, kc_ini double, kc_mid double, kc_end double"
PLANTINGS = "planting_id bigint, station_id bigint, crop string, planted_on date, area_ha double"
