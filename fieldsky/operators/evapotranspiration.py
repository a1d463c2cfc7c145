"""Daily and hourly reference evapotranspiration (ET0), and the water balance (precipitation minus ET0)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions import evaporation
from fieldsky.functions.clock import STATION_TIMEZONE
from fieldsky.operators.degree_days import midrange_temperature
from fieldsky.operators.summaries import MJ_PER_WATT_DAY, daily_summary

# Fallback air pressure in kPa for years and stations without a barometer.
DEFAULT_PRESSURE_KPA = 94.0
# Converts a mean flux in W/m² to MJ/m² per hour.
MJ_PER_WATT_HOUR = 0.0036
# Soil heat flux as a fraction of hourly net radiation.
SOIL_HEAT_SHARE_BY_DAY = 0.1
SOIL_HEAT_SHARE_BY_NIGHT = 0.5


def _atmospheric_columns(default_kpa: float) -> list[Column]:
    """Return the wind, humidity and pressure columns of an hourly or daily summary, aliased for the ET0 equations."""
    pressure = F.col("patm_kpa_avg")
    return [
        F.col("vvento_avg").alias("u2_m_s"),
        F.col("ur_avg").alias("rh_pct"),
        F.coalesce(pressure, F.lit(default_kpa)).alias("p_kpa"),
        pressure.isNotNull().alias("inputs_complete"),
    ]


def et_inputs(
    daily_df: DataFrame,
    default_kpa: float = DEFAULT_PRESSURE_KPA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the daily water balance inputs. ``inputs_complete`` only indicates that pressure was measured."""
    return daily_df.select(
        "station_id",
        "obs_date",
        midrange_temperature().alias("t_mean_c"),
        F.col("rn_sum_mj_m2").alias("rn_mj_m2_day"),
        *_atmospheric_columns(default_kpa),
        F.col("chuva_mm_sum").alias("precip_mm"),
        *keep,
    )


def with_vapour_terms(inputs_df: DataFrame) -> DataFrame:
    """Add saturation and actual vapour pressure, the saturation curve slope and the psychrometric constant.

    Saturation pressure is evaluated at the mean temperature, not averaged over the maximum and minimum.
    """
    temperature = F.col("t_mean_c")
    saturation = F.col("es_kpa")
    return inputs_df.withColumn(
        "es_kpa", evaporation.saturation_pressure(temperature)
    ).withColumns(
        {
            "ea_kpa": saturation * F.col("rh_pct") / 100,
            "delta_kpa_c": evaporation.saturation_slope(temperature, saturation),
            "gamma_kpa_c": evaporation.psychrometric_constant(F.col("p_kpa")),
        }
    )


def _et0(energy_mj_m2: Column, wind_constant: float) -> Column:
    return evaporation.penman_monteith(
        energy_mj_m2=energy_mj_m2,
        temperature_c=F.col("t_mean_c"),
        wind_m_s=F.col("u2_m_s"),
        vapour_deficit_kpa=F.col("es_kpa") - F.col("ea_kpa"),
        slope=F.col("delta_kpa_c"),
        gamma=F.col("gamma_kpa_c"),
        wind_constant=wind_constant,
    )


def psychrometrics(
    daily_df: DataFrame, default_kpa: float = DEFAULT_PRESSURE_KPA
) -> DataFrame:
    """Return the daily evaporation inputs and vapour pressure terms, for use in other evaporation models."""
    return with_vapour_terms(et_inputs(daily_df, default_kpa)).drop("precip_mm")


def water_balance(
    daily_df: DataFrame,
    default_kpa: float = DEFAULT_PRESSURE_KPA,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return daily ET0, precipitation and their difference, followed by the ``keep`` columns. Nulls propagate."""
    et0 = _et0(F.col("rn_mj_m2_day"), evaporation.DAILY_WIND_CONSTANT)
    et0_df = with_vapour_terms(et_inputs(daily_df, default_kpa, keep)).withColumn(
        "et0_mm_day", et0
    )
    balance = (F.col("precip_mm") - F.col("et0_mm_day")).alias("water_balance_mm")
    return et0_df.select(
        "station_id",
        "obs_date",
        "et0_mm_day",
        "precip_mm",
        balance,
        "inputs_complete",
        *keep,
    )


def reference_et(
    daily_df: DataFrame,
    default_kpa: float = DEFAULT_PRESSURE_KPA,
    window_days: int = 30,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the daily water balance and its rolling sum over the last ``window_days`` observed days, spanning gaps."""
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy("obs_date")
        .rowsBetween(1 - window_days, Window.currentRow)
    )
    rolling_sum = (
        F.sum("water_balance_mm")
        .over(rolling_window)
        .alias(f"water_balance_{window_days}d_mm")
    )
    return water_balance(daily_df, default_kpa, keep).select(
        "station_id",
        "obs_date",
        "et0_mm_day",
        "precip_mm",
        "water_balance_mm",
        rolling_sum,
        "inputs_complete",
        *keep,
    )


def reference_et_filled(
    observations_df: DataFrame, rn_estimate: Column, zone: str = STATION_TIMEZONE
) -> DataFrame:
    """Compute :func:`reference_et` with missing net radiation imputed from ``rn_estimate``, plus the unfilled ET0.

    ``n_measured`` and ``n_estimated`` count each day's measured and imputed readings. No other input is imputed.
    """
    rn_measured = F.col("rn_avg")
    radiation_aggs = {
        "n_measured": F.count(rn_measured),
        "n_estimated": F.count(F.when(rn_measured.isNull(), rn_estimate)),
        "rn_mj_m2": F.avg(F.coalesce(rn_measured, rn_estimate)) * MJ_PER_WATT_DAY,
    }
    daily_df = daily_summary(
        observations_df,
        zone,
        also=[agg.alias(name) for name, agg in radiation_aggs.items()],
    )
    unfilled_df = water_balance(
        daily_df, keep=daily_df.drop("station_id", "obs_date").columns
    )
    filled_df = unfilled_df.withColumns(
        {"et0_unfilled_mm_day": F.col("et0_mm_day"), "rn_sum_mj_m2": F.col("rn_mj_m2")}
    )
    result_df = reference_et(filled_df, keep=[*radiation_aggs, "et0_unfilled_mm_day"])
    leading_cols = [
        "station_id",
        "obs_date",
        *radiation_aggs,
        "et0_mm_day",
        "et0_unfilled_mm_day",
    ]
    return result_df.select(*leading_cols, *result_df.drop(*leading_cols).columns)


def hourly_et0(
    hourly_df: DataFrame, default_kpa: float = DEFAULT_PRESSURE_KPA
) -> DataFrame:
    """Compute ET0 for each row of an hourly summary, accounting for soil heat flux."""
    inputs_df = hourly_df.select(
        "station_id",
        "hour_start",
        F.col("tar_avg").alias("t_mean_c"),
        (F.col("rn_avg") * MJ_PER_WATT_HOUR).alias("rn_mj_m2"),
        *_atmospheric_columns(default_kpa),
    )
    radiation = F.col("rn_mj_m2")
    soil_heat_flux = radiation * F.when(
        radiation > 0, SOIL_HEAT_SHARE_BY_DAY
    ).otherwise(SOIL_HEAT_SHARE_BY_NIGHT)
    et0 = _et0(radiation - soil_heat_flux, evaporation.HOURLY_WIND_CONSTANT)
    return with_vapour_terms(inputs_df).select(
        "station_id", "hour_start", et0.alias("et0_mm_hour"), "inputs_complete"
    )
