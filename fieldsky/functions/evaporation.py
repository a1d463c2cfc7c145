"""The FAO-56 Penman-Monteith equation and its terms (Allen et al. 1998, equations 6, 8, 11, 13 and 53)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constant in the aerodynamic term for the short grass reference crop, by time step.
DAILY_WIND_CONSTANT = 900.0
HOURLY_WIND_CONSTANT = 37.0


def saturation_pressure(temperature_c: Column) -> Column:
    """Compute the saturation vapour pressure in kPa."""
    return 0.6108 * F.exp(17.27 * temperature_c / (temperature_c + 237.3))


def saturation_slope(temperature_c: Column, saturation_kpa: Column) -> Column:
    """Compute the slope of the saturation vapour pressure curve in kPa/°C."""
    return 4098.0 * saturation_kpa / (temperature_c + 237.3) ** 2


def psychrometric_constant(pressure_kpa: Column) -> Column:
    """Compute the psychrometric constant in kPa/°C."""
    return 0.000665 * pressure_kpa


def penman_monteith(
    *,
    energy_mj_m2: Column,
    temperature_c: Column,
    wind_m_s: Column,
    vapour_deficit_kpa: Column,
    slope: Column,
    gamma: Column,
    wind_constant: float,
) -> Column:
    """Compute reference evapotranspiration (well-watered grass) in mm per time step. Negative values indicate dew."""
    radiative = 0.408 * slope * energy_mj_m2
    aerodynamic = (
        gamma * wind_constant / (temperature_c + 273.0) * wind_m_s * vapour_deficit_kpa
    )
    return (radiative + aerodynamic) / (slope + gamma * (1.0 + 0.34 * wind_m_s))
