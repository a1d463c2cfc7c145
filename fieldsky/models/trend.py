"""Fit each station's temperature trend jointly with its annual cycle."""

import math
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.numeric import clamp_non_negative, total

ORIGIN = date(2010, 1, 1)
MIN_SPAN_DAYS = 730
_REGRESSION_TERMS = ("trend_c_per_year", "cos_c", "sin_c")
_TARGET_COLUMN = "tar_avg"


def _covariance_column_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _covariance_determinant(columns: list[str]) -> Column:
    """Return the determinant of the 3x3 matrix of covariances between the regression terms and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(term, column) for column in columns]
        for term in _REGRESSION_TERMS
    )
    return F.expr(
        f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
    )


def temperature_trend(daily: DataFrame) -> DataFrame:
    """Regress each station's daily mean temperature on years since 2010 and one annual harmonic by least squares.

    A station needs two years of data and all twelve months to separate trend from seasonality. The fit uses
    only means and covariances, so it takes a single aggregation and is solved with Cramer's rule.
    """
    years = F.datediff("obs_date", F.lit(ORIGIN)) / 365.25
    terms = dict(
        zip(
            _REGRESSION_TERMS, (years, F.cos(years * math.tau), F.sin(years * math.tau))
        )
    )
    variables = (*_REGRESSION_TERMS, _TARGET_COLUMN)
    moments = (
        daily.filter(F.col(_TARGET_COLUMN).isNotNull())
        .withColumns(terms)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("n_days"),
            F.expr("bit_count(bit_or(shiftleft(1, month(obs_date))))").alias("months"),
            F.datediff(F.max("obs_date"), F.min("obs_date")).alias("span_days"),
            *[F.avg(name).alias(f"mean_{name}") for name in variables],
            *[
                F.covar_pop(a, b).alias(_covariance_column_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            ],
        )
        .filter((F.col("months") == 12) & (F.col("span_days") >= MIN_SPAN_DAYS))
    )
    denominator = _covariance_determinant(list(_REGRESSION_TERMS))
    fitted = moments.withColumns(
        {
            term: F.try_divide(
                _covariance_determinant(
                    [_TARGET_COLUMN if t == term else t for t in _REGRESSION_TERMS]
                ),
                denominator,
            )
            for term in _REGRESSION_TERMS
        }
    )
    intercept = F.col(f"mean_{_TARGET_COLUMN}") - total(
        F.col(term) * F.col(f"mean_{term}") for term in _REGRESSION_TERMS
    )
    explained_variance = total(
        F.col(term) * F.col(_covariance_column_name(term, _TARGET_COLUMN))
        for term in _REGRESSION_TERMS
    )
    rmse = F.sqrt(
        clamp_non_negative(
            F.col(_covariance_column_name(_TARGET_COLUMN, _TARGET_COLUMN))
            - explained_variance
        )
    )
    return fitted.select(
        "station_id",
        "n_days",
        intercept.alias("level_c"),
        *_REGRESSION_TERMS,
        rmse.alias("rmse_c"),
    )
