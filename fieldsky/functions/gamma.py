"""Gamma and normal distribution functions implemented as column expressions."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsky.functions.numeric import total

_SERIES_SHIFT = 8
_SHAPE_ITERATIONS = 20

# Acklam's rational approximations of the normal quantile, highest power first. The relative error is about 1e-9.
_CENTRAL_NUMERATOR_COEFFS = (
    -39.69683028665376,
    220.9460984245205,
    -275.9285104469687,
    138.3577518672690,
    -30.66479806614716,
    2.506628277459239,
)
_CENTRAL_DENOMINATOR_COEFFS = (
    -54.47609879822406,
    161.5858368580409,
    -155.6989798598866,
    66.80131188771972,
    -13.28068155288572,
    1.0,
)
_TAIL_NUMERATOR_COEFFS = (
    -0.007784894002430293,
    -0.3223964580411365,
    -2.400758277161838,
    -2.549732539343734,
    4.374664141464968,
    2.938163982698783,
)
_TAIL_DENOMINATOR_COEFFS = (
    0.007784695709041462,
    0.3224671290700398,
    2.445134137142996,
    3.754408661907416,
    1.0,
)
_TAIL_PROBABILITY = 0.02425


def _log_minus_digamma(x: Column) -> Column:
    """Compute ``ln x - digamma(x)`` from its asymptotic series to avoid catastrophic cancellation."""
    inverse = 1.0 / (x + _SERIES_SHIFT)
    inverse_sq = inverse * inverse
    series = inverse / 2 + inverse_sq * (
        1 / 12 - inverse_sq * (1 / 120 - inverse_sq * (1 / 252 - inverse_sq / 240))
    )
    return (
        series
        + total(1.0 / (x + i) for i in range(_SERIES_SHIFT))
        - F.log1p(_SERIES_SHIFT / x)
    )


def gamma_shape(log_mean_ratio: Column) -> Column:
    """Estimate the gamma shape by maximum likelihood from a sample's ``ln(mean x) - mean(ln x)``, which must be > 0.

    The shape ``k`` solves ``ln k - digamma(k) = log_mean_ratio``. The left side is nearly proportional to
    ``1 / k``, so scaling ``k`` by the ratio of the two sides reduces the error at least fivefold per iteration.
    """
    iterations = F.array_repeat(F.lit(0), _SHAPE_ITERATIONS)
    return F.aggregate(
        iterations,
        0.5 / log_mean_ratio,
        lambda shape, _: shape * _log_minus_digamma(shape) / log_mean_ratio,
    )


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        F.lit(coefficients[0]),
    )


def _log_gamma(x: Column) -> Column:
    """Compute log-gamma with Stirling's series, shifting the argument into the range where the series is accurate."""
    shifted = x + _SERIES_SHIFT
    series = (
        _evaluate_polynomial(
            1.0 / (shifted * shifted), (-1 / 1680, 1 / 1260, -1 / 360, 1 / 12)
        )
        / shifted
    )
    shift_correction = total(F.log(x + i) for i in range(_SERIES_SHIFT))
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - shift_correction
    )


def gamma_cdf(value: Column, shape: Column, scale: Column) -> Column:
    """Compute the gamma CDF from its power series, choosing the number of terms per row.

    Values large enough for the result to round to 1 are capped, which bounds the number of terms.
    """
    x = F.least(value / scale, shape + 10 * F.sqrt(shape) + 40)
    num_terms = F.ceil(F.greatest(x - shape, F.lit(0.0)) + 8 * F.sqrt(x) + 12)
    series = F.aggregate(
        F.sequence(num_terms, F.lit(1)),
        F.lit(1.0),
        lambda acc, n: 1 + acc * x / (shape + n),
    )
    return F.when(
        x > 0, F.exp(shape * F.log(x) - x - _log_gamma(shape + 1)) * series
    ).otherwise(0.0)


def normal_quantile(probability: Column) -> Column:
    """Compute the standard normal quantile (inverse CDF) of a non-null probability; infinite at 0 and 1."""
    offset = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    offset_sq = offset * offset
    tail_arg = F.sqrt(-2 * F.log(tail_prob))
    sign = F.signum(offset)
    return (
        F.when(tail_prob <= 0, sign * math.inf)
        .when(
            tail_prob < _TAIL_PROBABILITY,
            -sign
            * _evaluate_polynomial(tail_arg, _TAIL_NUMERATOR_COEFFS)
            / _evaluate_polynomial(tail_arg, _TAIL_DENOMINATOR_COEFFS),
        )
        .otherwise(
            offset
            * _evaluate_polynomial(offset_sq, _CENTRAL_NUMERATOR_COEFFS)
            / _evaluate_polynomial(offset_sq, _CENTRAL_DENOMINATOR_COEFFS)
        )
    )
