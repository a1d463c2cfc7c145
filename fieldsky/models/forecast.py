"""Next-day forecasts of mean temperature and rain.

A single model is shared by all stations. Station-specific features use only that station's earlier days, so the
model generalizes to unseen stations and no data leaks from the target day.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.numeric import clamp, round_for_comparison
from fieldsky.models.training import (
    TEST_FROM,
    Backtest,
    evaluate,
    fit_and_save,
    assemble_features,
)
from fieldsky.operators.summaries import WET_DAY_MM
from fieldsky.schema import VALID_RANGES
from fieldsky.session import checkpoint

TEMPERATURE_FEATURES = (
    "off_two_days",
    "off_week",
    "off_month",
    "season_cos",
    "season_sin",
)
RAIN_FEATURES = (
    "wet_yesterday",
    "rain_yesterday",
    "wet_week",
    "wet_month",
    "season_cos",
    "season_sin",
)


def _trailing_mean(value: Column | str, days: int) -> Column:
    """Return the station's mean over the preceding ``days`` calendar days, or null if they have no values."""
    return F.avg(value).over(
        Window.partitionBy("station_id").orderBy("day_no").rangeBetween(-days, -1)
    )


def _select_target_days(daily: DataFrame, target_col: str) -> DataFrame:
    angle = F.dayofyear("obs_date") * (math.tau / 365.25)
    return daily.filter(F.col(target_col).isNotNull()).select(
        "station_id",
        F.col("obs_date").alias("target_date"),
        F.unix_date("obs_date").alias("day_no"),
        target_col,
        F.cos(angle).alias("season_cos"),
        F.sin(angle).alias("season_sin"),
    )


def build_temperature_examples(daily: DataFrame) -> DataFrame:
    """Build examples whose features are trailing mean temperatures relative to the previous day.

    Both the target day and the previous day must have a mean temperature.
    """
    previous = _trailing_mean("tar_avg", 1)
    return (
        _select_target_days(daily, "tar_avg")
        .withColumns(
            {
                "previous_c": previous,
                "off_two_days": _trailing_mean("tar_avg", 2) - previous,
                "off_week": _trailing_mean("tar_avg", 7) - previous,
                "off_month": _trailing_mean("tar_avg", 30) - previous,
                "change_c": F.col("tar_avg") - previous,
            }
        )
        .filter(F.col("previous_c").isNotNull())
        .withColumnRenamed("tar_avg", "actual_c")
    )


def backtest_temperature(
    daily: DataFrame, folder: str, test_from: date = TEST_FROM
) -> Backtest:
    """Forecast each day from ``test_from`` onward as the previous day's temperature plus a predicted change.

    The baseline is persistence (no change), which is also the fallback when there is no training data.
    """
    examples = assemble_features(
        checkpoint(build_temperature_examples(daily)), TEMPERATURE_FEATURES
    )
    train_df = examples.filter(F.col("target_date") < test_from)
    test_df = examples.filter(F.col("target_date") >= test_from)
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        test_df = fit_and_save(train_df, "change_c", folder).transform(test_df)

    previous = F.col("previous_c")
    actual = F.col("actual_c")
    forecast = clamp(previous + F.col("prediction"), *VALID_RANGES["tar_avg"])
    forecasts = test_df.select(
        "station_id", "target_date", previous, actual, forecast.alias("forecast_c")
    )
    return evaluate(
        forecasts,
        test_df,
        actual=actual,
        model=forecast,
        baseline=previous,
        metric="rmse",
        folder=folder,
    )


def build_rain_examples(daily: DataFrame) -> DataFrame:
    """Build examples with a wet-day label and lagged rain features.

    Both the target day and the previous day must have a rain total.
    """
    return (
        _select_target_days(daily, "chuva_mm_sum")
        .withColumn(
            "wet_today",
            (round_for_comparison(F.col("chuva_mm_sum")) >= WET_DAY_MM).cast("double"),
        )
        .withColumns(
            {
                "wet_yesterday": _trailing_mean("wet_today", 1),
                "rain_yesterday": F.log1p(_trailing_mean("chuva_mm_sum", 1)),
                "wet_week": _trailing_mean("wet_today", 7),
                "wet_month": _trailing_mean("wet_today", 30),
            }
        )
        .filter(F.col("wet_yesterday").isNotNull())
    )


def backtest_rain(
    daily: DataFrame, folder: str, test_from: date = TEST_FROM
) -> Backtest:
    """Predict the probability that each day from ``test_from`` onward is wet, using logistic regression.

    The baseline is the fraction of wet training days, or 0.5 if there are no training days. It is also the
    fallback forecast when the training set is empty or contains a single class.
    """
    examples = assemble_features(checkpoint(build_rain_examples(daily)), RAIN_FEATURES)
    train_df = examples.filter(F.col("target_date") < test_from)
    test_df = examples.filter(F.col("target_date") >= test_from)
    label = F.col("wet_today")
    base_rate = train_df.agg(F.coalesce(F.avg(label), F.lit(0.5))).first()[0]
    if base_rate in (0, 1) or train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(base_rate))
    else:
        test_df = fit_and_save(
            train_df, "wet_today", folder, family="binomial"
        ).transform(test_df)

    probability = F.col("prediction")
    forecasts = test_df.select(
        "station_id",
        "target_date",
        (F.col("wet_yesterday") == 1).alias("wet_before"),
        (label == 1).alias("wet"),
        probability.alias("wet_probability"),
    )
    return evaluate(
        forecasts,
        test_df,
        actual=label,
        model=probability,
        baseline=F.lit(base_rate),
        metric="brier",
        folder=folder,
    )
