"""Estimate net radiation from common sensors, so evapotranspiration can be computed where it is not measured."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import (
    STATION_TIMEZONE,
    to_zoned_datetime,
    timestamp_literal,
)
from fieldsky.functions.numeric import clamp, total
from fieldsky.models.training import (
    TEST_FROM,
    Backtest,
    evaluate,
    fit_and_save,
    assemble_features,
)
from fieldsky.schema import VALID_RANGES

# Global radiation determines the shortwave gain; temperature and humidity determine the longwave loss.
FEATURES = ("qg_avg", "tar_avg", "ur_inst")


def _recorded_before(day: date, timezone: str) -> Column:
    return F.col("recorded_at") < timestamp_literal(to_zoned_datetime(day, timezone))


def _select_training_rows(
    observations: DataFrame, test_from: date, timezone: str
) -> DataFrame:
    return observations.dropna(subset=[*FEATURES, "rn_avg"]).filter(
        _recorded_before(test_from, timezone)
    )


def fit_net_radiation(
    observations: DataFrame,
    model_dir: str,
    test_from: date = TEST_FROM,
    timezone: str = STATION_TIMEZONE,
) -> GeneralizedLinearRegressionModel | None:
    """Fit on readings before ``test_from`` and return the model saved in ``model_dir``, or None if there are none."""
    train_df = _select_training_rows(observations, test_from, timezone)
    return (
        None
        if train_df.isEmpty()
        else fit_and_save(assemble_features(train_df, FEATURES), "rn_avg", model_dir)
    )


def net_radiation_estimate(model: GeneralizedLinearRegressionModel | None) -> Column:
    """Return the estimate clamped to the sensor's valid range, or null if the model or any feature is missing."""
    if model is None:
        return F.lit(None).cast("double")
    estimate = model.intercept + total(
        F.col(name) * float(slope) for name, slope in zip(FEATURES, model.coefficients)
    )
    return F.when(estimate.isNotNull(), clamp(estimate, *VALID_RANGES["rn_avg"]))


def estimate_net_radiation(
    readings: DataFrame, model: GeneralizedLinearRegressionModel | None
) -> DataFrame:
    """Add the model's prediction to the readings as ``rn_estimate``."""
    return readings.withColumn("rn_estimate", net_radiation_estimate(model))


def backtest_net_radiation(
    observations: DataFrame,
    model_dir: str,
    test_from: date = TEST_FROM,
    timezone: str = STATION_TIMEZONE,
) -> Backtest:
    """Fit a model, save it in ``model_dir`` and estimate net radiation for every reading that has all features.

    ``data_split`` labels each row as train, test or fill. The baseline is a simple linear regression of net on
    global radiation. Without training rows, no model is fitted and the estimates are null.
    """
    measured = F.col("rn_avg")
    global_radiation = F.col("qg_avg")
    in_train_period = _recorded_before(test_from, timezone)
    split = (
        F.when(measured.isNull(), "fill")
        .when(in_train_period, "train")
        .otherwise("test")
    )
    model = fit_net_radiation(observations, model_dir, test_from, timezone)
    predictions = estimate_net_radiation(
        observations.dropna(subset=list(FEATURES)), model
    ).select(
        "station_id",
        "recorded_at",
        split.alias("data_split"),
        global_radiation,
        measured,
        "rn_estimate",
    )

    train_df = _select_training_rows(observations, test_from, timezone)
    slope, mean_x, mean_y = train_df.agg(
        F.regr_slope(measured, global_radiation),
        F.avg(global_radiation),
        F.avg(measured),
    ).first()
    baseline = F.lit(mean_y) + (slope or 0.0) * (global_radiation - F.lit(mean_x))
    test_df = predictions.filter(~in_train_period & measured.isNotNull())
    return evaluate(
        predictions,
        test_df,
        actual=measured,
        model=F.col("rn_estimate"),
        baseline=baseline,
        metric="rmse",
        folder=model_dir,
    )
