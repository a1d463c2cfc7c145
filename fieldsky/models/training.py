"""Train, save and evaluate models using a time-based train/test split."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.sources.table import Manifest

# First local date of the test set. Models are trained on earlier dates.
TEST_FROM = date(2018, 1, 1)
# Keeps the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """A model's predictions, with the test errors of the model and of a naive baseline."""

    predictions: DataFrame
    metric: str
    test_rows: int
    model_error: float | None
    baseline_error: float | None


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that the estimators expect."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def load_model(folder: str) -> GeneralizedLinearRegressionModel:
    """Load the model that :func:`fit_and_save` wrote to ``folder``."""
    return GeneralizedLinearRegressionModel.load(f"{folder}/model")


def fit_and_save(
    train_df: DataFrame, label_col: str, folder: str, family: str = "gaussian"
) -> GeneralizedLinearRegressionModel:
    """Fit a linear model, save it to ``folder`` and return the reloaded model.

    ``folder`` must not already contain a model. Least squares takes one pass over the data, and logistic
    regression takes several.
    """
    estimator = GeneralizedLinearRegression(
        family=family, labelCol=label_col, regParam=_RIDGE_PENALTY, tol=1e-4
    )
    estimator.fit(train_df).save(f"{folder}/model")
    return load_model(folder)


def evaluate(
    predictions: DataFrame,
    test_df: DataFrame,
    *,
    actual: Column,
    model: Column,
    baseline: Column,
    metric: str,
    folder: str,
) -> Backtest:
    """Compute ``rmse`` or ``brier`` on the test set, log it and record it in the model folder's manifest."""

    def compute_error(predicted: Column) -> Column:
        mse = F.avg((predicted - actual) ** 2)
        return F.sqrt(mse) if metric == "rmse" else mse

    scores = test_df.agg(
        F.count("*").alias("test_rows"),
        compute_error(model).alias("model_error"),
        compute_error(baseline).alias("baseline_error"),
    ).first()
    manifest = Manifest(test_df.sparkSession, folder)
    manifest.update(manifest.load(), metric=metric, **scores.asDict())
    _log.info("%s on %d test rows: model %s, baseline %s", metric, *scores)
    return Backtest(predictions, metric, *scores)
