"""Detect sensor faults by scoring readings in which one sensor is inconsistent with the others.

A station's sensors form correlated groups: solar radiation and the solar-charged battery; air, longwave and logger
panel sensors; the two wind speeds. A Gaussian model per station and group learns these correlations, along with
daily and annual cycles, and predicts each sensor from the rest. Sensor availability varies, so a separate model is
fitted for each observed subset of a group, using all readings that have at least that subset.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.operators.relational import join_lookup
from fieldsky.operators.summaries import CALM_M_S
from fieldsky.schema import MEASURES
from fieldsky.session import checkpoint, broadcast_model

# Noise floor for each sensor, in its own unit (log scale for rain). Smaller residuals are negligible.
SENSOR_TOLERANCES = {
    **dict.fromkeys(("tar_avg", "painelt", "vvento_ms_avg", "vvento_ms_s_wvt"), 0.2),
    **dict.fromkeys(
        (
            "qg_avg",
            "rn_avg",
            "rqg_avg",
            "boc_avg",
            "bol_avg",
            "dvento_g",
            "dvento_d1_wvt",
        ),
        5.0,
    ),
    **dict.fromkeys(
        ("ur_inst", "qatm_avg", "qsup_avg", "qatmc_avg", "qsupc_avg", "dvento_sd1_wvt"),
        2.0,
    ),
    **{
        "par_avg": 10.0,
        "battv_avg": 0.1,
        "patm_kpa_avg": 0.1,
        "albedo_avg": 0.02,
        "chuva_mm": 0.3,
    },
}
SENSOR_GROUPS = (
    ("qg_avg", "par_avg", "rn_avg", "rqg_avg", "boc_avg", "albedo_avg", "battv_avg"),
    (
        "tar_avg",
        "ur_inst",
        "painelt",
        "qatm_avg",
        "qsup_avg",
        "qatmc_avg",
        "qsupc_avg",
        "bol_avg",
        "qg_avg",
    ),
    ("vvento_ms_avg", "vvento_ms_s_wvt", "dvento_sd1_wvt"),
    ("dvento_g", "dvento_d1_wvt"),
    ("patm_kpa_avg", "chuva_mm", "ur_inst"),
)
MIN_READINGS = 100
READINGS_PER_FIT = 50_000
# Z-score thresholds for excluding a reading from the refit and for flagging it as suspect, respectively.
DOUBTFUL_SCORE, SUSPECT_SCORE = 4.0, 6.0

_CYCLE_PERIODS_DAYS = (1, 0.5, 365.25)
_TIME_FEATURE_TOLERANCES = (0.1,) * 2 * len(_CYCLE_PERIODS_DAYS)
_MOMENTS_SCHEMA = "group_no int, subset long, sums array<double>"
_SCORES_SCHEMA = (
    "station_id bigint, recorded_at timestamp_ntz, n_sensors int, fault_score double, is_suspect boolean, "
    "worst_measure string, observed_value double, expected_value double, model string"
)


def _linearize_measures(readings: pd.DataFrame) -> pd.DataFrame:
    """Transform the measures to scales suitable for a linear model.

    Rain is mostly zero, so only positive values are kept and log-transformed. The vane direction is unwrapped to
    within 180 degrees of the vector direction; both are masked if either is missing or the wind is calm.
    """
    vane = readings["dvento_g"]
    vector = readings["dvento_d1_wvt"]
    vector = vector.where(vane.notna() & ~(readings["vvento_ms_avg"] < CALM_M_S))
    rain = readings["chuva_mm"].where(readings["chuva_mm"] > 0)
    unwrapped = vector + (vane - vector + 180) % 360 - 180
    return readings.assign(
        chuva_mm=np.log1p(rain), dvento_g=unwrapped, dvento_d1_wvt=vector
    )


def _to_original_units(measures: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_rain = measures == "chuva_mm"
    is_direction = np.isin(measures, ["dvento_g", "dvento_d1_wvt"])
    return np.select(
        [is_rain, is_direction], [np.expm1(values * is_rain), values % 360], values
    )


def _iter_group_features(
    readings: pd.DataFrame, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each group's feature matrix and per-reading bitmasks of the available sensors.

    The features are the sensor values (0 if missing), the cyclical time features and a constant 1.
    """
    values = _linearize_measures(readings)
    days = readings["recorded_at"].to_numpy("datetime64[s]").astype(float) / 86_400
    time_features = [
        fn(2 * np.pi * days / period)
        for period in _CYCLE_PERIODS_DAYS
        for fn in (np.sin, np.cos)
    ]
    for group in groups:
        sensors = values[list(group)].to_numpy(float)
        masks = ~np.isnan(sensors) @ (1 << np.arange(len(group)))
        yield np.column_stack(
            [np.nan_to_num(sensors), *time_features, np.ones(len(days))]
        ), masks


def _fit_residual_weights(
    moments: np.ndarray, group: Sequence[str], mask: int
) -> np.ndarray:
    """Return one weight row per sensor that maps a reading's features to that sensor's standardized residual.

    ``moments`` is the Gram matrix of the features, which provides the count, the sums and all covariances.
    """
    tolerances = np.array(
        [*(SENSOR_TOLERANCES[sensor] for sensor in group), *_TIME_FEATURE_TOLERANCES]
    )
    present = [
        idx for idx in range(len(tolerances)) if idx >= len(group) or mask >> idx & 1
    ]
    means = moments[-1, :-1] / moments[-1, -1]
    block = np.ix_(present, present)
    covariance = (
        moments[:-1, :-1] / moments[-1, -1]
        - np.outer(means, means)
        + np.diag(tolerances**2)
    )
    precision = np.linalg.inv(covariance[block])
    slopes = np.zeros_like(covariance)
    slopes[block] = precision / np.sqrt(np.diag(precision))[:, None]
    return np.column_stack([slopes, -slopes @ means])[: len(group)]


def _compute_network_moments(
    readings: DataFrame, groups: Sequence[Sequence[str]]
) -> dict[tuple[int, int], np.ndarray]:
    """Collect network-wide moments by group and sensor bitmask. The result size is bounded by the group sizes."""
    broadcast_groups = broadcast_model(readings.sparkSession, groups)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for group_idx, (features, masks) in enumerate(
                _iter_group_features(batch, broadcast_groups.value)
            ):
                for mask in np.unique(masks):
                    subset = features[masks == mask]
                    sums[group_idx, mask] = (
                        sums.get((group_idx, mask), 0) + (subset.T @ subset).ravel()
                    )
        if sums:
            yield pd.DataFrame(
                [(*key, value) for key, value in sums.items()],
                columns=["group_no", "subset", "sums"],
            )

    totals = (
        readings.mapInPandas(compute_partial_sums, _MOMENTS_SCHEMA)
        .select("group_no", "subset", F.posexplode("sums"))
        .groupBy("group_no", "subset", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .to_pandas()
        .sort_values("pos")
    )
    return {
        key: moments.to_numpy()
        for key, moments in totals.groupby(["group_no", "subset"])["total"]
    }


@dataclass(frozen=True)
class _FaultScorer:
    groups: Sequence[Sequence[str]]
    network: Mapping[tuple[int, int], np.ndarray]
    min_readings: int
    suspect_score: float

    def _fit(
        self, group_idx: int, mask: int, features: np.ndarray
    ) -> tuple[str, np.ndarray] | None:
        """Return the model type and weights. Faults bias the fit, so station models are refitted without outliers."""
        group = self.groups[group_idx]
        n_features = features.shape[1]
        if len(features) >= self.min_readings:
            initial_scores = np.abs(
                features @ _fit_residual_weights(features.T @ features, group, mask).T
            ).max(axis=1)
            inliers = features[initial_scores < DOUBTFUL_SCORE]
            return "station", _fit_residual_weights(inliers.T @ inliers, group, mask)
        superset_moments = (
            sums
            for (idx, other_mask), sums in self.network.items()
            if idx == group_idx and not mask & ~other_mask
        )
        pooled = sum(superset_moments, np.zeros(n_features * n_features)).reshape(
            n_features, n_features
        )
        return (
            ("network", _fit_residual_weights(pooled, group, mask))
            if pooled[-1, -1] >= self.min_readings
            else None
        )

    def __call__(self, readings: pd.DataFrame) -> pd.DataFrame:
        score, observed, expected = np.full((3, len(readings)), np.nan)
        measure, model = np.full((2, len(readings)), None)
        for group_idx, (features, masks) in enumerate(
            _iter_group_features(readings, self.groups)
        ):
            sensor_names = np.array(self.groups[group_idx], object)
            raw_values = readings[sensor_names].to_numpy(float)
            for mask in np.unique(masks[masks > 0]):
                if fit := self._fit(group_idx, mask, features[masks & mask == mask]):
                    (model_type, weights), rows = fit, np.flatnonzero(masks == mask)
                    present = np.flatnonzero(np.diagonal(weights))
                    worst = present[
                        np.abs(features[rows] @ weights[present].T).argmax(axis=1)
                    ]
                    residual = (features[rows] * weights[worst]).sum(axis=1)
                    rows, worst, residual = (
                        a[~(np.abs(residual) <= score[rows])]
                        for a in (rows, worst, residual)
                    )
                    score[rows], measure[rows], model[rows] = (
                        np.abs(residual),
                        sensor_names[worst],
                        model_type,
                    )
                    observed[rows] = raw_values[rows, worst]
                    expected[rows] = (
                        features[rows, worst] - residual / weights[worst, worst]
                    )
        return readings[["station_id", "recorded_at"]].assign(
            n_sensors=readings[list(MEASURES)].count(axis=1),
            fault_score=score,
            is_suspect=score >= self.suspect_score,
            worst_measure=measure,
            observed_value=observed,
            expected_value=_to_original_units(measure, expected),
            model=model,
        )


def sensor_fault_scores(
    observations: DataFrame,
    groups: Sequence[Sequence[str]] = SENSOR_GROUPS,
    min_readings: int = MIN_READINGS,
    suspect_score: float = SUSPECT_SCORE,
    readings_per_fit: int = READINGS_PER_FIT,
) -> DataFrame:
    """Return each reading's most anomalous sensor and its absolute residual in standard deviations.

    ``model`` is ``station``, or ``network`` when the station has fewer than ``min_readings`` to train on. A reading
    with neither model has no score and is not suspect. Large stations are hash-partitioned into buckets of about
    ``readings_per_fit`` rows, each fitted and scored independently, so readings are shuffled only once.
    """
    readings = observations.select("station_id", "recorded_at", *MEASURES)
    scorer = _FaultScorer(
        groups, _compute_network_moments(readings, groups), min_readings, suspect_score
    )
    broadcast_scorer = broadcast_model(readings.sparkSession, scorer)

    bucket_counts = readings.groupBy("station_id").agg(
        F.ceil(F.count("*") / readings_per_fit).alias("parts")
    )
    joined = join_lookup(
        readings, checkpoint(bucket_counts.where(F.col("parts") > 1)), ["station_id"]
    )
    bucket = F.pmod(F.hash("recorded_at", *MEASURES), F.coalesce("parts", F.lit(1)))

    def score_bucket(bucket_readings: pd.DataFrame) -> pd.DataFrame:
        return broadcast_scorer.value(bucket_readings)

    return (
        joined.withColumn("part", bucket)
        .groupBy("station_id", "part")
        .applyInPandas(score_bucket, _SCORES_SCHEMA)
    )
