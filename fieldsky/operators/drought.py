"""Drought indices from trailing precipitation totals, with derived drought episodes and regional shares.

All windows run over a station's monthly rows, so partition size is bounded regardless of reading frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions import gamma
from fieldsky.functions.clock import month_index
from fieldsky.functions.numeric import (
    clamp,
    case_when,
    round_for_comparison,
    snap_to_zero,
)
from fieldsky.operators.relational import explode_records, with_run_id
from fieldsky.operators.stations import with_region
from fieldsky.operators.summaries import monthly_precip

WINDOW_MONTHS = (1, 3, 6, 12)

# Standard SPI classes. The upper z-score bound is inclusive for dry classes and exclusive for wetter ones.
DRY_CLASSES = {
    "extreme drought": -2.0,
    "severe drought": -1.5,
    "moderate drought": -1.0,
}
WETTER_CLASSES = {"near normal": 1.0, "moderately wet": 1.5, "severely wet": 2.0}
WETTEST_CLASS = "extremely wet"
DROUGHT_CLASSES = (*DRY_CLASSES, *WETTER_CLASSES, WETTEST_CLASS)

SPI_LIMIT = 3.09
MIN_GAMMA_SAMPLE = 5
MIN_GAMMA_RANGE = 1.01


def trailing_precip(
    monthly_df: DataFrame, windows: Sequence[int] = WINDOW_MONTHS
) -> DataFrame:
    """Compute trailing precipitation totals, one row per station, month and window length.

    Windows count observed months, so they span gaps in the data. Incomplete windows and windows with only
    null precipitation are dropped.
    """
    station_window = Window.partitionBy("station_id").orderBy("obs_month")
    sums_df = monthly_df.select(
        "station_id",
        "obs_month",
        F.row_number().over(station_window).alias("months_so_far"),
        *[
            F.sum("precip_month_mm")
            .over(station_window.rowsBetween(1 - w, 0))
            .alias(f"last_{w}")
            for w in windows
        ],
    )
    exploded_totals = explode_records(
        {
            "window_months": F.lit(w).cast("short"),
            "precip_window_mm": F.col(f"last_{w}"),
        }
        for w in windows
    )
    return (
        sums_df.select("station_id", "obs_month", "months_so_far", exploded_totals)
        .filter(
            (F.col("months_so_far") >= F.col("window_months"))
            & F.col("precip_window_mm").isNotNull()
        )
        .drop("months_so_far")
    )


def seasonal_zscore(trailing_df: DataFrame) -> DataFrame:
    """Compute each total's z-score within its station, window length and calendar month, including its own year."""
    season_window = Window.partitionBy("station_id", "window_months", "month_no")
    precip = F.col("precip_window_mm")
    mean = F.col("precip_window_mean_mm")
    stddev = F.col("precip_window_std_mm")
    return (
        trailing_df.withColumn("month_no", F.month("obs_month"))
        .withColumns(
            {
                "precip_window_mean_mm": F.avg(precip).over(season_window),
                "precip_window_std_mm": snap_to_zero(
                    F.stddev_pop(precip).over(season_window)
                ),
            }
        )
        .withColumn("z_score", F.try_divide(precip - mean, stddev))
        .drop("month_no")
    )


def classify_drought(
    z_score: Column, undefined_category: str | None = WETTEST_CLASS
) -> Column:
    """Map a z-score to its drought class, or to ``undefined_category`` if it is null.

    Two years of history always give z-scores of exactly -1 and 1, so scores are rounded before the threshold checks.
    """
    rounded_score = round_for_comparison(z_score, 9)
    cases = [(z_score.isNull(), F.lit(undefined_category))]
    cases += [
        (rounded_score <= threshold, name) for name, threshold in DRY_CLASSES.items()
    ]
    cases += [
        (rounded_score < threshold, name) for name, threshold in WETTER_CLASSES.items()
    ]
    return case_when(cases, WETTEST_CLASS)


def drought_index(
    daily_df: DataFrame,
    windows: Sequence[int] = WINDOW_MONTHS,
    undefined_category: str | None = WETTEST_CLASS,
) -> DataFrame:
    """Compute each month's trailing precipitation with its z-score and drought class.

    Totals with zero variance, as in a single year of history, have a null z-score. The published mart classifies
    them as "extremely wet"; pass ``undefined_category=None`` to leave them unclassified.
    """
    scores_df = seasonal_zscore(trailing_precip(monthly_precip(daily_df), windows))
    return scores_df.withColumn(
        "category", classify_drought(F.col("z_score"), undefined_category)
    )


def drought_episodes(index_df: DataFrame) -> DataFrame:
    """Group consecutive calendar months in drought into episodes, with their duration and cumulative deficit."""
    series_keys = ["station_id", "window_months"]
    dry_months_df = index_df.filter(F.col("category").isin(*DRY_CLASSES))
    return (
        with_run_id(dry_months_df, series_keys, month_index("obs_month"))
        .groupBy(*series_keys, "run_id")
        .agg(
            F.min("obs_month").alias("start_month"),
            F.max("obs_month").alias("end_month"),
            F.count("*").alias("n_months"),
            F.min("z_score").alias("lowest_z"),
            (-F.sum("z_score")).alias("severity"),
        )
        .drop("run_id")
    )


def regional_drought_share(index_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Compute the share of stations in drought per region, month and window length, excluding null z-scores."""
    return (
        with_region(index_df.filter(F.col("z_score").isNotNull()), stations_df)
        .groupBy("region_name", "obs_month", "window_months")
        .agg(
            F.count("*").alias("n_stations"),
            F.count_if(F.col("category").isin(*DRY_CLASSES)).alias("n_drought"),
            F.count_if(F.col("category") == "extreme drought").alias("n_extreme"),
        )
        .withColumn("drought_share", F.col("n_drought") / F.col("n_stations"))
    )


def spi_gamma(trailing_df: DataFrame) -> DataFrame:
    """Compute the standardised precipitation index (SPI, McKee et al. 1993) of each trailing total.

    A gamma distribution is fitted by maximum likelihood to the positive totals (one per year) of each station,
    window length and calendar month, then mixed with the share of zero totals. The fit and the index are null
    if there are fewer than five positive totals or they are all within 1% of each other.
    """
    precip = F.col("precip_window_mm")
    shape = F.col("gamma_shape")
    scale = F.col("gamma_scale")
    positive_precip = F.when(precip > 0, precip)
    can_fit = (F.count(positive_precip) >= MIN_GAMMA_SAMPLE) & (
        F.max(positive_precip) > F.min(positive_precip) * MIN_GAMMA_RANGE
    )
    fits_df = (
        trailing_df.groupBy("station_id", "window_months", F.month("obs_month"))
        .agg(
            F.collect_list(F.struct("obs_month", precip)).alias("years"),
            F.avg(positive_precip).alias("mean_mm"),
            F.when(
                can_fit, F.log(F.avg(positive_precip)) - F.avg(F.log(positive_precip))
            ).alias("log_spread"),
            (1 - F.count(positive_precip) / F.count("*")).alias("dry_share"),
        )
        .withColumn("gamma_shape", gamma.gamma_shape(F.col("log_spread")))
        .withColumn("gamma_scale", F.col("mean_mm") / shape)
    )
    probability = F.col("dry_share") + (1 - F.col("dry_share")) * gamma.gamma_cdf(
        precip, shape, scale
    )
    has_fit = shape.isNotNull()
    spi = clamp(gamma.normal_quantile(F.col("probability")), -SPI_LIMIT, SPI_LIMIT)
    return (
        fits_df.select("*", F.inline("years"))
        .withColumn("probability", F.when(has_fit, clamp(probability, 0.0, 1.0)))
        .select(
            "station_id",
            "obs_month",
            "window_months",
            precip,
            shape,
            scale,
            F.when(has_fit, spi).alias("spi"),
        )
    )
