"""Climate normals by day of year, and daily anomalies relative to them.

The day of year is ordinal, so day 60 mixes 29 February with 1 March. Each station and day of year has one value
per year, which keeps exact percentiles cheap regardless of the number of stations or readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.numeric import EPSILON, interpolated_percentile, snap_to_zero

NORMAL_METRICS = (
    "tar_avg",
    "tar_min",
    "tar_max",
    "ur_avg",
    "chuva_mm_sum",
    "rn_sum_mj_m2",
)
NORMAL_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def daily_climatology(daily_df: DataFrame) -> DataFrame:
    """Compute the mean and exact 10th, 50th and 90th percentiles of six daily metrics per station and day of year.

    ``n_years`` counts the years that have a row for the day, even if its metrics are null.
    """
    samples_df = daily_df.groupBy(
        "station_id", F.dayofyear("obs_date").cast("short").alias("doy")
    ).agg(
        F.count("*").cast("short").alias("n_years"),
        *[F.avg(metric).alias(f"{metric}_mean") for metric in NORMAL_METRICS],
        *[
            F.sort_array(F.collect_list(metric)).alias(metric)
            for metric in NORMAL_METRICS
        ],
    )
    normal_cols = []
    for metric in NORMAL_METRICS:
        normal_cols.append(F.col(f"{metric}_mean"))
        for suffix, quantile in NORMAL_QUANTILES.items():
            normal_cols.append(
                interpolated_percentile(F.col(metric), quantile).alias(
                    f"{metric}_{suffix}"
                )
            )
    return samples_df.select("station_id", "doy", "n_years", *normal_cols)


def daily_anomalies(daily_df: DataFrame) -> DataFrame:
    """Compute daily temperature and rainfall anomalies against the station's normals, which include the day itself.

    ``tar_band`` is ``cold`` below the 10th percentile for that day of year and ``warm`` above the 90th.
    """
    doy_window = Window.partitionBy("station_id", "doy")
    with_normals_df = daily_df.withColumn("doy", F.dayofyear("obs_date")).withColumns(
        {
            "n_years": F.count("*").over(doy_window).cast("short"),
            "tar_normal": F.avg("tar_avg").over(doy_window),
            "rain_normal": F.avg("chuva_mm_sum").over(doy_window),
            "usual": F.percentile(
                "tar_avg", [NORMAL_QUANTILES["p10"], NORMAL_QUANTILES["p90"]]
            ).over(doy_window),
        }
    )
    temperature = F.col("tar_avg")
    band = (
        F.when(F.get("usual", 0) - temperature > EPSILON, "cold")
        .when(temperature - F.get("usual", 1) > EPSILON, "warm")
        .when(temperature.isNotNull(), "normal")
    )
    return with_normals_df.select(
        "station_id",
        "obs_date",
        "n_years",
        "tar_avg",
        "tar_normal",
        snap_to_zero(temperature - F.col("tar_normal")).alias("tar_anomaly"),
        band.alias("tar_band"),
        "chuva_mm_sum",
        "rain_normal",
        snap_to_zero(F.col("chuva_mm_sum") - F.col("rain_normal")).alias(
            "rain_anomaly"
        ),
    )
