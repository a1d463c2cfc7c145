"""Cluster stations into climate zones."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.numeric import EPSILON, round_for_comparison
from fieldsky.models.training import assemble_features
from fieldsky.session import checkpoint

FEATURES = ("mean_temp_c", "mean_range_c", "mean_humidity", "mean_rain_mm")
_STATIONS_PER_TASK = 20_000
_SEEDS = range(10)


def station_climates(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Return each station's mean temperature, daily range, humidity and rain over the days that have all of them."""
    measures = (
        "tar_avg",
        F.col("tar_max") - F.col("tar_min"),
        "ur_avg",
        "chuva_mm_sum",
    )
    return (
        daily.dropna(subset=["tar_avg", "ur_avg", "chuva_mm_sum"])
        .groupBy("station_id")
        .agg(
            F.count("*").alias("days"),
            *[F.avg(measure).alias(name) for name, measure in zip(FEATURES, measures)],
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def _standardize_features(climates: DataFrame) -> DataFrame:
    """Add features scaled to unit standard deviation, with deterministic partitioning and row order.

    K-means initialization samples rows by partition and position, so both must depend only on the stations.
    Rounding removes floating-point summation noise.
    """
    n_stations, *stddevs = climates.agg(
        F.count("*"), *[F.stddev_pop(name) for name in FEATURES]
    ).first()
    scaled = {
        f"scaled_{name}": (
            round_for_comparison(F.col(name) / stddev, 8)
            if (stddev or 0) > EPSILON
            else F.lit(0.0)
        )
        for name, stddev in zip(FEATURES, stddevs)
    }
    partitioned = climates.repartition(
        n_stations // _STATIONS_PER_TASK + 1, "station_id"
    ).sortWithinPartitions("station_id")
    return assemble_features(checkpoint(partitioned.withColumns(scaled)), list(scaled))


def _assign_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence and add ``prediction``, retrying with a new seed if any cluster is empty."""
    n_clusters = points.select("features").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return points.withColumn("prediction", F.lit(0))
    for seed in _SEEDS:
        model = KMeans(k=n_clusters, seed=seed, maxIter=500, tol=EPSILON).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            break
    return model.transform(points)


def climate_zones(daily: DataFrame, n_zones: int = 4, min_days: int = 30) -> DataFrame:
    """Return each station's climate features and ``zone``, numbered from 1 by each zone's minimum station ID."""
    clustered = _assign_clusters(
        _standardize_features(checkpoint(station_climates(daily, min_days))), n_zones
    )
    min_station_ids = (
        clustered.groupBy("prediction")
        .agg(F.min("station_id").alias("founder"))
        .collect()
    )
    cluster_order = F.lit(
        [row.prediction for row in sorted(min_station_ids, key=lambda row: row.founder)]
    ).cast("array<int>")
    zone = F.array_position(cluster_order, F.col("prediction")).cast("int")
    return clustered.select("station_id", *FEATURES, zone.alias("zone"))
