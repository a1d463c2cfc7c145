"""Nearest-neighbour search and imputation of missing values from nearby stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions import geo
from fieldsky.functions.numeric import round_for_comparison
from fieldsky.operators.relational import (
    broadcast_if_small,
    top_n_per_key,
    join_lookup,
    with_shuffle_hint,
    union_by_name,
)
from fieldsky.operators.stations import get_station_positions
from fieldsky.session import checkpoint

NEIGHBOUR_KM = 25.0
# A grid cell with more stations than this is considered dense and is searched with a smaller radius first.
CROWDED_CELL = 128
_WIDENING = 4
_RADII = 8


def _search_radius(max_km: float, step: Column | int) -> Column | float:
    return max_km / _WIDENING**step


def find_initial_search_steps(
    sites: DataFrame, max_km: float, crowded: int, per_spot: int
) -> DataFrame:
    """Return the stations in range of a dense cell, each with the ``first_step`` whose reduced radius reaches none.

    At any reduced radius, at most ``per_spot`` co-located stations act as donors, so only those count towards density.
    """
    position = F.col("position")
    step = F.explode(F.sequence(F.lit(0), F.lit(_RADII - 2)))
    radius = _search_radius(max_km, F.col("step"))
    donor_count = F.when(F.col("step") == 0, F.col("count")).otherwise(
        F.least("count", F.lit(per_spot))
    )
    dense_cells = (
        sites.groupBy("position")
        .count()
        .withColumn("step", step)
        .groupBy("step", geo.grid_cell(position, 2 * radius).alias("cell"))
        .agg(F.sum(donor_count).alias("lenders"))
        .filter(F.col("lenders") > crowded)
    )
    search_cells = sites.withColumn("step", step).withColumn(
        "cell", F.explode(geo.grid_cells_within_radius(position, 2 * radius, radius))
    )
    dense_matches = join_lookup(
        search_cells, checkpoint(dense_cells), ["step", "cell"], "inner"
    )
    return dense_matches.groupBy("station_id", "position").agg(
        (F.max("step") + 1).alias("first_step")
    )


def _nearest_within(
    targets: DataFrame,
    donors: DataFrame,
    sites: DataFrame,
    radius_km: float,
    count: int,
) -> DataFrame:
    """Find each target's nearest donors within the radius by joining on period and nearby non-empty grid cells."""
    position = F.col("position")
    cell_size_km = 2 * radius_km
    occupied_cells = sites.select(
        geo.grid_cell(position, cell_size_km).alias("cell")
    ).distinct()
    nearby_cells = sites.withColumn(
        "cell",
        F.explode(geo.grid_cells_within_radius(position, cell_size_km, radius_km)),
    )
    search_cells = with_shuffle_hint(nearby_cells).join(occupied_cells, "cell")
    donor_values = donors.select(
        "period",
        geo.grid_cell(position, cell_size_km).alias("cell"),
        F.col("station_id").alias("donor_id"),
        position.alias("donor_position"),
        "value",
    )
    candidates = (
        targets.join(search_cells, "station_id")
        .join(donor_values, ["period", "cell"])
        .withColumn(
            "km",
            round_for_comparison(
                geo.great_circle_distance_km(position, F.col("donor_position")), 9
            ),
        )
        .filter((F.col("donor_id") != F.col("station_id")) & (F.col("km") <= radius_km))
    )
    return (
        top_n_per_key(candidates, ["station_id", "period"], ["km", "donor_id"], count)
        .groupBy("station_id", "period")
        .agg(
            F.sort_array(F.collect_list(F.struct("km", "donor_id", "value"))).alias(
                "donors"
            )
        )
    )


def _find_candidate_sites(
    dense_sites: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the sites in the grid cells within ``radius_km`` of any of the ``dense_sites``."""
    position = F.col("position")
    cell_size_km = 2 * radius_km
    cells = dense_sites.select(
        F.explode(
            geo.grid_cells_within_radius(position, cell_size_km, radius_km)
        ).alias("cell")
    ).distinct()
    return join_lookup(
        sites.withColumn("cell", geo.grid_cell(position, cell_size_km)),
        cells,
        ["cell"],
        "inner",
    ).drop("cell")


def with_nearest_donors(
    values: DataFrame,
    stations: DataFrame,
    count: int,
    max_km: float = NEIGHBOUR_KM,
    crowded: int = CROWDED_CELL,
) -> DataFrame:
    """Add to each ``(station_id, period, value)`` row the nearest other stations with a value in that period.

    ``donors`` is an array of up to ``count`` structs ``(km, donor_id, value)``, sorted by distance and then by ID.
    The result is exact. To avoid a full self-join of a dense cluster, each station in or near one starts with its
    own reduced radius, which is expanded only for rows that still have too few donors. These extra passes cover
    only the dense clusters and their surroundings; all other stations need a single pass.
    """
    values = checkpoint(values)
    sites = checkpoint(get_station_positions(stations))
    targets = values.select("station_id", "period")
    donors = values.filter(F.col("value").isNotNull()).join(sites, "station_id")

    results = []
    dense_sites = checkpoint(
        find_initial_search_steps(sites, max_km, crowded, per_spot=count + 1)
    )
    if max_step := dense_sites.agg(F.max("first_step")).first()[0]:
        nearby_sites = checkpoint(
            _find_candidate_sites(dense_sites, sites, _search_radius(max_km, 1))
        )
        nearby_ids = broadcast_if_small(nearby_sites.select("station_id"))
        initial_steps = broadcast_if_small(dense_sites.drop("position"))
        # A smaller radius cannot separate co-located stations, but only the first count + 1 can ever be donors.
        nearby_donors = top_n_per_key(
            donors.join(nearby_ids, "station_id"),
            ["period", "position"],
            ["station_id"],
            count + 1,
        )
        nearby_donors = checkpoint(nearby_donors)
        pending = checkpoint(targets.join(initial_steps, "station_id"))
        for step in range(max_step, 0, -1):
            step_targets = pending.filter(F.col("first_step") >= step)
            nearest = _nearest_within(
                step_targets,
                nearby_donors,
                nearby_sites,
                _search_radius(max_km, step),
                count,
            )
            results.append(checkpoint(nearest.filter(F.size("donors") == count)))
            pending = checkpoint(
                pending.join(results[-1], ["station_id", "period"], "left_anti")
            )
        targets = union_by_name(
            [targets.join(initial_steps, "station_id", "left_anti"), pending]
        )
        donors = union_by_name(
            [donors.join(nearby_ids, "station_id", "left_anti"), nearby_donors]
        )
    results.append(_nearest_within(targets, donors, sites, max_km, count))

    matched = values.join(union_by_name(results), ["station_id", "period"], "left")
    return matched.withColumn("donors", F.coalesce("donors", F.array()))


def neighbor_gap_fill(
    daily: DataFrame,
    stations: DataFrame,
    donors: int = 3,
    max_km: float = NEIGHBOUR_KM,
    crowded: int = CROWDED_CELL,
) -> DataFrame:
    """Estimate each day's mean temperature from nearby stations and impute missing values with the estimate.

    Donors are weighted by inverse squared distance, with distances clamped to at least 1 km. Estimates use only
    measured values, never imputed ones.
    """

    def weight(donor: Column) -> Column:
        return F.greatest(donor["km"], F.lit(1.0)) ** -2

    total_weight = F.aggregate(
        "donors", F.lit(0.0), lambda acc, donor: acc + weight(donor)
    )
    weighted_sum = F.aggregate(
        "donors", F.lit(0.0), lambda acc, donor: acc + weight(donor) * donor["value"]
    )
    values = daily.select(
        "station_id", F.col("obs_date").alias("period"), F.col("tar_avg").alias("value")
    )
    return (
        with_nearest_donors(values, stations, donors, max_km, crowded)
        .select(
            "station_id",
            F.col("period").alias("obs_date"),
            F.col("value").alias("tar_avg"),
            F.size("donors").cast("long").alias("n_donors"),
            F.try_divide(weighted_sum, total_weight).alias("tar_estimate"),
        )
        .withColumn("tar_filled", F.coalesce("tar_avg", "tar_estimate"))
    )
