"""Storm systems: connected components of heavy-rain days across neighbouring stations and consecutive dates.

Pairwise station comparison would be quadratic in dense areas. Stations are therefore bucketed into 3D grid
cells (``place``) small enough that all stations in a cell are neighbours. A cell's heavy-rain days on consecutive
dates form a rain cluster (``shower``) without any distance checks, and edges are only built between clusters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions import geo
from fieldsky.functions.numeric import round_for_comparison
from fieldsky.operators.components import connected_components
from fieldsky.operators.neighbours import NEIGHBOUR_KM
from fieldsky.operators.proximity import find_groups_within_distance
from fieldsky.operators.relational import (
    join_lookup,
    join_salted,
    with_shuffle_hint,
    union_by_name,
    with_run_id,
)
from fieldsky.operators.stations import get_station_positions
from fieldsky.session import checkpoint

STORM_DAY_MM = 10.0
# A cube's diagonal is 1.73 times its side; the extra margin allows for the Earth's curvature.
_CELLS_PER_LINK_DISTANCE = 1.8
# Cells are grouped into blocks for the spatial join; a station's search radius overlaps at most eight blocks.
_CELLS_PER_BLOCK_SIDE = 4


def _assign_station_cells(stations: DataFrame, link_km: float) -> DataFrame:
    """Return the ``position``, grid cell (``place``) and candidate neighbour cells of each station with coordinates.

    A cell is identified by its lowest station ID. ``reach`` lists the other cells whose bounding box is within
    ``link_km`` (a few dozen at most), each with the distance from the station to the centre of that box.
    """
    position = F.col("position")
    cell_size_km = link_km / _CELLS_PER_LINK_DISTANCE
    station_positions = get_station_positions(stations)
    block_size_km = cell_size_km * _CELLS_PER_BLOCK_SIDE
    cells = station_positions.groupBy(
        geo.grid_cell(position, cell_size_km).alias("cell")
    ).agg(
        F.min("station_id").alias("other"),
        geo.build_xyz_struct(lambda axis: F.min(position[axis])).alias("low"),
        geo.build_xyz_struct(lambda axis: F.max(position[axis])).alias("high"),
    )
    box_min, box_max = F.col("low"), F.col("high")
    centre_distance_km = geo.chord_distance_km(
        position, geo.build_xyz_struct(lambda axis: (box_min[axis] + box_max[axis]) / 2)
    )
    is_own_cell = F.col("cell") == geo.grid_cell(position, cell_size_km)
    return (
        with_shuffle_hint(
            station_positions.withColumn(
                "block",
                F.explode(
                    geo.grid_cells_within_radius(position, block_size_km, link_km)
                ),
            )
        )
        .join(cells.withColumn("block", geo.grid_cell(box_min, block_size_km)), "block")
        .filter(geo.point_to_box_distance_km(position, box_min, box_max) <= link_km)
        .groupBy("station_id", "position")
        .agg(
            F.min(F.when(is_own_cell, F.col("other"))).alias("place"),
            F.collect_list(
                F.when(~is_own_cell, F.struct("other", centre_distance_km.alias("km")))
            ).alias("reach"),
        )
    )


def _with_rain_cluster_ids(heavy_days: DataFrame) -> DataFrame:
    cell_days = heavy_days.select("place", "obs_date").distinct()
    rain_clusters = with_run_id(cell_days, ["place"], F.unix_date("obs_date")).select(
        "place", "obs_date", F.struct("place", "run_id").alias("shower")
    )
    return join_salted(
        heavy_days,
        rain_clusters,
        ["place", "obs_date"],
        "inner",
        spread_by=F.hash("station_id"),
    )


def _build_rain_cluster_edges(heavy_days: DataFrame, link_km: float) -> DataFrame:
    """Build edges between rain clusters in different cells whose neighbouring stations have heavy rain within a day.

    Checking the station in each cell that is nearest the other cell usually confirms the edge. The remaining
    stations are only searched when those two are too far apart.
    """

    def is_within_link_distance(a: Column, b: Column) -> Column:
        return geo.great_circle_distance_km(a["position"], b["position"]) <= link_km

    pair_key = ["lower", "upper", "first_date"]
    endpoint = F.struct("km", "position", "shower")
    candidate_endpoints = (
        heavy_days.select("*", F.inline("reach"))
        .withColumn(
            "first_date", F.explode(F.array("obs_date", F.date_sub("obs_date", 1)))
        )
        .select(
            F.least("place", "other").alias("lower"),
            F.greatest("place", "other").alias("upper"),
            "first_date",
            F.when(F.col("place") < F.col("other"), endpoint).alias("a"),
            F.when(F.col("place") > F.col("other"), endpoint).alias("b"),
        )
    )
    a, b = F.col("a"), F.col("b")
    candidate_edges = checkpoint(
        candidate_endpoints.groupBy(*pair_key)
        .agg(F.min(a).alias("a"), F.min(b).alias("b"))
        .dropna()
        .select(
            *pair_key,
            a["shower"].alias("shower_a"),
            b["shower"].alias("shower_b"),
            is_within_link_distance(a, b).alias("proven")
        )
    )

    unconfirmed_edges = candidate_edges.filter(~F.col("proven"))
    search_points = join_lookup(
        candidate_endpoints, unconfirmed_edges.select(*pair_key), pair_key, "inner"
    ).select(
        F.struct(*pair_key).alias("group"),
        a.isNull().alias("far"),
        F.coalesce(a, b)["position"].alias("position"),
    )
    confirmed_edges = unconfirmed_edges.join(
        find_groups_within_distance(search_points, link_km).select("group.*"),
        pair_key,
        "left_semi",
    )
    return (
        union_by_name([candidate_edges.filter("proven"), confirmed_edges])
        .select("shower_a", "shower_b")
        .toDF("a", "b")
    )


def storm_systems(
    daily: DataFrame,
    stations: DataFrame,
    heavy_mm: float = STORM_DAY_MM,
    link_km: float = NEIGHBOUR_KM,
) -> DataFrame:
    """Return one row per connected component of heavy-rain station-days.

    Two station-days are linked if they are at most one day and ``link_km`` apart.
    A station without coordinates links only to itself.
    """
    heavy_days = checkpoint(
        daily.filter(round_for_comparison(F.col("chuva_mm_sum")) >= heavy_mm)
        .select("station_id", "obs_date", "chuva_mm_sum")
        .join(_assign_station_cells(stations, link_km), "station_id", "left")
        .withColumn("place", F.coalesce("place", "station_id"))
    )
    heavy_days = checkpoint(_with_rain_cluster_ids(heavy_days))
    components = connected_components(
        _build_rain_cluster_edges(heavy_days, link_km)
    ).toDF("shower", "system")

    station_stats = (
        heavy_days.join(components, "shower", "left")
        .groupBy(F.coalesce("system", "shower").alias("system"), "station_id")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.max("chuva_mm_sum").alias("max_day_rain_mm"),
        )
    )
    return (
        station_stats.groupBy("system")
        .agg(
            F.min("start_date").alias("start_date"),
            F.min(F.struct("start_date", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("n_stations"),
            F.sum("n_days").alias("n_station_days"),
            F.max("max_day_rain_mm").alias("max_day_rain_mm"),
        )
        .drop("system")
    )
