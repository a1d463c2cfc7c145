"""Test the spatial searches between stations against brute-force pairwise comparison."""

import math
import random
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pytest import approx

from fieldsky.functions import geo
from fieldsky.operators import neighbours, proximity
from fieldsky.operators.components import connected_components
from fieldsky.operators.neighbours import neighbor_gap_fill
from fieldsky.operators.storms import storm_systems
from tests.builders import days, make_stations_at, table, values


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def generate_random_points(rng, count, centre, max_offset_deg):
    return [
        tuple(coord + rng.uniform(-max_offset_deg, max_offset_deg) for coord in centre)
        for _ in range(count)
    ]


def network(seed):
    """Return a seeded RNG and the coordinates of a test network, keyed by station ID.

    The network has a dense cluster with co-located stations inside a sparse cluster,
    plus stations near the North Pole and the antimeridian.
    """
    rng = random.Random(seed)
    coords = (
        generate_random_points(rng, 30, (-22, -47), 0.01)
        + [(-22.0, -47.0)] * 10
        + generate_random_points(rng, 110, (-22, -47), 0.7)
    )
    coords += [(89.95, lon) for lon in (0.0, 90.0, 180.0)] + [
        (5.0, 179.97),
        (5.0, -179.98),
    ]
    rng.shuffle(coords)
    return rng, dict(enumerate(coords))


def find_connected_components(nodes, is_linked):
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(is_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


@pytest.mark.parametrize("crowded", [3, 20, 1_000])
def test_gap_fill_uses_nearest_non_null_donors_at_any_density_threshold(spark, crowded):
    rng, coords = network(crowded)
    means = {
        (station, date(2020, 1, day)): (
            rng.uniform(10, 30) if rng.random() < non_null_rate else None
        )
        for day, non_null_rate in [(1, 0.95), (2, 0.3), (3, 0.05)]
        for station in [*coords, 999]
    }
    daily_df = days(
        spark,
        (
            {"station_id": s, "obs_date": day, "tar_avg": mean}
            for (s, day), mean in means.items()
        ),
    )
    filled_rows = neighbor_gap_fill(
        daily_df, make_stations_at(spark, coords), crowded=crowded
    ).collect()

    assert len(filled_rows) == len(means)
    for row in filled_rows:
        candidates = [
            s
            for s in coords
            if s != row.station_id != 999 and means[s, row.obs_date] is not None
        ]
        nearest = sorted(
            (haversine_km(coords[row.station_id], coords[s]), s) for s in candidates
        )[:3]
        weights = {station: max(km, 1) ** -2 for km, station in nearest if km <= 25}
        weighted_sum = sum(
            weight * means[station, row.obs_date] for station, weight in weights.items()
        )
        estimate = weighted_sum / sum(weights.values()) if weights else None
        assert (row.n_donors, row.tar_estimate) == (len(weights), approx(estimate))
        assert row.tar_filled == approx(row.tar_avg or estimate)


def test_dense_cluster_adds_no_search_passes_for_distant_stations(spark):
    rng = random.Random(0)
    coords = dict(
        enumerate(
            generate_random_points(rng, 40, (-22, -47), 0.03)
            + generate_random_points(rng, 12, (-10, -50), 0.3)
        )
    )
    daily_df = days(
        spark,
        (
            {"station_id": s, "obs_date": date(2020, 1, 1), "tar_avg": 20.0}
            for s in coords
        ),
    )
    with mock.patch.object(
        neighbours, "_nearest_within", wraps=neighbours._nearest_within
    ) as search_spy:
        neighbor_gap_fill(daily_df, make_stations_at(spark, coords), crowded=20)
    *small_radius_passes, last_pass = (
        call.args[:2] for call in search_spy.call_args_list
    )
    assert small_radius_passes and all(
        df.filter("station_id >= 40").isEmpty()
        for inputs in small_radius_passes
        for df in inputs
    )
    assert values(last_pass[0], "station_id") == list(range(40, 52))


@pytest.mark.parametrize("touching", [False, True])
def test_dense_clusters_just_outside_radius_need_few_comparisons(spark, touching):
    count, gap_deg = 20_000, math.degrees(25.2 / 6371)
    points = [
        (is_far, 40 + is_far * gap_deg, 45 + 0.1 * step / count)
        for is_far in (False, True)
        for step in range(count)
    ]
    points += [(True, 40 + math.degrees(24.9999 / 6371), 45.07)] * touching
    points_df = table(
        spark,
        "far boolean, n double, e double",
        (dict(zip(("far", "n", "e"), point)) for point in points),
    )
    positions_df = points_df.select(
        F.lit(1).alias("group"),
        "far",
        geo.position(F.col("n"), F.col("e")).alias("position"),
    )
    with mock.patch.object(
        proximity, "compare_directly", wraps=proximity.compare_directly
    ) as compare_spy:
        assert (
            proximity.find_groups_within_distance(positions_df, 25.0).count()
            == touching
        )
    assert compare_spy.call_count > 1
    assert (
        sum(
            sum(values(call.args[1], "comparisons"))
            for call in compare_spy.call_args_list
        )
        < 10 * count
    )


@pytest.mark.parametrize("seed", range(3))
def test_storm_systems_are_connected_components_of_heavy_rain_days(spark, seed):
    rng, coords = network(seed)
    dates = [date(2020, 12, 20) + timedelta(n) for n in range(24) if n % 3]
    heavy_rain_days = [
        (day, station)
        for day in dates
        for station in [*coords, 999]
        if rng.random() < 0.08 + 0.08 * seed
    ]
    daily_df = days(
        spark,
        (
            {"station_id": station, "obs_date": day, "chuva_mm_sum": 10.0}
            for day, station in heavy_rain_days
        ),
    )

    def is_linked(a, b):
        if abs((a[0] - b[0]).days) > 1:
            return False
        return (
            a[1] == b[1]
            or 999 not in (a[1], b[1])
            and haversine_km(coords[a[1]], coords[b[1]]) <= 25
        )

    expected = [
        (*min(g), max(g)[0], len({station for _, station in g}), len(g))
        for g in find_connected_components(heavy_rain_days, is_linked)
    ]
    systems_df = storm_systems(daily_df, make_stations_at(spark, coords))
    assert values(systems_df, *systems_df.columns[:5]) == sorted(expected)


def test_clusters_near_distance_threshold_match_brute_force(spark):
    rng, coords, expected = random.Random(0), {}, []
    for case_idx in range(180):
        lat = case_idx // 60 * 3 - 15
        lon = case_idx % 60 * 3
        points = generate_random_points(
            rng, 5, (lat, lon), 0.05
        ) + generate_random_points(rng, 5, (lat + 0.28, lon), 0.05)
        case_coords = dict(enumerate(points, len(coords)))
        coords |= case_coords
        components = find_connected_components(
            case_coords, lambda a, b: haversine_km(coords[a], coords[b]) <= 25
        )
        expected += [(min(component), len(component)) for component in components]
    daily_df = days(
        spark,
        (
            {"station_id": s, "obs_date": date(2020, 1, 1), "chuva_mm_sum": 10.0}
            for s in coords
        ),
    )
    systems_df = storm_systems(daily_df, make_stations_at(spark, coords))
    assert values(systems_df, "first_station_id", "n_stations") == sorted(expected)


def test_clusters_are_linked_even_if_best_candidate_pair_is_out_of_range(spark):
    coords = dict(
        enumerate(
            [(-21.78, -46.83), (-21.85, -46.87), (-21.79, -46.59), (-21.82, -46.59)]
        )
    )
    assert haversine_km(coords[0], coords[2]) < 25 < haversine_km(coords[0], coords[3])
    daily_df = days(
        spark,
        (
            {"station_id": s, "obs_date": date(2020, 1, 1), "chuva_mm_sum": 10.0}
            for s in coords
        ),
    )
    assert values(
        storm_systems(daily_df, make_stations_at(spark, coords)), "n_stations"
    ) == [4]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(100_000)]
        + [(-1, n) for n in range(-100, -1)] * 2
        + [(-900, -900)]
    )
    labels_df = connected_components(
        table(spark, "a int, b int", ({"a": a, "b": b} for a, b in edges))
    )
    nodes_by_component = {}
    for node, component in labels_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(-100, 0)),
        set(range(100_001)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
