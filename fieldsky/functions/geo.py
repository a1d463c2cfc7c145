"""Positions and distances on a spherical Earth.

A position is a struct of Earth-centred Cartesian coordinates (x, y, z) in km. A cubic grid over these
coordinates needs no special handling at the poles or the antimeridian.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsky.functions.numeric import clamp, total

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def build_xyz_struct(coordinate_fn: Callable[[str], Column]) -> Column:
    """Build an ``(x, y, z)`` struct by calling ``coordinate_fn`` for each axis."""
    return F.struct(*[coordinate_fn(axis).alias(axis) for axis in AXES])


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def position(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian position."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
    return build_xyz_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_KM)


def chord_distance_km(a: Column, b: Column) -> Column:
    """Compute the Euclidean distance, which is a lower bound on the great-circle distance."""
    return F.sqrt(total((a[axis] - b[axis]) ** 2 for axis in AXES))


def _chord_to_arc_km(chord_km: Column) -> Column:
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * F.asin(F.least(chord_km / diameter, F.lit(1.0)))


def great_circle_distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two non-null positions."""
    return _chord_to_arc_km(chord_distance_km(a, b))


def min_box_distance_km(box_a: Column, box_b: Column) -> Column:
    """Compute a lower bound on the great-circle distance between positions in two ``(low, high)`` bounding boxes."""
    nearest_point = build_xyz_struct(
        lambda axis: clamp(box_b.low[axis], box_a.low[axis], box_a.high[axis])
    )
    return _chord_to_arc_km(
        point_to_box_distance_km(nearest_point, box_b.low, box_b.high)
    )


def point_to_box_distance_km(point: Column, low: Column, high: Column) -> Column:
    """Compute the Euclidean distance to the bounding box with corners ``low`` and ``high``; 0 inside the box."""
    return chord_distance_km(
        point, build_xyz_struct(lambda axis: clamp(point[axis], low[axis], high[axis]))
    )


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the grid cell that contains a position."""
    return build_xyz_struct(lambda axis: F.floor(point[axis] / cell_size_km))


def grid_cells_within_radius(
    point: Column, cell_size_km: Column | float, radius_km: Column | float
) -> Column:
    """Return an array of all grid cells that may contain a position within ``radius_km`` of ``point``."""
    xs, ys, zs = (
        F.sequence(
            F.floor((point[axis] - radius_km) / cell_size_km),
            F.floor((point[axis] + radius_km) / cell_size_km),
        )
        for axis in AXES
    )

    def build_cells_along_z(x: Column, y: Column) -> Column:
        return F.transform(
            zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
        )

    return F.flatten(
        F.transform(
            xs,
            lambda x: F.flatten(F.transform(ys, lambda y: build_cells_along_z(x, y))),
        )
    )
