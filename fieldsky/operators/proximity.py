"""Check whether two sets of points are within a given distance of each other, without a full cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions import geo
from fieldsky.operators.relational import union_by_name
from fieldsky.session import written_out

# Cell pairs with at most this many point pairs are compared by brute force.
FEW_PAIRS = 4_096
_REFINEMENT = 4
# At this level, cells are only millimetres wide.
_MAX_LEVELS = 12


def _grid_cell(km: float, level: int) -> Column:
    """Return a point's grid cell at the given refinement level. Level 0 is a single cell containing all points."""
    if level == 0:
        return geo.build_xyz_struct(lambda _: F.lit(0).cast("long"))
    return geo.grid_cell(F.col("position"), km / _REFINEMENT**level)


def _split_near_far(df: DataFrame, **columns: Column) -> list[DataFrame]:
    """Split into near and far rows, selecting ``group`` and the given columns as ``near_<name>`` or ``far_<name>``."""
    return [
        df.filter(condition).select(
            "group", *[value.alias(f"{side}_{name}") for name, value in columns.items()]
        )
        for side, condition in (("near", ~F.col("far")), ("far", F.col("far")))
    ]


def _candidate_cell_pairs(
    points: DataFrame, parents: DataFrame | None, km: float, level: int
) -> DataFrame:
    """Return the near/far cell pairs inside the ``parents`` pairs whose bounding boxes are at most ``km`` apart."""
    position = F.col("position")
    bbox = F.struct(
        geo.build_xyz_struct(lambda axis: F.min(position[axis])).alias("low"),
        geo.build_xyz_struct(lambda axis: F.max(position[axis])).alias("high"),
        F.min(position).alias("sample"),
        F.count("*").alias("size"),
    )
    cells = points.groupBy(
        "group",
        "far",
        _grid_cell(km, max(level - 1, 0)).alias("parent"),
        _grid_cell(km, level).alias("cell"),
    )
    near, far = _split_near_far(
        cells.agg(bbox.alias("box")),
        parent=F.col("parent"),
        cell=F.col("cell"),
        box=F.col("box"),
    )
    if parents is None:
        pairs = near.join(far, "group")
    else:
        parents = parents.select("group", "near_cell", "far_cell").toDF(
            "group", "near_parent", "far_parent"
        )
        pairs = parents.join(near, ["group", "near_parent"]).join(
            far, ["group", "far_parent"]
        )
    near_box = F.col("near_box")
    far_box = F.col("far_box")
    return pairs.filter(geo.min_box_distance_km(near_box, far_box) <= km).select(
        *("group", "near_cell", "far_cell"),
        (geo.great_circle_distance_km(near_box.sample, far_box.sample) <= km).alias(
            "proven"
        ),
        (near_box.size * far_box.size).alias("comparisons"),
    )


def compare_directly(
    points: DataFrame, pairs: DataFrame, km: float, level: int
) -> DataFrame:
    """Compare all points in the given cell pairs, returning the near points that have a far point within ``km``."""
    near, far = _split_near_far(
        points, cell=_grid_cell(km, level), position=F.col("position")
    )
    candidates = near.join(
        pairs.select("group", "near_cell", "far_cell"), ["group", "near_cell"]
    )
    key_conditions = [
        F.col("group") == F.col("own_group"),
        F.col("far_cell") == F.col("own_cell"),
    ]
    within_distance = (
        geo.great_circle_distance_km(F.col("near_position"), F.col("far_position"))
        <= km
    )
    return candidates.join(
        far.toDF("own_group", "own_cell", "far_position"),
        [*key_conditions, within_distance],
        "left_semi",
    )


def find_groups_within_distance(
    points: DataFrame, km: float, max_comparisons: int = FEW_PAIRS
) -> DataFrame:
    """Given ``(group, far, position)`` rows, return each ``group`` with a near and a far point at most ``km`` apart.

    The result is exact. Large groups are subdivided into progressively smaller grid cells. A cell pair is pruned if
    its bounding boxes are too far apart, confirms its group if its two sample points are within ``km``, and is
    compared by brute force once it has at most ``max_comparisons`` point pairs.
    """
    points = written_out(points.distinct())
    results, pending_pairs = [], None
    for level in range(_MAX_LEVELS + 1):
        pairs = written_out(_candidate_cell_pairs(points, pending_pairs, km, level))
        matched_groups = pairs.filter("proven").select("group")
        unresolved_pairs = pairs.join(matched_groups, "group", "left_anti")
        use_brute_force = (F.col("comparisons") <= max_comparisons) | F.lit(
            level == _MAX_LEVELS
        )
        results += [
            matched_groups,
            compare_directly(
                points, unresolved_pairs.filter(use_brute_force), km, level
            ).select("group"),
        ]
        pending_pairs = unresolved_pairs.filter(~use_brute_force)
        if pending_pairs.isEmpty():
            break
    return union_by_name(results).distinct()
