"""Audit the bronze-to-silver conversion and reconcile the two layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions import cells
from fieldsky.functions.clock import (
    STATION_TIMEZONE,
    to_earliest_instant,
    local_year,
    to_instant,
    to_wall_clock,
)
from fieldsky.functions.numeric import EPSILON
from fieldsky.layouts import Layout
from fieldsky.operators.conform import (
    ROW_KEY,
    Bronze,
    get_measure_text_columns,
    union_by_layout,
    with_wall_time,
)
from fieldsky.operators.relational import pushdown_barrier, union_by_name

RECONCILED_MEASURES = ("tar_avg", "chuva_mm")
_TIME_ROLES = ("day_text", "hhmm_text", "timestamp_text")


def _unpivot_measure_cells(bronze: Bronze) -> DataFrame:
    """Unpivot bronze to one row per measure cell, with its raw ``text``, parsed ``number`` and range check."""

    def unpivot(df: DataFrame, layout: Layout) -> DataFrame:
        text_cols = get_measure_text_columns(layout)
        exploded_df = df.select(
            "station_id",
            "source_year",
            F.posexplode(F.array(*text_cols.values())).alias("index", "text"),
        )
        measures = list(text_cols)
        return exploded_df.withColumns(
            {
                "measure": F.get(F.lit(measures), "index"),
                "valid": F.get(cells.valid_ranges(measures), "index"),
            }
        )

    return (
        union_by_layout(bronze, unpivot)
        .withColumn("number", cells.number(F.col("text")))
        .withColumn("in_range", F.expr("number BETWEEN valid.low AND valid.high"))
    )


def profile_cells(bronze: Bronze) -> DataFrame:
    """Profile missing, malformed, out-of-range and valid cells per layout, station, year and measure."""
    valid_value = F.when(F.col("in_range"), F.col("number"))
    is_unparsed = F.col("number").isNull()
    return (
        _unpivot_measure_cells(bronze)
        .withColumn("missing", F.when(is_unparsed, cells.is_missing(F.col("text"))))
        .groupBy("layout", "station_id", "source_year", "measure")
        .agg(
            F.count_if("missing").alias("n_missing"),
            F.count_if(~F.col("missing")).alias("n_junk"),
            F.count_if(~F.col("in_range")).alias("n_out_of_range"),
            F.count(valid_value).alias("n_valid"),
            F.min(valid_value).alias("min_valid"),
            F.avg(valid_value).alias("mean_valid"),
            F.max(valid_value).alias("max_valid"),
        )
    )


def find_frequent_bad_cells(bronze: Bronze, min_share: float = 0.0075) -> DataFrame:
    """Return the raw values that account for at least ``min_share`` of a layout's invalid measure cells.

    Partial aggregation combines sentinels and error strings before the shuffle, so an exact count costs no more
    than a sketch. Despite its name, ``approx_count`` is exact.
    """
    counts_df = (
        _unpivot_measure_cells(bronze)
        .withColumn("usable", pushdown_barrier(F.col("in_range").eqNullSafe(True)))
        .filter(F.col("text").isNotNull() & ~F.col("usable"))
        .groupBy("layout", F.trim("text").alias("cell_text"))
        .agg(F.count("*").alias("approx_count"))
    )
    layout_totals_df = counts_df.groupBy("layout").agg(
        F.sum("approx_count").alias("n_bad_cells")
    )
    return counts_df.join(F.broadcast(layout_totals_df), "layout").filter(
        F.col("approx_count") >= min_share * F.col("n_bad_cells")
    )


def rejected_rows(bronze: Bronze) -> DataFrame:
    """Return the rows excluded from silver for a missing or invalid time, with the reason, raw cells and lineage."""

    def select_rejected(df: DataFrame, layout: Layout) -> DataFrame:
        roles = _TIME_ROLES[2:] if layout.has_timestamp else _TIME_ROLES[:2]
        time_cells = dict(zip(roles, layout.time_cells))
        is_time_missing = F.exists(F.array(*layout.time_cells), cells.is_missing)
        rejected_df = with_wall_time(df, layout).filter(F.col("wall_time").isNull())
        return rejected_df.select(
            *ROW_KEY,
            F.when(is_time_missing, "missing_time")
            .otherwise("bad_time")
            .alias("reason"),
            *[
                F.expr(time_cells.get(role, "string(NULL)")).alias(role)
                for role in _TIME_ROLES
            ],
            F.map_from_arrays(F.lit(list(layout.cells)), F.array(*layout.cells)).alias(
                "cells"
            ),
            "source_url",
            "ingested_at",
        )

    return union_by_layout(bronze, select_rejected)


def localized_times(bronze: Bronze, zone: str = STATION_TIMEZONE) -> DataFrame:
    """Return the wall-clock time and corresponding silver timestamp of each bronze row with a valid time."""
    times_df = union_by_layout(
        bronze,
        lambda df, layout: with_wall_time(df, layout).select(*ROW_KEY, "wall_time"),
    )
    return times_df.filter(F.col("wall_time").isNotNull()).withColumn(
        "recorded_at", to_instant("wall_time", zone)
    )


def audit_dst_transitions(bronze: Bronze, zone: str = STATION_TIMEZONE) -> DataFrame:
    """Return the rows whose wall-clock time falls in a DST gap or overlap, making their timestamp uncertain."""
    transition_kind = F.when(
        to_wall_clock("recorded_at", zone) != F.col("wall_time"), "skipped"
    ).when(to_earliest_instant("wall_time", zone) != F.col("recorded_at"), "repeated")
    audited_df = localized_times(bronze, zone).withColumn(
        "kind", pushdown_barrier(transition_kind)
    )
    return audited_df.filter(F.col("kind").isNotNull()).select(
        "layout", *ROW_KEY, "wall_time", "kind", "recorded_at"
    )


def reconcile(
    conformed_df: DataFrame, observations_df: DataFrame, zone: str = STATION_TIMEZONE
) -> DataFrame:
    """Count bronze-only, silver-only, shared and mismatched timestamps per station and local year.

    Each timestamp counts once per layer, using the maximum of each measure. Grouping the union of both layers
    takes one shuffle, and partial aggregation combines duplicates before it.
    """

    def tag_layer(df: DataFrame, layer: str) -> DataFrame:
        measure_cols = [
            F.col(measure).alias(f"{layer}_{measure}")
            for measure in RECONCILED_MEASURES
        ]
        return df.select(
            "station_id", "recorded_at", F.lit(True).alias(f"in_{layer}"), *measure_cols
        )

    def is_mismatch(measure: str) -> Column:
        bronze_value = F.col(f"bronze_{measure}")
        silver_value = F.col(f"silver_{measure}")
        return F.coalesce(
            F.abs(bronze_value - silver_value) > EPSILON,
            bronze_value.isNull() != silver_value.isNull(),
        )

    union_df = union_by_name(
        [tag_layer(conformed_df, "bronze"), tag_layer(observations_df, "silver")]
    )
    merged_df = union_df.groupBy("station_id", "recorded_at").agg(
        *[F.max(name).alias(name) for name in union_df.columns[2:]]
    )
    in_both = F.col("in_bronze") & F.col("in_silver")
    has_mismatch = F.array_contains(
        F.array(*map(is_mismatch, RECONCILED_MEASURES)), True
    )
    return merged_df.groupBy(
        "station_id", local_year("recorded_at", zone).alias("obs_year")
    ).agg(
        F.count_if(F.col("in_silver").isNull()).alias("bronze_only"),
        F.count_if(F.col("in_bronze").isNull()).alias("silver_only"),
        F.count_if(in_both).alias("in_both"),
        F.count_if(in_both & has_mismatch).alias("differing"),
    )
