"""Conform the raw strings of each logger layout to the typed silver schema.

Every step is a row-level transformation, so the conversion runs without a shuffle.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions import cells
from fieldsky.functions.clock import STATION_TIMEZONE, to_instant
from fieldsky.layouts import Layout
from fieldsky.operators.relational import pushdown_barrier, union_by_name
from fieldsky.schema import MEASURES

Bronze = Mapping[Layout, DataFrame]

ROW_KEY = ("station_id", "source_year", "row_no")


def union_by_layout(
    bronze: Bronze, transform: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each layout and union the results by name, adding a leading ``layout`` column."""
    return union_by_name(
        transform(df, layout).select(F.lit(layout.name).alias("layout"), "*")
        for layout, df in bronze.items()
    )


def with_wall_time(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``wall_time``, the local time parsed from the layout's time columns, or null if missing or invalid."""
    if layout.has_timestamp:
        parsed_df = df
        wall_time = cells.parse_iso_timestamp(F.col(layout.time_cells[0]))
    else:
        day, hhmm = (cells.number(F.col(cell)) for cell in layout.time_cells)
        parsed_df = df.withColumns({"day_no": day, "hhmm": hhmm})
        wall_time = cells.parse_julian_timestamp(
            F.col("source_year").cast("int"), F.col("day_no"), F.col("hhmm")
        )
    return parsed_df.withColumn("wall_time", pushdown_barrier(wall_time)).drop(
        "day_no", "hhmm"
    )


def filter_near_years(bronze: Bronze, years: Iterable[int]) -> Bronze:
    """Filter to the rows that may fall in the given local years, without parsing their timestamps.

    Adjacent years are included because 24:00, day 366 and DST transitions can cross a year boundary.
    """
    candidate_years = sorted({year + offset for year in years for offset in (-1, 0, 1)})

    def in_candidate_years(layout: Layout) -> Column:
        if layout.has_timestamp:
            return F.substring(layout.time_cells[0], 1, 4).isin(
                [f"{year:04d}" for year in candidate_years]
            )
        return F.col("source_year").cast("int").isin(candidate_years)

    return {
        layout: df.filter(in_candidate_years(layout)) for layout, df in bronze.items()
    }


def get_measure_text_columns(layout: Layout) -> dict[str, Column]:
    """Map each measure in the layout to its raw string column, in ``MEASURES`` order."""
    return {
        measure: F.col(layout.measure_cells[measure])
        for measure in MEASURES
        if measure in layout.measure_cells
    }


def select_measure_columns(bronze: Bronze) -> DataFrame:
    """Select the measure columns of all bronze layouts under their silver names, still as strings."""

    def rename_measures(df: DataFrame, layout: Layout) -> DataFrame:
        return df.select(
            *ROW_KEY,
            *[
                text.alias(measure)
                for measure, text in get_measure_text_columns(layout).items()
            ],
        )

    return union_by_layout(bronze, rename_measures)


def parse_numbers(df: DataFrame) -> DataFrame:
    """Parse the measure columns as numbers. Missing and malformed values become null."""
    return df.withColumns(
        {name: cells.number(F.col(name)) for name in df.columns if name in MEASURES}
    )


def mask_out_of_range(df: DataFrame) -> DataFrame:
    """Set measures that are NaN or outside their valid range to null. No rows are dropped and no values clamped."""
    measure_cols = {name: F.col(name) for name in df.columns if name in MEASURES}
    return df.withColumns(
        {
            name: F.when(cells.in_range(value, name), value)
            for name, value in measure_cols.items()
        }
    )


def _filter_or_raise(
    predicate: Column, error_conditions: Mapping[str, Column]
) -> Column:
    """Wrap ``predicate`` to raise if any error condition holds. Unlike a projected column, a filter cannot be pruned."""
    first_error = F.coalesce(
        *[
            F.when(is_invalid, F.format_string(f"{cell} is '%s'", cell))
            for cell, is_invalid in error_conditions.items()
        ]
    )
    message = F.format_string(
        "Unreadable cell at station %s, year %s, row %s: %s", *ROW_KEY, first_error
    )
    return F.when(first_error.isNull(), predicate).otherwise(F.raise_error(message))


def _strict_error_conditions(
    layout: Layout, text_cols: Mapping[str, Column]
) -> dict[str, Column]:
    has_time = F.col("wall_time").isNotNull()
    if layout.has_timestamp:
        time_errors = {
            cell: cells.looks_like_date(F.col(cell)) & ~has_time
            for cell in layout.time_cells
        }
    else:
        time_errors = {
            cell: cells.is_malformed_number(F.col(cell)) for cell in layout.time_cells
        }
    return time_errors | {
        layout.measure_cells[measure]: has_time & cells.is_malformed_number(text)
        for measure, text in text_cols.items()
    }


def _select_timestamped_cells(df: DataFrame, layout: Layout, strict: bool) -> DataFrame:
    text_cols = get_measure_text_columns(layout)
    source_year = F.col("source_year").cast("int")
    for measure, first_year in layout.installed_in.items():
        text_cols[measure] = F.when(source_year >= first_year, text_cols[measure])
    has_time = F.col("wall_time").isNotNull()
    predicate = (
        _filter_or_raise(has_time, _strict_error_conditions(layout, text_cols))
        if strict
        else has_time
    )
    timestamped_df = with_wall_time(df, layout).filter(predicate)
    return timestamped_df.select(
        *ROW_KEY,
        "wall_time",
        F.lit(layout.equipment_era).alias("equipment_era"),
        *[text.alias(measure) for measure, text in text_cols.items()],
        "source_url",
    )


def _cast_to_silver_types(timestamped_df: DataFrame, zone: str) -> DataFrame:
    """Derive ``recorded_at``, then parse and range-check the measures.

    ``recorded_at`` comes first so that filters on it reuse the value and run before numeric parsing.
    A generated column separates parsing from the range checks. Fused across 22 measures, their code would be too
    large for the JVM to compile and would be interpreted.
    """
    localized_df = timestamped_df.withColumn(
        "recorded_at", pushdown_barrier(to_instant("wall_time", zone))
    )
    parsed_df = parse_numbers(localized_df).withColumn(
        "equipment_era", pushdown_barrier(F.col("equipment_era"))
    )
    return mask_out_of_range(parsed_df)


def conform(
    bronze: Bronze, zone: str = STATION_TIMEZONE, strict: bool = False
) -> DataFrame:
    """Convert bronze rows with a valid time to a timestamp and 22 range-checked measures, without deduplicating.

    A measure is null if the layout lacks it or its value is missing, malformed or out of range. With ``strict``,
    malformed values and invalid dates fail the job instead.
    """
    typed_df = union_by_name(
        _cast_to_silver_types(_select_timestamped_cells(df, layout, strict), zone)
        for layout, df in bronze.items()
    )
    missing_cols = dict.fromkeys(
        set(MEASURES) - set(typed_df.columns), F.lit(None).cast("double")
    )
    return typed_df.withColumns(missing_cols).select(
        *ROW_KEY, "recorded_at", "equipment_era", *MEASURES, "source_url"
    )
