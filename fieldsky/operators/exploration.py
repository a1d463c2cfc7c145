"""Exploratory analysis of raw sheets whose schema is not yet understood. Not used by the silver build."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions import cells, headers
from fieldsky.functions.numeric import EPSILON, clamp
from fieldsky.layouts import Layout
from fieldsky.operators.conform import ROW_KEY, Bronze, union_by_layout, with_wall_time
from fieldsky.operators.relational import pushdown_barrier
from fieldsky.operators.sheets import cell_named
from fieldsky.schema import MEASURES

# Aliases of the same column across layouts, in order of precedence.
RAIN_ALIASES = ("chuva_mm", "chuva", "precip")
TIME_ALIASES = {"dia": ("dia_juliano", "dia"), "horas": ("horas", "horario")}
RAIN_HEADERS = ("Chuva_mm", "Chuva", "Precip")
TIME_HEADERS = ("TIMESTAMP", "Horas", "Horario")

PROFILED_HEADERS = ("Tar_AVG", "Chuva_mm", "UR_inst", "Vvento_ms_AVG")
PROFILE_AGGREGATIONS = {
    "tar_avg": ("min", "mean", "max"),
    "chuva_mm": ("sum",),
    "ur_inst": ("mean",),
    "vvento_ms_avg": ("min", "mean", "max"),
}
PROFILE_METRICS = tuple(
    f"{measure}_{agg}" for measure, aggs in PROFILE_AGGREGATIONS.items() for agg in aggs
)


def union_bronze_layouts(bronze: Bronze) -> DataFrame:
    """Union all bronze layouts by column name into one wide, unparsed table. Missing columns are null."""
    cell_columns = dict.fromkeys(cell for layout in bronze for cell in layout.cells)
    year = F.col("source_year").cast("int").alias("year_ref")
    return union_by_layout(bronze, lambda rows, _: rows).select(
        "layout", *ROW_KEY, year, *cell_columns, "source_url", "ingested_at"
    )


def coalesce_aliases(wide_df: DataFrame) -> DataFrame:
    """Coalesce the rain aliases, and the day and time aliases in rows with no timestamp. Only null counts as missing."""
    lacks_timestamp = F.col("timestamp_text").isNull()
    time_cols = {
        name: F.when(lacks_timestamp, F.coalesce(*aliases)).otherwise(F.col(name))
        for name, aliases in TIME_ALIASES.items()
    }
    return wide_df.withColumns({**time_cols, "chuva_mm": F.coalesce(*RAIN_ALIASES)})


def select_source_years(bronze: Bronze, years: Sequence[int]) -> DataFrame:
    """Return the raw rows of the given source years under the current column names, with a nullable ``wall_time``."""

    def to_current_schema(rows: DataFrame, layout: Layout) -> DataFrame:
        filtered_df = rows.filter(
            F.col("source_year").isin([str(year) for year in years])
        )
        missing_cols = dict.fromkeys(
            set(MEASURES) - set(layout.cells), F.lit(None).cast("string")
        )
        aligned_df = filtered_df.withColumns(
            {**missing_cols, "chuva_mm": F.col(layout.measure_cells["chuva_mm"])}
        )
        return with_wall_time(aligned_df, layout).select(
            *ROW_KEY, "wall_time", *MEASURES
        )

    return union_by_layout(bronze, to_current_schema)


def drop_duplicate_rows(rows: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate rows with identical cells per station and source year, keeping the first and counting ``copies``."""
    return rows.groupBy("station_id", "source_year", *layout.cells).agg(
        F.min("row_no").alias("row_no"),
        F.min_by("source_url", "row_no").alias("source_url"),
        F.min_by("ingested_at", "row_no").alias("ingested_at"),
        F.count("*").alias("copies"),
    )


def drop_incomplete(
    rows: DataFrame, required: Sequence[Sequence[str]] = (RAIN_HEADERS, TIME_HEADERS)
) -> DataFrame:
    """Drop unnamed sheet columns, and rows in which any ``required`` group of header aliases is entirely null."""
    rows = rows.withColumn("cell_values", pushdown_barrier(F.col("cell_values")))
    for names in required:
        rows = rows.filter(F.coalesce(*map(cell_named, names)).isNotNull())
    named_values = F.filter(
        "cell_values", lambda _, index: headers.is_named(F.get("column_names", index))
    )
    names = F.filter("column_names", headers.is_named)
    return rows.withColumn("cell_values", named_values).withColumn(
        "column_names", names
    )


def parse_sheet_readings(rows: DataFrame) -> DataFrame:
    """Parse the local date and profiled measures from distinct sheet rows that have a rain value and a timestamp.

    Ranges are not checked, so sentinel values show up in the profile.
    """
    with_rain_df = drop_incomplete(rows, [["Chuva_mm"]])
    distinct_df = with_rain_df.select(
        "station_id", "table_name", "column_names", "cell_values"
    ).distinct()
    return distinct_df.select(
        "station_id",
        cells.parse_iso_timestamp(cell_named("TIMESTAMP"))
        .cast("date")
        .alias("obs_date"),
        *[
            cells.number(cell_named(header)).alias(header.lower())
            for header in PROFILED_HEADERS
        ],
    ).filter(F.col("obs_date").isNotNull())


def daily_profile(readings_df: DataFrame) -> DataFrame:
    """Compute eight metrics per station and ``obs_date``. Unlike in the daily summary, all-null rain sums to 0."""
    agg_funcs = {
        "min": F.min,
        "mean": F.avg,
        "max": F.max,
        "sum": lambda name: F.coalesce(F.sum(name), F.lit(0.0)),
    }
    return readings_df.groupBy("station_id", "obs_date").agg(
        *[
            agg_funcs[agg](measure).alias(f"{measure}_{agg}")
            for measure, aggs in PROFILE_AGGREGATIONS.items()
            for agg in aggs
        ]
    )


def correlation_matrix(
    daily_df: DataFrame,
    metrics: Sequence[str] = PROFILE_METRICS,
    any_magnitude: bool = False,
) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of metrics per station, over days where both are non-null.

    The result is null, never NaN, if either metric is constant on those days. Only the upper triangle is computed
    and then mirrored. Set ``any_magnitude`` for metrics that have not been range-checked: each is then scaled
    down by its maximum absolute value first, so that squaring cannot overflow.
    """
    i_indices, j_indices = (
        F.lit(list(indices))
        for indices in zip(*combinations_with_replacement(range(len(metrics)), 2))
    )
    daily_df = daily_df.select("station_id", F.array(*metrics).alias("values"))
    index_pairs = F.inline(F.arrays_zip(i_indices.alias("i"), j_indices.alias("j")))
    samples_df = (
        daily_df.repartition("station_id") if any_magnitude else daily_df
    ).select("*", index_pairs)
    value_i = F.get("values", "i")
    value_j = F.get("values", "j")
    a = F.when(value_j.isNotNull(), value_i)
    b = F.when(value_i.isNotNull(), value_j)

    def has_variance(value: Column) -> Column:
        return F.max(value) - F.min(value) > EPSILON

    def rescale(value: Column) -> Column:
        max_abs = F.max(F.abs(value)).over(Window.partitionBy("station_id", "i", "j"))
        return value / F.greatest(max_abs, F.lit(1.0)) if any_magnitude else value

    samples_df = samples_df.withColumns({"x": rescale(a), "y": rescale(b)})
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    clamped_corr = F.when(F.col("i") == F.col("j"), 1.0).otherwise(
        clamp(pearson, -1.0, 1.0)
    )
    upper_triangle_df = samples_df.groupBy("station_id", "i", "j").agg(
        F.count(a).alias("n_days"),
        F.when(
            has_variance(a) & has_variance(b) & ~F.isnan(pearson), clamped_corr
        ).alias("corr"),
    )
    metric_names = F.lit(list(metrics))
    return upper_triangle_df.withColumn(
        "row", F.explode(F.array_distinct(F.array("i", "j")))
    ).select(
        "station_id",
        F.get(metric_names, "row").alias("col_a"),
        F.get(metric_names, F.col("i") + F.col("j") - F.col("row")).alias("col_b"),
        "n_days",
        "corr",
    )
