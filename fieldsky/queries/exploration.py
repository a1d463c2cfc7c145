"""Exploratory queries over raw sheets and bronze rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldsky.functions.clock import local_date
from fieldsky.operators import exploration, sheets
from fieldsky.operators.conform import ROW_KEY, union_by_layout
from fieldsky.queries.sheets import INGESTED_AT, to_bronze
from fieldsky.sources.dataset import Dataset


def union_drifting(spark: SparkSession, folder: str) -> DataFrame:
    """Union all bronze layouts by column name into one wide table."""
    return exploration.union_bronze_layouts(Dataset(spark, folder).bronze())


def coalesce_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Coalesce the layout-specific time and rainfall columns of every bronze row into canonical columns."""
    coalesced_df = exploration.coalesce_aliases(union_drifting(spark, folder))
    return coalesced_df.select(
        "layout", *ROW_KEY, "timestamp_text", "dia", "horas", "chuva_mm"
    )


def select_source_year(
    spark: SparkSession, folder: str, years: Sequence[int] = (1997, 2016)
) -> DataFrame:
    """Return the raw rows for ``years`` in the current layout's columns.

    Defaults to the first year of data and the year the logger was replaced.
    """
    return exploration.select_source_years(Dataset(spark, folder).bronze(), years)


def drop_duplicate_rows(
    spark: SparkSession, folder: str, with_cells: bool = False
) -> DataFrame:
    """Deduplicate copy-pasted bronze rows, reporting each row's number of occurrences in ``copies``."""
    deduplicated_df = union_by_layout(
        Dataset(spark, folder).bronze(), exploration.drop_duplicate_rows
    )
    return (
        deduplicated_df
        if with_cells
        else deduplicated_df.select("layout", *ROW_KEY, "copies")
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the sheet rows that have both rainfall and a time, and drop their unnamed columns."""
    complete_df = exploration.drop_incomplete(to_bronze(spark, folder))
    return complete_df.select(
        "station_id", "table_name", "row_no", "column_names", "cell_values"
    )


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute eight temperature, rainfall, humidity and wind metrics per station and local date."""
    observations = Dataset(spark, folder).observations()
    return exploration.daily_profile(
        observations.withColumn("obs_date", local_date("recorded_at"))
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the daily profile metrics for each station."""
    return exploration.correlation_matrix(daily_profile(spark, folder))


def sheet_exploration(
    spark: SparkSession, folder: str, from_year: int = 2017
) -> DataFrame:
    """Compute the daily profile correlations directly from raw sheets, for the years with the full sensor set."""
    sections = sheets.get_latest_sections(
        Dataset(spark, folder).downloads(), from_year=from_year
    )
    readings = exploration.parse_sheet_readings(sheets.to_bronze(sections, INGESTED_AT))
    return exploration.correlation_matrix(
        exploration.daily_profile(readings), any_magnitude=True
    )
