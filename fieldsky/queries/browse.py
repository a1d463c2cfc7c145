"""Queries for dashboards and APIs: bronze inventory, previews and pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.layouts import get_layouts_for_year
from fieldsky.operators import inventory, paging
from fieldsky.operators.conform import union_by_layout
from fieldsky.operators.relational import union_by_name
from fieldsky.plans.marts import CROPS, SILVER, Marts, find_mart
from fieldsky.sources.dataset import Dataset

# Default for the year whose sheets are still receiving new rows. The CLI uses the system clock instead.
CURRENT_YEAR = 2025


def pending_sources(
    spark: SparkSession,
    folder: str,
    current_year: int = CURRENT_YEAR,
    force: bool = False,
) -> DataFrame:
    """List the station-years a load would fetch, with the reason and whether a sheet file is available."""
    data = Dataset(spark, folder)
    return inventory.pending_sources(
        data.stations(), data.bronze_catalog(), data.sheet_files(), current_year, force
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows of every bronze table in the catalog, including empty tables."""
    data = Dataset(spark, folder)
    return inventory.table_row_counts(data.bronze_catalog(), data.bronze())


def loaded_years(spark: SparkSession, folder: str) -> DataFrame:
    """List the years for which each station has a bronze table."""
    return inventory.loaded_years(Dataset(spark, folder).bronze_catalog())


def load_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each station's loaded years, year range and total bronze row count."""
    return inventory.load_overview(table_row_counts(spark, folder))


def label_layout_era(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source year and layout era of every bronze table whose name contains a year."""
    return inventory.with_table_year(Dataset(spark, folder).bronze_catalog()).drop(
        "created_at"
    )


def rows_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count bronze rows per year across all stations."""
    return inventory.rows_per_year(table_row_counts(spark, folder))


def bronze_preview(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR, limit: int = 500
) -> DataFrame:
    """Return the first ``limit`` raw rows of each station's bronze table for the given year."""
    bronze_dfs = Dataset(spark, folder).bronze(*get_layouts_for_year(year)).values()
    return union_by_name(
        paging.preview(df.filter(F.col("source_year") == str(year)), limit)
        for df in bronze_dfs
    )


def preview_rows(spark: SparkSession, folder: str, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` raw rows of every bronze table, across all years and layouts."""
    return union_by_layout(
        Dataset(spark, folder).bronze(), lambda df, _: paging.preview(df, limit)
    )


def silver_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return page 21 of the silver observations, at 100 rows per page."""
    return paging.paginate_observations(
        Dataset(spark, folder).observations(), offset=2000
    )


def _build_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    data = Dataset(spark, folder)
    return Marts({SILVER: data.observations, CROPS: data.crops})[find_mart(name).name]


def page_rows(
    spark: SparkSession,
    folder: str,
    mart: str = "drought_index",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a mart across all stations, ordered by station and the mart's key."""
    return paging.page(
        _build_mart(spark, folder, mart),
        ["station_id", *find_mart(mart).key],
        limit,
        offset,
        stored=False,
    )


def gold_page(
    spark: SparkSession,
    folder: str,
    mart: str = "daily_summary",
    limit: int = 200,
    offset: int = 0,
) -> DataFrame:
    """Return one page of a mart for each station."""
    return paging.paginate_per_station(
        _build_mart(spark, folder, mart), find_mart(mart).key, limit, offset
    )
