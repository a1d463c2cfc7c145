"""Inventory of loaded and missing data in the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.numeric import case_when
from fieldsky.layouts import FIRST_YEAR, LAYOUT_ERA_LABELS, Layout
from fieldsky.operators.conform import Bronze, union_by_layout
from fieldsky.operators.sheets import TABLE_PREFIX, bronze_table_name, tables_of

STATION_YEAR_KEY = ["station_id", "source_year"]
SKIPPED, NO_SHEET = "skipped", "no_sheet"


def _extract_table_year(table_name: str) -> Column:
    return F.regexp_extract(table_name, TABLE_PREFIX + "([0-9]{4})", 1).try_cast("int")


def _count_catalog_tables(catalog: DataFrame) -> DataFrame:
    """Count each station-year's expected tables that are in the catalog, as ``listed``."""
    return (
        catalog.select(
            "station_id",
            "table_name",
            _extract_table_year("table_name").alias("source_year"),
        )
        .filter(F.array_contains(tables_of(F.col("source_year")), F.col("table_name")))
        .groupBy(*STATION_YEAR_KEY)
        .agg(F.count("*").alias("listed"))
    )


def get_completed_years(catalog: DataFrame) -> DataFrame:
    """Return the station-years whose expected tables are all in the catalog."""
    return (
        _count_catalog_tables(catalog)
        .filter(F.col("listed") >= F.size(tables_of(F.col("source_year"))))
        .drop("listed")
    )


def get_expected_years(
    stations: DataFrame, current_year: int, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return one row for each station and year that should have a sheet."""
    years = F.lit(list(range(first_year, current_year + 1))).cast("array<int>")
    return stations.select("station_id", F.explode(years).alias("source_year"))


def get_years_to_load(
    station_years: DataFrame, catalog: DataFrame, current_year: int, force: bool = False
) -> DataFrame:
    """Return the station-years that need to be loaded, each with a ``reason``.

    A past year is complete once all its tables are in the catalog. The current year is still receiving data,
    so it is always reloaded.
    """
    year = F.col("source_year")
    table_count = F.col("listed")
    reason = (
        F.when(year >= current_year, "current_year")
        .when(table_count.isNull(), "missing")
        .when(table_count < F.size(tables_of(year)), "incomplete")
        .when(F.lit(force), "forced")
    )
    classified = station_years.join(
        _count_catalog_tables(catalog), STATION_YEAR_KEY, "left"
    ).withColumn("reason", reason)
    return classified.filter(F.col("reason").isNotNull()).drop("listed")


def pending_sources(
    stations: DataFrame,
    catalog: DataFrame,
    files: DataFrame,
    current_year: int,
    force: bool = False,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return the years to load for each station, flagging those that have a downloaded sheet."""
    downloaded = files.select(
        *STATION_YEAR_KEY, F.lit(True).alias("file_available")
    ).distinct()
    pending = get_years_to_load(
        get_expected_years(stations, current_year, first_year),
        catalog,
        current_year,
        force,
    )
    return pending.join(downloaded, STATION_YEAR_KEY, "left").fillna(
        {"file_available": False}
    )


def build_load_report(
    expected: DataFrame, skipped: DataFrame, outcomes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Report each expected station-year's load outcome and whether the post-load ``catalog`` has all its tables.

    ``outcome`` is the status of the attempted sheet, or ``skipped`` or ``no_sheet`` if none was attempted.
    """
    attempted = outcomes.groupBy(
        *STATION_YEAR_KEY, "status", "file_id", "source_url"
    ).agg(F.sum("row_count").alias("written"))
    return (
        expected.join(attempted, STATION_YEAR_KEY, "left")
        .join(skipped.withColumn("untried", F.lit(SKIPPED)), STATION_YEAR_KEY, "left")
        .join(
            get_completed_years(catalog).withColumn("finished", F.lit(True)),
            STATION_YEAR_KEY,
            "left",
        )
        .select(
            *STATION_YEAR_KEY,
            F.coalesce("status", "untried", F.lit(NO_SHEET)).alias("outcome"),
            "file_id",
            F.col("written").alias("rows_written"),
            F.col("finished").isNotNull().alias("in_bronze"),
            "source_url",
        )
    )


def stored_row_counts(bronze: Bronze) -> DataFrame:
    """Count the rows in each station's non-empty bronze tables."""

    def select_table_keys(df: DataFrame, layout: Layout) -> DataFrame:
        return df.select(
            "station_id",
            bronze_table_name(F.col("source_year").cast("int"), layout).alias(
                "table_name"
            ),
        )

    return (
        union_by_layout(bronze, select_table_keys)
        .groupBy("station_id", "table_name")
        .agg(F.count("*").alias("row_count"))
    )


def table_row_counts(catalog: DataFrame, bronze: Bronze) -> DataFrame:
    """Return the row count of every catalog table, or 0 if the table is empty or its name is unrecognised."""
    join_keys = ["station_id", "table_name"]
    return (
        catalog.select(*join_keys)
        .join(stored_row_counts(bronze), join_keys, "left")
        .fillna({"row_count": 0})
    )


def _extract_year_label() -> Column:
    table_name = F.col("table_name")
    return F.when(
        table_name.startswith(TABLE_PREFIX),
        F.split_part(table_name, F.lit("_"), F.lit(2)),
    )


def loaded_years(catalog: DataFrame) -> DataFrame:
    """Return each station's distinct years, as the table name's substring between ``raw_`` and the next underscore."""
    return (
        catalog.select("station_id", _extract_year_label().alias("year"))
        .dropna()
        .distinct()
    )


def load_overview(row_counts: DataFrame) -> DataFrame:
    """Summarise the loaded years, year range and total row count per station."""
    years = F.sort_array(F.collect_set(_extract_year_label()))
    return row_counts.groupBy("station_id").agg(
        years.alias("years"),
        F.size(years).cast("long").alias("years_loaded"),
        F.array_min(years).alias("first_year"),
        F.array_max(years).alias("last_year"),
        F.sum("row_count").alias("total_rows"),
    )


def layout_era(year: Column) -> Column:
    """Return the report label for a year's sheet layout."""
    return case_when(
        (
            (year.between(*year_range), label)
            for label, year_range in LAYOUT_ERA_LABELS.items()
        ),
        "Unknown",
    )


def with_table_year(tables: DataFrame) -> DataFrame:
    """Add ``source_year`` and ``layout_era`` based on the table name, dropping tables whose name has no year."""
    with_year = tables.withColumn(
        "source_year", _extract_table_year("table_name")
    ).filter(F.col("source_year").isNotNull())
    return with_year.withColumn("layout_era", layout_era(F.col("source_year")))


def rows_per_year(row_counts: DataFrame) -> DataFrame:
    """Count stations, tables and rows per year across the whole network."""
    return (
        with_table_year(row_counts)
        .groupBy("source_year", "layout_era")
        .agg(
            F.count_distinct("station_id").alias("n_stations"),
            F.count("*").alias("n_tables"),
            F.sum("row_count").alias("row_count"),
        )
    )
