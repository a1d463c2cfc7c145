"""Ingest sheets into the bronze layer.

Rows are committed before the catalog, so the catalog lists only complete tables. If a run stops between the
two commits, the next run reloads those sheets. Reloading is idempotent: rows are replaced, never duplicated.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import to_zoned_datetime, timestamp_literal
from fieldsky.layouts import COLUMN_ALIASES, KNOWN_COLUMNS, Layout
from fieldsky.operators import inventory, sheets
from fieldsky.operators.conform import Bronze, union_by_layout
from fieldsky.operators.relational import union_by_name
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.session import checkpoint
from fieldsky.sources.sheets import (
    SEMICOLON_TEXT_FORMAT,
    Downloads,
    SheetFiles,
    SheetFormat,
    has_station_and_year,
)
from fieldsky.sources.table import MicroBatch

SHEETS_PER_COMMIT = 200_000
_TABLE_KEY = ["station_id", "table_name"]


def format_ingested_at(now: datetime) -> str:
    """Format a run timestamp as the UTC ISO 8601 string stored in ``ingested_at``."""
    return now.astimezone(UTC).isoformat()


def import_rows(lake: Lakehouse, bronze: Bronze) -> None:
    """Overwrite the stored bronze rows with externally loaded rows."""

    def with_table_name(df: DataFrame, layout: Layout) -> DataFrame:
        return df.withColumn(
            "table_name",
            sheets.bronze_table_name(F.col("source_year").cast("int"), layout),
        )

    lake.bronze_rows.overwrite(union_by_layout(bronze, with_table_name))


def import_catalog(lake: Lakehouse, catalog: DataFrame) -> None:
    """Overwrite the stored catalog with a catalog of externally loaded bronze tables."""
    lake.catalog.overwrite(catalog)


def store_sheets(
    lake: Lakehouse,
    sections: DataFrame,
    now: datetime,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
) -> None:
    """Replace the station-years of successfully loaded sheets, writing all their sections in one commit.

    Expects at most one sheet per station-year. ``sections`` is read several times, so it should be stored or cached.
    """
    loaded_sections = sections.filter(F.col("status") == sheets.LOADED)
    lake.bronze_rows.replace_matching(
        sheets.to_bronze_columns(sections, format_ingested_at(now), sheet_format),
        keys=loaded_sections.select("station_id", F.col("source_year").cast("string")),
    )
    lake.catalog.replace_matching(
        loaded_sections.withColumn("created_at", timestamp_literal(now)),
        keys=loaded_sections.select(*_TABLE_KEY),
    )


def log_outcomes(
    lake: Lakehouse, outcomes: DataFrame, now: datetime, batch: MicroBatch | None = None
) -> None:
    """Append the outcome of every attempted sheet, including failures, to the load log."""
    lake.load_log.append(
        outcomes.withColumn("ingested_at", F.lit(format_ingested_at(now))), batch
    )


def _matches_year(year: int | None) -> Column:
    """Return a predicate matching files whose source year is ``year`` or null, or all files if ``year`` is None."""
    return (
        F.lit(True)
        if year is None
        else (F.col("source_year") == year) | F.col("source_year").isNull()
    )


def _batch_years_for_commit(
    pending_sheets: DataFrame, sheets_per_commit: int
) -> Iterator[list[int]]:
    """Yield the pending years in ascending order, closing each batch once it reaches ``sheets_per_commit`` sheets."""
    years, batch_size = [], 0
    for year, count in sorted(pending_sheets.groupBy("source_year").count().collect()):
        years.append(year)
        batch_size += count
        if batch_size >= sheets_per_commit:
            yield years
            years, batch_size = [], 0
    if years:
        yield years


def ingest(
    lake: Lakehouse,
    files: Downloads,
    *,
    current_year: int | None = None,
    year: int | None = None,
    force: bool = False,
    now: datetime | None = None,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
    sheets_per_commit: int = SHEETS_PER_COMMIT,
) -> DataFrame:
    """Load the latest sheet for each pending station-year and return this run's load log entries.

    Completed past years are skipped without being read, unless ``force`` is set; ``year`` limits the run to one
    year. Each pending sheet is read and decoded once. An invalid sheet is logged and its year's existing rows are
    left unchanged. Large loads commit in batches of years, so a restart resumes after the last commit.
    """
    files = SheetFiles.of(files)
    now = now or datetime.now(UTC)
    current_year = current_year or to_zoned_datetime(now, lake.zone).year
    latest_downloads = sheets.get_latest_downloads(
        files.listing.filter(_matches_year(year))
    )
    pending_sheets = checkpoint(
        inventory.get_years_to_load(
            latest_downloads, lake.catalog.read(), current_year, force
        )
    )

    decode = partial(sheets.sheet_sections, sheet_format=sheet_format)
    for years in _batch_years_for_commit(pending_sheets, sheets_per_commit):
        sections = files.read(
            pending_sheets.filter(F.col("source_year").isin(years)), decode, reused=True
        )
        store_sheets(lake, sections, now, sheet_format)
        log_outcomes(lake, sections, now)
    if not (
        unidentified_files := files.listing.filter(
            ~has_station_and_year() & _matches_year(year)
        )
    ).isEmpty():
        log_outcomes(
            lake,
            unidentified_files.withColumn("status", F.lit(sheets.UNKNOWN_LAYOUT)),
            now,
        )
    return lake.load_log.read().filter(F.col("ingested_at") == format_ingested_at(now))


def ingest_and_report(
    lake: Lakehouse,
    files: Downloads,
    stations: DataFrame | None = None,
    *,
    current_year: int | None = None,
    year: int | None = None,
    force: bool = False,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
) -> DataFrame:
    """Run :func:`ingest` and report on every year of each station in ``stations``, the file listing or the catalog.

    Returns the report from :func:`~fieldsky.operators.inventory.build_load_report`, plus one row for each file
    whose station or year is unknown.
    """
    files = SheetFiles.of(files)
    catalog_before = lake.catalog.read()
    current_year = current_year or to_zoned_datetime(datetime.now(UTC), lake.zone).year
    outcomes = ingest(
        lake,
        files,
        current_year=current_year,
        year=year,
        force=force,
        sheet_format=sheet_format,
    )

    available_years = files.listing.filter(has_station_and_year()).select(
        *inventory.STATION_YEAR_KEY
    )
    known_stations = union_by_name(
        df.select("station_id")
        for df in (stations, catalog_before, available_years)
        if df is not None
    ).distinct()
    expected_years = (
        union_by_name(
            [
                inventory.get_expected_years(known_stations, current_year),
                available_years,
            ]
        )
        .filter(_matches_year(year))
        .distinct()
    )
    skippable_years = inventory.get_completed_years(catalog_before).filter(
        (F.col("source_year") < current_year) & F.lit(not force)
    )
    report = inventory.build_load_report(
        expected_years, skippable_years, outcomes, lake.catalog.read()
    )
    unidentified_files = outcomes.filter(~has_station_and_year()).withColumns(
        {"outcome": F.col("status"), "in_bronze": F.lit(False)}
    )
    return union_by_name([report, unidentified_files]).select(*report.columns)


def read_table(lake: Lakehouse, station_id: int, table_name: str) -> DataFrame:
    """Read a station's bronze table in its source layout: one string column per cleaned header, then lineage columns.

    Imported tables have no recorded header, so they are returned with all known columns.
    """
    table_filter = (F.col("station_id") == station_id) & (
        F.col("table_name") == table_name
    )
    catalog_entry = lake.catalog.read().filter(table_filter).first()
    if catalog_entry is None:
        raise LookupError(f"Station {station_id} has no bronze table {table_name!r}")
    years = [
        year
        for year in lake.bronze_rows.partitions()
        if table_name.startswith(sheets.TABLE_PREFIX + year)
    ]
    rows = lake.bronze_rows.read(years).filter(table_filter)
    if catalog_entry.column_names is None:
        return rows.drop(*_TABLE_KEY, "layout", "other_cells")

    header_to_column = {column: column for column in KNOWN_COLUMNS} | COLUMN_ALIASES

    def resolve_column(header: str) -> Column:
        unmapped_value = F.when(
            F.map_contains_key("other_cells", header), F.col("other_cells")[header]
        )
        return unmapped_value.otherwise(
            F.expr(header_to_column.get(header.lower(), "NULL"))
        ).alias(header)

    return rows.select(
        "row_no",
        *map(resolve_column, catalog_entry.column_names),
        "source_year",
        "source_url",
        "ingested_at",
    )


def list_stored_tables(lake: Lakehouse, run_at: datetime | None = None) -> DataFrame:
    """List the bronze tables that have rows in storage, with their ``row_count``.

    ``reloaded`` indicates whether those rows were written by the run with timestamp ``run_at``.
    """
    is_from_run = (
        F.col("ingested_at") == format_ingested_at(run_at) if run_at else F.lit(False)
    )
    aggregations = [
        F.count("*").alias("row_count"),
        F.bool_or(is_from_run).alias("reloaded"),
    ]
    return lake.bronze_rows.read().groupBy(*_TABLE_KEY).agg(*aggregations)


def verify_outcomes(lake: Lakehouse, outcomes: DataFrame) -> DataFrame:
    """Return a run's outcomes with the row count of each loaded table read back from storage."""
    row_count = F.when(
        F.col("status") == sheets.LOADED, F.coalesce("row_count", F.lit(0))
    )
    load_attempts = outcomes.select(*_TABLE_KEY, "file_id", "status")
    return load_attempts.join(list_stored_tables(lake), _TABLE_KEY, "left").select(
        *load_attempts.columns, row_count.alias("row_count")
    )


def diff_catalog(before: DataFrame, after: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the action taken and the number of rows written for each table in the post-run catalog."""
    is_loaded = F.col("status") == sheets.LOADED
    existed_before = F.col("listed_before")
    action = (
        F.when(is_loaded & existed_before, "replaced")
        .when(is_loaded, "created")
        .when(F.col("status").isNotNull(), "kept_after_error")
        .otherwise("untouched")
    )
    return (
        after.select(*_TABLE_KEY)
        .join(
            before.select(*_TABLE_KEY, F.lit(True).alias("listed_before")),
            _TABLE_KEY,
            "left",
        )
        .join(outcomes, _TABLE_KEY, "left")
        .select(
            *_TABLE_KEY,
            action.alias("action"),
            F.col("row_count").alias("rows_written"),
        )
    )
