"""Queries for each step of parsing downloaded files into bronze rows, without writing any tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.operators import sheets
from fieldsky.sources.dataset import Dataset

# Default ingestion timestamp, fixed so that query results are reproducible.
INGESTED_AT = "2025-12-01T06:00:00+00:00"


def scan_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every downloaded file into numbered rows of cells, with one error row per unreadable file."""
    return sheets.scan_sheets(Dataset(spark, folder).sheet_files())


def _read_all_sections(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_sections(Dataset(spark, folder).sheet_files())


def split_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Split every file into tables and return each table's layout, column names, status and row count."""
    return _read_all_sections(spark, folder).select(
        "file_id", "table_name", "layout", "column_names", "status", "row_count"
    )


def slice_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data rows of every section, excluding preamble, header and unit rows."""
    return sheets.section_rows(_read_all_sections(spark, folder)).select(
        "file_id", "table_name", "row_no", "cells"
    )


def sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every header cell of every file with its normalized name and final column name."""
    return sheets.sheet_headers(_read_all_sections(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw header with its normalized name and occurrence count."""
    return (
        sheet_headers(spark, folder)
        .groupBy("raw_header", "clean_name")
        .agg(F.count("*").alias("n_cells"))
    )


def dedupe_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return header cells whose names are duplicated within a row, with their position-suffixed column names."""
    return sheet_headers(spark, folder).filter(
        F.col("column_name") != F.col("clean_name")
    )


def to_bronze(
    spark: SparkSession, folder: str, ingested_at: str = INGESTED_AT
) -> DataFrame:
    """Return the data rows of the latest sheet per station-year, with column names, string values and lineage."""
    return sheets.to_bronze(
        sheets.get_latest_sections(Dataset(spark, folder).downloads()), ingested_at
    ).drop("layout")


def add_lineage(
    spark: SparkSession, folder: str, ingested_at: str = INGESTED_AT
) -> DataFrame:
    """Return the source and ingestion timestamp of each bronze row."""
    return to_bronze(spark, folder, ingested_at).drop("column_names", "cell_values")


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns added or removed between each station's consecutive tables."""
    return sheets.schema_drift(
        sheets.get_latest_sections(Dataset(spark, folder).downloads(), with_data=False)
    )
