"""Bronze-to-silver transformations by step and by layout, with audits of the data they discard."""

from pyspark.sql import DataFrame, SparkSession

from fieldsky.layouts import ERA1A, ERA1B, ERA2, ERA3
from fieldsky.operators import audit, conform
from fieldsky.schema import MEASURES
from fieldsky.sources.dataset import Dataset


def parse_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the measure cells of every bronze row as numbers, keeping sentinel values."""
    raw_measures_df = conform.select_measure_columns(Dataset(spark, folder).bronze())
    return conform.parse_numbers(raw_measures_df).select(
        "layout", *conform.ROW_KEY, *MEASURES
    )


def mask_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Set out-of-range measures to null in every bronze row, including rows without a timestamp."""
    return conform.mask_out_of_range(parse_numeric(spark, folder))


def julian_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse wall-clock times for the layouts that log a day of year and an HHMM value."""
    return audit.localized_times(
        Dataset(spark, folder).bronze(ERA1A, ERA1B, ERA2)
    ).drop("recorded_at")


def iso_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse wall-clock times for the layout that logs an ISO timestamp."""
    return audit.localized_times(Dataset(spark, folder).bronze(ERA3)).drop(
        "recorded_at"
    )


def localize(spark: SparkSession, folder: str) -> DataFrame:
    """Return every wall-clock time in bronze with its UTC timestamp."""
    return audit.localized_times(Dataset(spark, folder).bronze())


def conform_era1a(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Conform the rows from 1997 to 1999 to the silver schema."""
    return conform.conform(Dataset(spark, folder).bronze(ERA1A), strict=strict)


def conform_era1b(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Conform the rows from 2000 to 2002 to the silver schema."""
    return conform.conform(Dataset(spark, folder).bronze(ERA1B), strict=strict)


def conform_era1(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Conform the rows of the two oldest layouts to the silver schema."""
    return conform.conform(Dataset(spark, folder).bronze(ERA1A, ERA1B), strict=strict)


def conform_era2(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Conform the rows from 2003 to early 2016 to the silver schema."""
    return conform.conform(Dataset(spark, folder).bronze(ERA2), strict=strict)


def conform_era3(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Conform the rows of the current layout to the silver schema."""
    return conform.conform(Dataset(spark, folder).bronze(ERA3), strict=strict)


def conform_era3_partial(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Conform the second part of 2016, when the current logger had only nine sensors, to the silver schema."""
    return conform_era3(spark, folder, strict).filter("source_year = '2016'")


def bronze_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid cells per station, year and measure."""
    return audit.profile_cells(Dataset(spark, folder).bronze())


def frequent_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent sentinel values and error strings in each layout."""
    return audit.find_frequent_bad_cells(Dataset(spark, folder).bronze())


def clock_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings whose wall-clock time was skipped or repeated by a daylight saving time (DST) transition."""
    return audit.audit_dst_transitions(Dataset(spark, folder).bronze())


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the silver observations with bronze, per station and year."""
    data = Dataset(spark, folder)
    return audit.reconcile(conform.conform(data.bronze()), data.observations())
