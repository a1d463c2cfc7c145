"""Readers for a station network's input tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldsky import schema
from fieldsky.layouts import LAYOUTS, Layout
from fieldsky.sources.sheets import SheetFiles, read_sheet_table


@dataclass(frozen=True)
class Dataset:
    """A directory with one Parquet file or subdirectory per table, each named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def stations(self) -> DataFrame:
        """Return one row per station, with its region, coordinates and nominal logging interval."""
        return self._read("stations", schema.STATIONS)

    def sheet_files(self) -> DataFrame:
        """Return one row per download of a station's yearly sheet."""
        return self._read("sheet_files", schema.SHEET_FILES)

    def downloads(self) -> SheetFiles:
        """Return the ``sheet_files`` table as :class:`SheetFiles`, for jobs that read only a subset of the files."""
        return read_sheet_table(self.spark, f"{self.folder}/sheet_files.parquet")

    def bronze_catalog(self) -> DataFrame:
        """Return one row per existing bronze table."""
        return self._read("bronze_catalog", schema.BRONZE_CATALOG)

    def bronze(self, *layouts: Layout) -> dict[Layout, DataFrame]:
        """Return the bronze rows for the given layouts (all by default), with cell values as strings."""
        return {
            layout: self._read(f"bronze_{layout.name}", layout.schema)
            for layout in layouts or LAYOUTS
        }

    def observations(self) -> DataFrame:
        """Return the typed observation archive. It has no primary key, so rows and timestamps may be duplicated."""
        return self._read("observations", schema.OBSERVATIONS)

    def logger_feed(self) -> DataFrame:
        """Return the unvalidated messages from connected loggers."""
        return self._read("logger_feed", schema.LOGGER_FEED)

    def crops(self) -> DataFrame:
        """Return one row per crop, with its base temperature, season length and water-use coefficients."""
        return self._read("crops", schema.CROPS)

    def plantings(self) -> DataFrame:
        """Return one row per reported planting."""
        return self._read("plantings", schema.PLANTINGS)
