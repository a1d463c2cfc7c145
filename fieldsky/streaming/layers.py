"""Streaming jobs that incrementally load the bronze and silver layers."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.layouts import ERA3
from fieldsky.operators import sheets
from fieldsky.operators.audit import rejected_rows
from fieldsky.operators.conform import ROW_KEY
from fieldsky.operators.inventory import STATION_YEAR_KEY
from fieldsky.plans import bronze
from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.plans.silver import sheet_rows
from fieldsky.schema import OBSERVATION_COLUMNS
from fieldsky.session import cached
from fieldsky.sources.sheets import SEMICOLON_TEXT_FORMAT, SheetFiles, SheetFormat
from fieldsky.sources.table import MicroBatch
from fieldsky.streaming.job import StreamingJob


class SheetIngest(StreamingJob):
    """Ingests downloads into bronze as they arrive, keeping the latest valid sheet for each station-year.

    An invalid download is logged and leaves that year's data unchanged. Arrival order does not matter.
    """

    name = "sheet_ingest"

    def __init__(
        self, lake: Lakehouse, sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT
    ) -> None:
        super().__init__(lake)
        self.sheet_format = sheet_format

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        now = datetime.now(UTC)
        version_key = [*STATION_YEAR_KEY, "fetched_at", "file_id"]
        with cached(sheets.sheet_sections(batch_df, self.sheet_format)) as sections_df:
            valid_df = sections_df.filter(F.col("status") == sheets.LOADED).select(
                *version_key
            )
            latest_df = sheets.get_latest_downloads(
                valid_df.union(self.lake.catalog.read().select(*version_key))
            )
            # Filter by file_id at the scan to avoid shuffling the decoded lines.
            latest_files = SheetFiles.of(
                valid_df.distinct().join(latest_df, version_key, "left_semi")
            ).listing
            latest_sections_df = SheetFiles.of(sections_df).read(
                latest_files, lambda df: df
            )
            bronze.store_sheets(self.lake, latest_sections_df, now, self.sheet_format)
            bronze.log_outcomes(self.lake, sections_df, now, batch)

    def result(self) -> DataFrame:
        return self.lake.catalog.read().select(
            "station_id", "table_name", "file_id", "row_count"
        )


class BronzeToSilver(StreamingJob):
    """Appends bronze rows in the current layout to silver, routing rows without a timestamp to the rejects table."""

    name = "bronze_to_silver"

    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.lake.silver.append(sheet_rows(self.lake, {ERA3: batch_df}), batch)
        self.lake.rejects.append(rejected_rows({ERA3: batch_df}), batch)

    def result(self) -> DataFrame:
        return self.lake.silver.read().select(
            *ROW_KEY, *OBSERVATION_COLUMNS[1:], "obs_year"
        )
