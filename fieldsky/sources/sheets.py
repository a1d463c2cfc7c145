"""Discover sheet files and decode their binary content into delimited lines."""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsky.operators.relational import union_by_name
from fieldsky.schema import SHEET_FILES
from fieldsky.session import written_out

FILES_PER_SCAN = 100_000

_FILENAME_YEAR_PATTERN = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])[^/]*$"
_FOLDER_STATION_PATTERN = r"([0-9]+)/[^/]*$"
_PERCENT_ENCODED_PATTERN = r"%[0-9A-Fa-f]{2}"
_UNIT_SEPARATOR = "\x1f"


@dataclass(frozen=True)
class SheetFormat:
    """Decoding rules for a sheet file format.

    ``lines`` maps the content column to an array with one string per row after the title line, or to null
    if the file is unreadable. The cells of a line are separated by ``delimiter``.
    """

    lines: Callable[[Column], Column]
    delimiter: str

    def cells(self, line: Column) -> Column:
        """Split a line into cells, without quote handling or trimming. Trailing empty cells are preserved."""
        return F.split(line, re.escape(self.delimiter))


def _decode_text_lines(content: Column) -> Column:
    text = content.cast("string")
    terminated_text = F.when(text.endswith("\n"), text).otherwise(
        F.concat(text, F.lit("\n"))
    )
    line_count = F.octet_length(terminated_text) - F.octet_length(
        F.replace(terminated_text, F.lit("\n"))
    )
    lines = F.split(F.replace(terminated_text, F.lit("\r\n"), F.lit("\n")), "\n")
    return F.when(
        (F.octet_length(content) > 0) & F.is_valid_utf8(text),
        F.slice(lines, 2, line_count - 1),
    )


def delimited_text_format(delimiter: str) -> SheetFormat:
    """Return a format for UTF-8 text with LF or CRLF line endings, decoded in the JVM."""
    return SheetFormat(_decode_text_lines, delimiter)


SEMICOLON_TEXT_FORMAT = delimited_text_format(";")


def custom_decoder_format(
    decoder: Callable[[bytes], Iterable[Sequence[object]]],
) -> SheetFormat:
    """Return a format that runs ``decoder`` in a pandas UDF, for example to read native spreadsheet files.

    The decoder must return every row of a file, including the title, as a sequence of cells, with None for an
    empty cell. If it raises, the file is reported as unreadable, except that an ``ImportError`` fails the job.
    """
    separator = _UNIT_SEPARATOR

    def decode(content: bytes | None) -> list[str] | None:
        if not content:
            return None
        try:
            rows = list(decoder(content))[1:]
        except ImportError:
            raise
        except Exception:
            return None
        return [
            separator.join(
                "" if c is None else str(c).replace(separator, " ") for c in row
            )
            for row in rows
        ]

    def decode_batch(contents: pd.Series) -> pd.Series:
        return contents.map(decode)

    return SheetFormat(
        lambda content: F.pandas_udf(decode_batch, "array<string>")(content), separator
    )


def excel_format() -> SheetFormat:
    """Return a format that reads the first Excel worksheet. Executors need ``xlrd`` (.xls) or ``openpyxl`` (.xlsx)."""
    return custom_decoder_format(
        lambda content: pd.read_excel(
            io.BytesIO(content), header=None, dtype=object
        ).to_numpy()
    )


def has_station_and_year() -> Column:
    """Return a predicate that is true when ``station_id`` and ``source_year`` are both non-null."""
    return F.col("station_id").isNotNull() & F.col("source_year").isNotNull()


@dataclass(frozen=True)
class SheetFiles:
    """Downloaded sheet files that can be listed and filtered without reading their content.

    ``rows`` has the columns of the ``sheet_files`` table plus ``stored_in``, a numeric ID of the physical file
    that holds the content. For sources whose scan can skip files, ``listed`` has every file, without ``content``.
    """

    rows: DataFrame
    listed: DataFrame | None = None
    files_per_scan: int = FILES_PER_SCAN

    @classmethod
    def of(cls, files: "Downloads") -> "SheetFiles":
        """Wrap a DataFrame that has the ``sheet_files`` schema, or return an existing instance unchanged."""
        return (
            files
            if isinstance(files, cls)
            else cls(files.withColumn("stored_in", F.col("file_id")))
        )

    @property
    def listing(self) -> DataFrame:
        """Metadata for every file, without reading any content."""
        return self.rows.drop("content") if self.listed is None else self.listed

    def read_all(self) -> DataFrame:
        """Return every file with its ``content``, which is null if the file cannot be read."""
        if self.listed is None:
            return self.rows
        scanned_df = written_out(self.rows)
        return union_by_name([scanned_df, self._lost(self.listed, scanned_df)])

    def read(
        self,
        selected_df: DataFrame,
        decode: Callable[[DataFrame], DataFrame],
        reused: bool = False,
    ) -> DataFrame:
        """Read the files in ``selected_df``, a subset of the listing, and apply ``decode`` to them.

        ``decode`` must preserve every ``file_id``. File IDs are pushed down as scan filters in bounded batches, so
        physical files with no selected sheet are never opened and no content is shuffled. Each batch's result is
        materialized before the next is planned. The last is materialized only if ``reused`` is set or if files
        skipped by the scan have to be detected.
        """
        decoded_dfs: list[DataFrame] = []
        for batch_df in self._batches(selected_df):
            decoded_dfs[-1:] = [*map(written_out, decoded_dfs[-1:]), decode(batch_df)]
        if not decoded_dfs:
            return decode(self.rows.limit(0))
        if reused or self.listed is not None:
            decoded_dfs[-1] = written_out(decoded_dfs[-1])
        if self.listed is not None:
            decoded_dfs.append(
                written_out(decode(self._lost(selected_df, union_by_name(decoded_dfs))))
            )
        return union_by_name(decoded_dfs)

    def _batches(self, selected_df: DataFrame) -> Iterator[DataFrame]:
        file_keys_df = (
            selected_df.select("stored_in", "file_id")
            .repartition("stored_in")
            .sortWithinPartitions("stored_in")
        )
        for batch in batched(file_keys_df.toLocalIterator(), self.files_per_scan):
            storage_ids, file_ids = (
                ", ".join(map(str, set(ids))) for ids in zip(*batch)
            )
            yield self.rows.where(
                f"stored_in IN ({storage_ids}) AND file_id IN ({file_ids})"
            )

    @staticmethod
    def _lost(expected_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
        missing_df = expected_df.join(
            scanned_df.select("file_id"), "file_id", "left_anti"
        )
        return missing_df.withColumn("content", F.lit(None).cast("binary"))


Downloads = SheetFiles | DataFrame


def read_sheet_table(spark: SparkSession, path: str) -> SheetFiles:
    """Read sheet files from a Parquet table with one row per download."""
    files_df = spark.read.schema(SHEET_FILES).parquet(path)
    return SheetFiles(
        files_df.withColumn("stored_in", F.xxhash64("_metadata.file_path"))
    )


def _select_file_metadata(
    files_df: DataFrame,
    url: Column,
    modified_at: Column,
    station_id: int | None,
    *extra_cols: str,
) -> DataFrame:
    path = F.regexp_replace(url, _PERCENT_ENCODED_PATTERN, " ")
    station_col = (
        F.regexp_extract(path, _FOLDER_STATION_PATTERN, 1)
        if station_id is None
        else F.lit(station_id)
    )
    epoch_offset = F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(modified_at)
    return files_df.select(
        F.xxhash64(url, modified_at).alias("file_id"),
        station_col.try_cast("long").alias("station_id"),
        F.regexp_extract(path, _FILENAME_YEAR_PATTERN, 1)
        .try_cast("int")
        .alias("source_year"),
        url.alias("source_url"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_offset).alias(
            "fetched_at"
        ),
        F.xxhash64(url).alias("stored_in"),
        *extra_cols,
    )


def _list_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the ``url`` and modification time (``millis``) of zero-byte files, which Spark lists but never scans."""
    spark = files_df.sparkSession
    hadoop = files_df.sparkSession._jvm.org.apache.hadoop

    def get_modification_time(url: str) -> int:
        path = hadoop.fs.Path(spark._jvm.java.net.URI(url))
        return (
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .getFileStatus(path)
            .getModificationTime()
        )

    def normalize_url(col_name: str) -> Column:
        return F.regexp_replace(col_name, "^([^:]+):///", "$1:/").alias("url")

    listed_df = spark.createDataFrame(
        pa.table({"url": pa.array(files_df.inputFiles(), pa.string())})
    ).select(normalize_url("url"))
    unscanned_table = listed_df.join(
        files_df.select(normalize_url("_metadata.file_path")), "url", "left_anti"
    ).toArrow()
    modification_times = pa.array(
        map(get_modification_time, unscanned_table["url"].to_pylist()), pa.int64()
    )
    return spark.createDataFrame(
        unscanned_table.append_column("millis", modification_times)
    )


def read_sheet_folder(
    spark: SparkSession, folder: str, station_id: int | None = None
) -> SheetFiles:
    """Read sheet files recursively from a directory, skipping hidden files (names starting with ``.`` or ``_``).

    The year is parsed from the file name. The station ID is parsed from the trailing digits of the parent
    directory name, as in ``station_12/hourly_2019.csv``, unless ``station_id`` assigns all files to one
    station. Files that are empty, unreadable or have no year or station in their path are still listed,
    but have no content.
    """
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
    }
    files_df = spark.read.format("binaryFile").options(**options).load(folder)
    url = F.col("_metadata.file_path")
    modified_at = F.col("_metadata.file_modification_time")
    scanned_df = _select_file_metadata(
        files_df, url, modified_at, station_id, "content"
    )
    empty_files_df = _select_file_metadata(
        _list_empty_files(files_df),
        F.col("url"),
        F.timestamp_millis("millis"),
        station_id,
    )
    return SheetFiles(
        scanned_df.where(has_station_and_year()),
        listed=union_by_name([scanned_df.drop("content"), empty_files_df]),
    )
