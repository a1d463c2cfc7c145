"""Parse downloaded sheets into sections, and their rows into named string cells.

Each file remains a single row until its data rows are exploded. Header extraction, validation and column
mapping therefore need no shuffle, and a malformed sheet cannot affect other sheets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions import headers
from fieldsky.functions.numeric import case_when
from fieldsky.layouts import (
    COLUMN_ALIASES,
    KNOWN_COLUMNS,
    LAYOUTS,
    SECTIONS_BY_END_YEAR,
    Layout,
    Section,
)
from fieldsky.operators.relational import explode_records
from fieldsky.sources.sheets import (
    SEMICOLON_TEXT_FORMAT,
    Downloads,
    SheetFiles,
    SheetFormat,
    has_station_and_year,
)

LOADED = "loaded"
FAILED = "failed"
UNREADABLE = "unreadable"
# Error value for a file whose path is missing the station or the year.
UNKNOWN_LAYOUT = "unplaced"
TABLE_PREFIX = "raw_"
FILE_COLUMNS = ("file_id", "station_id", "source_year", "source_url", "fetched_at")

_ALL_ROWS = 1 << 30


def _lookup_by_year(
    year: Column, build_expr: Callable[[Sequence[Section]], Column]
) -> Column:
    branches = [
        (year <= end_year, build_expr(sections))
        for end_year, sections in SECTIONS_BY_END_YEAR.items()
        if end_year is not None
    ]
    return case_when(branches, build_expr(SECTIONS_BY_END_YEAR[None]))


def expected_sections(year: Column) -> Column:
    """Return the sections expected in a sheet of the given year, as an array of structs."""

    def to_struct_sql(section: Section) -> str:
        max_rows = (
            _ALL_ROWS
            if section.last_row is None
            else section.last_row - section.first_row + 1
        )
        return (
            f"struct('{section.table_suffix}' AS suffix, '{section.layout.name}' AS layout, "
            f"{section.header_row} AS header_row, {section.first_row} AS first_row, {max_rows} AS max_rows)"
        )

    return _lookup_by_year(
        year,
        lambda sections: F.expr(f"array({', '.join(map(to_struct_sql, sections))})"),
    )


def tables_of(year: Column) -> Column:
    """Return the bronze table names expected for a complete year."""
    return F.transform(
        expected_sections(year),
        lambda section: F.concat(F.lit(TABLE_PREFIX), year, section["suffix"]),
    )


def bronze_table_name(year: Column, layout: Layout) -> Column:
    """Return the bronze table name for the given year and layout."""
    suffix = _lookup_by_year(
        year,
        lambda sections: F.lit(
            "".join(s.table_suffix for s in sections if s.layout is layout)
        ),
    )
    return F.concat(F.lit(TABLE_PREFIX), year, suffix)


def get_latest_downloads(listing: DataFrame) -> DataFrame:
    """Return the latest download for each station and year from a metadata-only file listing."""
    key_cols = ["station_id", "source_year"]
    version_cols = ["fetched_at", "file_id"]
    latest = F.max(
        F.struct(*version_cols, *listing.drop(*key_cols, *version_cols).columns)
    ).alias("newest")
    return (
        listing.filter(has_station_and_year())
        .groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "newest.*")
    )


def scan_sheets(
    files: Downloads, sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT
) -> DataFrame:
    """Parse every file into rows of cells, indexed from 0.

    A file that is unreadable, or whose path lacks a station or year, yields row -1 with an ``error``.
    """
    lines = F.coalesce(
        sheet_format.lines(F.col("content")), F.array(F.lit(None).cast("string"))
    )
    is_unparsed = F.col("line").isNull()
    rows = (
        SheetFiles.of(files)
        .read_all()
        .select(*FILE_COLUMNS, F.posexplode(lines).alias("row_idx", "line"))
    )
    return rows.select(
        "file_id",
        F.when(is_unparsed, -1).otherwise(F.col("row_idx")).alias("row_idx"),
        "station_id",
        "source_year",
        sheet_format.cells(F.col("line")).alias("cells"),
        F.when(is_unparsed & has_station_and_year(), UNREADABLE)
        .when(is_unparsed, UNKNOWN_LAYOUT)
        .alias("error"),
    )


def sheet_sections(
    files: Downloads, sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT
) -> DataFrame:
    """Return one row per file and expected section, with its header, ``data_lines`` and the file's ``status``.

    A file is ``loaded`` if every section has a header row and unique column names. Otherwise all its sections
    are ``failed``, or ``unreadable`` if the file cannot be decoded, and their ``row_count`` is null.
    """
    lines, section = F.col("lines"), F.col("section")

    def parse_header(section_spec: Column) -> Column:
        return F.coalesce(
            sheet_format.cells(F.get(lines, section_spec["header_row"])), F.array()
        )

    def is_valid_header(names: Column) -> Column:
        return (F.size(names) > 0) & (F.size(F.array_distinct(names)) == F.size(names))

    status = (
        F.when(lines.isNull(), UNREADABLE)
        .when(F.forall("column_names", is_valid_header), LOADED)
        .otherwise(FAILED)
    )
    header_columns = ("raw_headers", "clean_names", "column_names")
    data_lines = F.slice(lines, section["first_row"] + 1, section["max_rows"])
    return (
        SheetFiles.of(files)
        .read_all()
        .select(
            *FILE_COLUMNS,
            sheet_format.lines(F.col("content")).alias("lines"),
            expected_sections(F.col("source_year")).alias("section"),
        )
        .withColumn("raw_headers", F.transform(section, parse_header))
        .withColumn("clean_names", headers.clean_names(F.col("raw_headers")))
        .withColumn(
            "column_names", headers.disambiguate_duplicate_names(F.col("clean_names"))
        )
        .withColumn("status", status)
        .select(
            *FILE_COLUMNS,
            lines,
            "status",
            F.inline(F.arrays_zip("section", *header_columns)),
        )
        .select(
            *FILE_COLUMNS,
            F.concat(F.lit(TABLE_PREFIX), "source_year", section["suffix"]).alias(
                "table_name"
            ),
            section["layout"].alias("layout"),
            "status",
            F.when(F.col("status") == LOADED, F.size(data_lines))
            .cast("long")
            .alias("row_count"),
            *header_columns,
            data_lines.alias("data_lines"),
        )
    )


def get_latest_sections(
    files: Downloads,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
    from_year: int = 0,
    with_data: bool = True,
) -> DataFrame:
    """Return the sections of the latest download per station and year, with no fallback to older downloads."""
    files = SheetFiles.of(files)
    drop_cols = () if with_data else ("data_lines",)
    latest_downloads = get_latest_downloads(
        files.listing.filter(F.col("source_year") >= from_year)
    )
    return files.read(
        latest_downloads,
        lambda batch: sheet_sections(batch, sheet_format).drop(*drop_cols),
    )


def sheet_headers(sections: DataFrame) -> DataFrame:
    """Return one row per header cell, with its cleaned name and its disambiguated column name."""
    cells = F.posexplode(
        F.arrays_zip("raw_headers", "clean_names", "column_names")
    ).alias("pos", "cell")
    return (
        sections.select("file_id", "table_name", cells)
        .select("file_id", "table_name", "pos", "cell.*")
        .toDF("file_id", "table_name", "pos", "raw_header", "clean_name", "column_name")
    )


def section_rows(
    sections: DataFrame, sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT
) -> DataFrame:
    """Explode each section into data rows, with a zero-based ``row_no`` and the raw ``cells``."""
    rows = sections.select("*", F.posexplode("data_lines").alias("row_no", "line"))
    return rows.withColumn("cells", sheet_format.cells(F.col("line"))).drop(
        "data_lines", "line"
    )


def _nullify_empty_cell(cell: Column) -> Column:
    return F.when(~cell.isin("", "nan"), cell)


def _with_lineage(
    df: DataFrame, ingested_at: str, *data_cols: Column | str
) -> DataFrame:
    key_cols = ["station_id", "table_name", "layout", F.col("row_no").cast("long")]
    lineage_cols = [
        F.col("source_year").cast("string"),
        "source_url",
        F.lit(ingested_at).alias("ingested_at"),
    ]
    return df.select(*key_cols, *data_cols, *lineage_cols)


def to_bronze(
    sections: DataFrame,
    ingested_at: str,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
) -> DataFrame:
    """Convert loaded sections to bronze rows with one string value per column name and string lineage columns.

    Empty and "nan" cells become null, and short rows are padded with nulls. Cells beyond the header are dropped.
    """
    truncated_cells = F.slice("cells", 1, F.size("column_names"))
    values = F.zip_with(
        "column_names", truncated_cells, lambda _, cell: _nullify_empty_cell(cell)
    )
    rows = section_rows(sections.filter(F.col("status") == LOADED), sheet_format)
    return _with_lineage(rows, ingested_at, "column_names", values.alias("cell_values"))


def to_bronze_columns(
    sections: DataFrame,
    ingested_at: str,
    sheet_format: SheetFormat = SEMICOLON_TEXT_FORMAT,
) -> DataFrame:
    """Return the rows of :func:`to_bronze` in the wide schema used for storage.

    Cells defined in the section's layout map to columns by lower-cased name; for duplicates, the leftmost is used.
    All other cells go into the ``other_cells`` map. Names are resolved once per section, not per row.
    """

    def normalize_header(header: Column) -> Column:
        name = F.lower(header)
        return case_when(
            ((name == alias, canonical) for alias, canonical in COLUMN_ALIASES.items()),
            name,
        )

    layout_columns = case_when(
        (
            F.col("layout") == layout.name,
            ",".join(
                column if column in layout.cells else "" for column in KNOWN_COLUMNS
            ),
        )
        for layout in LAYOUTS
    )
    known_positions = F.transform(
        F.split(layout_columns, ","),
        lambda name: F.array_position("fed_cells", name).cast("int") - 1,
    )
    resolved = (
        sections.filter(F.col("status") == LOADED)
        .withColumn("fed_cells", F.transform("column_names", normalize_header))
        .withColumn("known", known_positions)
        .withColumn(
            "others",
            F.array_except(F.sequence(F.lit(0), F.size("column_names") - 1), "known"),
        )
        .withColumn(
            "other_names",
            F.transform("others", lambda position: F.get("column_names", position)),
        )
    )

    def values_at(positions_col: str) -> Column:
        return F.transform(
            positions_col,
            lambda position: _nullify_empty_cell(F.get("cells", position)),
        )

    return _with_lineage(
        section_rows(resolved, sheet_format).withColumn(
            "known_values", values_at("known")
        ),
        ingested_at,
        *[
            F.expr(f"known_values[{index}] AS {column}")
            for index, column in enumerate(KNOWN_COLUMNS)
        ],
        F.map_from_arrays("other_names", values_at("others")).alias("other_cells"),
    )


def cell_named(name: str) -> Column:
    """Look up a value in a :func:`to_bronze` row by exact column name, or null if the column is missing."""
    return F.get(
        "cell_values", (F.array_position("column_names", name) - 1).cast("int")
    )


def schema_drift(sections: DataFrame) -> DataFrame:
    """Return the named columns added or removed in each loaded table relative to the station's previous table."""
    station_window = Window.partitionBy("station_id").orderBy("table_name")
    tables = (
        sections.filter(F.col("status") == LOADED)
        .select(
            "station_id",
            "table_name",
            F.filter("column_names", headers.is_named).alias("names"),
        )
        .withColumns(
            {
                "previous_table": F.lag("table_name").over(station_window),
                "before": F.lag("names").over(station_window),
            }
        )
    )
    changes = explode_records(
        [
            {"change_kind": "added", "changed": F.array_except("names", "before")},
            {"change_kind": "removed", "changed": F.array_except("before", "names")},
        ]
    )
    return tables.select("station_id", "table_name", "previous_table", changes).select(
        "station_id",
        "table_name",
        F.explode("changed").alias("column_name"),
        "previous_table",
        "change_kind",
    )
