"""Test sheet decoding, header normalisation and section splitting. The malformed files are synthetic."""

import importlib
import json
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from fieldsky.operators import exploration, sheets
from fieldsky.sources.sheets import (
    SheetFiles,
    custom_decoder_format,
    delimited_text_format,
    excel_format,
    read_sheet_folder,
)
from tests.builders import at, downloads, sheet, values


def parse_sections(spark, year, *sections):
    return sheets.sheet_sections(
        downloads(spark, [{"source_year": year, "content": sheet(year, *sections)}])
    )


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (b"title", []),
        (b"title\n", []),
        (b"title\n\n", [[""]]),
        (b"title\r\na;b;;\r\n c \r", [["a", "b", "", ""], [" c "]]),
        (b'title\n"a;b"\r\r\nx\ry', [['"a', 'b"\r'], ["x\ry"]]),
        ("título\nação ;°".encode(), [["ação ", "°"]]),
    ],
)
def test_splits_lines_on_line_feeds_and_cells_on_semicolons(spark, content, rows):
    scanned_df = sheets.scan_sheets(
        downloads(spark, [{"source_year": 2024, "content": content}])
    )
    assert values(scanned_df, "row_idx", "cells") == list(enumerate(rows))


def test_unreadable_file_is_reported_without_affecting_other_files(spark):
    contents = [None, b"", "estação\nx".encode("latin-1"), b"title\nx"]
    scanned_df = sheets.scan_sheets(
        downloads(spark, ({"source_year": 2024, "content": c} for c in contents))
    )
    assert values(scanned_df, "row_idx", "error", by=["file_id"]) == [
        (-1, "unreadable")
    ] * 3 + [(0, None)]


@pytest.mark.parametrize(
    ("year", "header_row"),
    [
        (1997, 11),
        (2002, 11),
        (2003, 14),
        (2015, 14),
        (2017, 6),
        (2023, 6),
        (2024, 2),
        (2035, 2),
    ],
)
def test_header_row_depends_on_year_and_data_starts_three_rows_below(
    spark, year, header_row
):
    content = "\n".join(["title", *[f"r{n}" for n in range(20)]]).encode()
    bronze_df = sheets.to_bronze(
        sheets.sheet_sections(
            downloads(spark, [{"source_year": year, "content": content}])
        ),
        "now",
    )
    expected = [
        ([f"r{header_row}"], [f"r{n}"], str(year), "now")
        for n in range(header_row + 3, 20)
    ]
    assert (
        values(
            bronze_df,
            "column_names",
            "cell_values",
            "source_year",
            "ingested_at",
            by=["row_no"],
        )
        == expected
    )


def test_headers_are_normalised_to_ascii_identifiers(spark):
    expected_names = {
        "nan": "_col_0",
        " nan ": "_col_1",
        "": "_col_2",
        "°": "_col_3",
        "NaN": "NaN",
        "Wind Speed": "Wind_Speed",
        " Horário ": "Horario",
        "Ação": "Acao",
        "(column)": "column",
        "a_-_b": "a_b",
        "W/m²": "W_m2",
        "Ｔａｒ；ﬁm": "Tar_fim",
        "Straße": "Strae",
    }
    headers_df = sheets.sheet_headers(
        parse_sections(spark, 2024, [";".join(expected_names)])
    )
    assert values(headers_df, "raw_header", "clean_name", by=["pos"]) == list(
        expected_names.items()
    )


@pytest.mark.parametrize(
    ("header", "names", "status"),
    [
        ("Date;Temp;Temp", ["Date", "Temp_1", "Temp_2"], "loaded"),
        ("x;X;;", ["x", "X", "_col_2", "_col_3"], "loaded"),
        ("X;X;X_1", ["X_0", "X_1", "X_1"], "failed"),
    ],
)
def test_duplicate_column_names_are_suffixed_with_position_once(
    spark, header, names, status
):
    assert values(parse_sections(spark, 2024, [header]), "column_names", "status") == [
        (names, status)
    ]


def test_rows_are_padded_or_truncated_to_header_width(spark):
    bronze_df = sheets.to_bronze(
        parse_sections(spark, 2024, ["a;b", "1", "nan;NaN;extra", "; ", ""]), "now"
    )
    assert values(bronze_df, "cell_values", by=["row_no"]) == [
        ["1", None],
        [None, "NaN"],
        [None, " "],
        [None, None],
    ]


def test_2016_sheet_loads_both_sections_or_neither(spark):
    columns = "table_name", "layout", "status", "row_count"
    complete_df = parse_sections(spark, 2016, ["Dia", "1"], ["TIMESTAMP", "a", "b"])
    assert values(complete_df, *columns) == [
        ("raw_2016_s1", "era2", "loaded", 6078),
        ("raw_2016_s2", "era3", "loaded", 2),
    ]
    truncated_df = parse_sections(spark, 2016, ["Dia", "1"])
    assert values(truncated_df, "status", "row_count") == [("failed", None)] * 2


def test_bronze_columns_use_leftmost_match_and_keep_unmapped_cells(spark):
    sections_df = parse_sections(
        spark, 2024, ["timestamp;TAR_avg;Tar_AVG;Chuva;", "2024-01-01;1;2;3;4"]
    )
    row = sheets.to_bronze_columns(sections_df, "now").first()
    assert (row.timestamp_text, row.tar_avg, row.chuva, row.ur_inst) == (
        "2024-01-01",
        "1",
        None,
        None,
    )
    assert row.other_cells == {"Tar_AVG": "2", "Chuva": "3", "_col_4": "4"}


@pytest.mark.parametrize("files_per_scan", [1, 100])
def test_selects_latest_download_and_breaks_ties_by_highest_file_id(
    spark, files_per_scan
):
    fetch_dates = [(2024, f"2025-01-0{day}") for day in (2, 3, 3, 1)] + [
        (2023, "2024-01-01")
    ]
    downloads_df = downloads(
        spark,
        ({"source_year": year, "fetched_at": at(day)} for year, day in fetch_dates),
    )
    files = replace(SheetFiles.of(downloads_df), files_per_scan=files_per_scan)
    assert values(sheets.get_latest_sections(files), "file_id") == [3, 5]


def test_schema_drift_spans_missing_years_and_ignores_order_and_unnamed_columns(spark):
    headers = {2017: "a;b;", 2018: "X;X;X_1", 2019: "b;a", 2024: "A;b"}
    files_df = downloads(
        spark,
        (
            {"source_year": y, "content": sheet(y, [header])}
            for y, header in headers.items()
        ),
    )
    drift_df = sheets.schema_drift(sheets.sheet_sections(files_df))
    assert values(
        drift_df, "column_name", "change_kind", "previous_table", "table_name"
    ) == [
        ("A", "added", "raw_2019", "raw_2024"),
        ("a", "removed", "raw_2019", "raw_2024"),
    ]


def test_dropping_unnamed_columns_keeps_names_and_values_aligned(spark):
    bronze_df = sheets.to_bronze(
        parse_sections(
            spark, 2024, [";Horas;;Precip", "x;100;y;NaN", "x;;y;2", "x;100;y;"]
        ),
        "now",
    )
    assert values(
        exploration.drop_incomplete(bronze_df), "column_names", "cell_values"
    ) == [(["Horas", "Precip"], ["100", "NaN"])]


def test_station_and_year_are_parsed_from_file_paths(spark, tmp_path):
    for name in [
        "7/2024.csv",
        "north/station 12/hourly 1999 final.csv",
        "7/notes.txt",
        "loose/2020.csv",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"title\na,b")
    files = read_sheet_folder(spark, str(tmp_path))
    scanned_df = sheets.scan_sheets(files, delimited_text_format(","))
    assert values(scanned_df, "station_id", "source_year", "cells", "error") == [
        (None, 2020, None, "unplaced"),
        (7, None, None, "unplaced"),
        (7, 2024, ["a", "b"], None),
        (12, 1999, ["a", "b"], None),
    ]
    single_station_files = read_sheet_folder(
        spark, str(tmp_path / "loose"), station_id=3
    )
    assert values(single_station_files.listing, "station_id", "source_year") == [
        (3, 2020)
    ]


def test_custom_decoder_reads_other_formats(spark):
    grid = [
        ["title"],
        [],
        [],
        ["Tar; mean", "Note"],
        [],
        [],
        [21.5, "two\nlines"],
        [None, "x"],
    ]
    files_df = downloads(
        spark,
        (
            {"source_year": 2024, "content": c}
            for c in [json.dumps(grid).encode(), b"{", None]
        ),
    )
    json_format = custom_decoder_format(json.loads)
    sections_df = sheets.sheet_sections(files_df, json_format)
    assert values(sections_df, "status", by=["file_id"]) == [
        "loaded",
        "unreadable",
        "unreadable",
    ]
    assert values(
        sheets.to_bronze(sections_df, "now", json_format),
        "column_names",
        "cell_values",
        by=["row_no"],
    ) == [
        (["Tar_mean", "Note"], ["21.5", "two\nlines"]),
        (["Tar_mean", "Note"], [None, "x"]),
    ]


def test_missing_decoder_dependency_raises_instead_of_marking_files_unreadable(spark):
    missing_dependency_format = custom_decoder_format(
        lambda content: importlib.import_module("no_such_package")
    )
    with pytest.raises(PythonException, match="no_such_package"):
        sheets.scan_sheets(
            downloads(spark, [{"source_year": 2024, "content": b"x"}]),
            missing_dependency_format,
        ).collect()


def test_invalid_excel_workbook_is_unreadable(spark):
    files_df = downloads(
        spark, [{"source_year": 2024, "content": b"<html>not found</html>"}]
    )
    assert values(sheets.scan_sheets(files_df, excel_format()), "error") == [
        "unreadable"
    ]
