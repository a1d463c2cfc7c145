"""Tests for pagination, the bronze inventory, correlations and data quality checks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fieldsky.operators import checks, exploration, inventory, paging
from fieldsky.operators.relational import top_n_per_key
from fieldsky.plans.verify import DECLARED_TESTS
from fieldsky.queries import browse
from fieldsky.schema import BRONZE_CATALOG, STATIONS
from tests.builders import downloads, table, values


@pytest.mark.parametrize("deep_offset", [0, 10_000])
def test_pagination_returns_each_row_once_with_duplicates_and_nulls(spark, deep_offset):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 7, rng.randint(0, 99)]), rng.choice([None, "a", "B", "é"]))
        for _ in range(230)
    ]
    df = table(
        spark, "n int, s string", ({"n": n, "s": s} for n, s in rows)
    ).repartition(5)
    pages = [
        paging.page(df, ["n"], 50, offset, deep_offset).collect()
        for offset in range(0, 300, 50)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    assert [tuple(row) for page in pages for row in page] == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize(
    ("second", "expected"),
    [("string(id + 100000)", ["170000", "170001"]), ("'x'", ["x", "x"])],
)
def test_deep_pagination_bounds_plan_limit_when_leading_sort_keys_tie(
    spark, capsys, second, expected
):
    df = spark.range(90_000).selectExpr("id % 1 AS n", f"{second} AS s")
    page_df = paging.page(df, ["n"], 2, 70_000, deep_offset=500)
    page_df.explain()
    assert all(
        int(limit) <= 502
        for limit in re.findall(r"limit=(\d+)", capsys.readouterr().out)
    )
    assert values(page_df, "row_position", "s") == list(enumerate(expected, 70_001))


def test_paginate_per_station_counts_rows_within_each_station(spark):
    df = spark.range(12).selectExpr("least(id, 1) AS station_id", "id")
    page_df = paging.paginate_per_station(df, ["id"], limit=5, offset=9)
    assert values(page_df, "row_position", "page_count", "id") == [
        (10, 2, 10),
        (11, 2, 11),
    ]


def test_top_n_per_key_is_exact_above_window_group_limit_threshold(spark):
    top_n_df = top_n_per_key(
        spark.range(0, 9_000, 1, 3).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        1_200,
    )
    assert values(top_n_df.filter("key = 1"), "id", by=["rank"]) == list(
        range(8_999, 6_599, -2)
    )


def test_invalid_page_requests_raise(spark):
    with pytest.raises(ValueError, match="negative"):
        paging.page(spark.range(1), ["id"], offset=-1)
    with pytest.raises(ValueError, match="no mart"):
        browse.gold_page(spark, "unread", mart="weather")


@pytest.mark.parametrize(
    ("force", "finished"), [(False, []), (True, [(2015, "forced", False)])]
)
def test_year_is_pending_until_all_its_tables_are_loaded(spark, force, finished):
    table_names = ["RAW_2014", "raw_2015", "raw_2016", "raw_2016_s1", "raw_2017"]
    catalog_df = table(
        spark,
        BRONZE_CATALOG,
        ({"table_name": name} for name in table_names),
        station_id=1,
    )
    stations_df = table(spark, STATIONS, [{"station_id": 1}])
    files_df = downloads(spark, [{"source_year": 2016}] * 2)
    pending_df = inventory.pending_sources(
        stations_df, catalog_df, files_df, 2017, force, first_year=2014
    )
    assert values(pending_df, "source_year", "reason", "file_available") == [
        (2014, "missing", False),
        *finished,
        (2016, "incomplete", True),
        (2017, "current_year", False),
    ]


def test_layout_era_bounds_are_inclusive(spark):
    expected_eras = {
        1996: "Unkno",
        1997: "Era 1",
        2002: "Era 1",
        2003: "Era 2",
        2016: "Era 2",
        2017: "Era 3",
        2023: "Era 3",
    }
    expected_eras |= {2024: "Era 4", 9998: "Era 4", 9999: "Unkno"}
    years_df = table(spark, "year int", ({"year": year} for year in expected_eras))
    labels = values(
        years_df.withColumn("era", inventory.layout_era(F.col("year"))), "year", "era"
    )
    assert {year: label[:5] for year, label in labels} == expected_eras


def test_load_overview_counts_split_year_once_and_ignores_non_year_tables(spark):
    row_counts = {"raw_1997": 100, "raw_2016_s1": 20, "raw_2016_s2": 3, "scratch": 0}
    rows = [{"table_name": name, "row_count": n} for name, n in row_counts.items()]
    rows.append({"station_id": 2, "table_name": "scratch", "row_count": 0})
    counts_df = table(
        spark,
        "station_id bigint, table_name string, row_count bigint",
        rows,
        station_id=1,
    )
    assert [
        tuple(row)
        for row in inventory.load_overview(counts_df).orderBy("station_id").collect()
    ] == [
        (1, ["1997", "2016"], 2, "1997", "2016", 123),
        (2, [], 0, None, None, 0),
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_constants(spark):
    rows = (
        {"x": x, "y": y} for x, y in [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (40.0, None)]
    )
    daily_df = table(
        spark,
        "station_id bigint, x double, y double, flat double",
        rows,
        station_id=1,
        flat=0.1,
    )
    cells = exploration.correlation_matrix(daily_df, ["x", "y", "flat"]).collect()
    matrix = {(cell.col_a, cell.col_b): (cell.n_days, cell.corr) for cell in cells}
    assert len(matrix) == 9
    assert matrix["x", "y"] == matrix["y", "x"] == (3, pytest.approx(-1.0))
    assert (matrix["x", "x"], matrix["x", "flat"], matrix["flat", "flat"]) == (
        (4, 1.0),
        (4, None),
        (4, None),
    )


def test_run_checks_detects_each_violation_type_and_reports_all_checks(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (1, "A "),
        (1, None),
        (1, None),
        (2, "A "),
        (2, ""),
    ]
    df = table(
        spark,
        "station_id bigint, label string",
        ({"station_id": s, "label": text} for s, text in rows),
    )
    declared_checks = [
        checks.NotNull("t", "label"),
        checks.NotNull("t", "station_id"),
        checks.Unique("t", "label"),
        checks.AcceptedValues("t", "label", ("a", "b")),
    ]
    assert values(
        checks.run_checks({"t": df}, declared_checks),
        "check_name",
        "column_name",
        "failures",
        "passed",
    ) == [
        ("accepted_values", "label", 2, False),
        ("not_null", "label", 2, False),
        ("not_null", "station_id", 0, True),
        ("unique", "label", 1, False),
    ]


def test_declared_test_count():
    assert len(set(DECLARED_TESTS)) == 24
