"""Tests for conforming raw bronze text to typed silver rows. The malformed cells are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fieldsky.layouts import ERA1A, ERA1B, ERA2, ERA3
from fieldsky.operators import audit
from fieldsky.operators.conform import (
    conform,
    mask_out_of_range,
    parse_numbers,
    with_wall_time,
)
from tests.builders import at, bronze, observations, table, values


def parse_cell_texts(spark, texts):
    df = table(
        spark,
        "n int, tar_avg string",
        ({"n": n, "tar_avg": text} for n, text in enumerate(texts)),
    )
    return parse_numbers(df)


def test_parses_only_plain_decimal_numbers(spark):
    valid = {
        " 2 ": 2.0,
        "1e3": 1000.0,
        "0": 0.0,
        "+3": 3.0,
        ".5": 0.5,
        "7.": 7.0,
        "-1E-2": -0.01,
    }
    invalid = [
        None,
        "",
        "NaN",
        "none",
        "NULL",
        "-NaN",
        "INF",
        "abc",
        "1,5",
        "1d",
        "1f",
        "0x10",
        "\t1",
        "1\n",
        "1_0",
    ]
    result = values(parse_cell_texts(spark, [*valid, *invalid]), "tar_avg", by=["n"])
    assert result == [*valid.values(), *[None] * len(invalid)]


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(st.text("0123456789+-.eE ", max_size=6), min_size=30, max_size=60)
)
def test_number_parsing_matches_python_float(spark, texts):
    def try_parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    assert values(parse_cell_texts(spark, texts), "tar_avg", by=["n"]) == list(
        map(try_parse_float, texts)
    )


def test_range_mask_is_inclusive_idempotent_and_does_not_clamp(spark):
    masked = mask_out_of_range(
        parse_cell_texts(spark, ["-5", "50", "50.01", "-6999", "7999", "1e999"])
    )
    for df in (masked, mask_out_of_range(masked)):
        assert values(df, "tar_avg", by=["n"]) == [-5.0, 50.0, None, None, None, None]


def test_day_of_year_and_hhmm_are_applied_as_offsets(spark):
    cases = {
        ("1", "15"): at("2003-01-01 00:15"),
        ("1", "1275"): at("2003-01-01 13:15"),
        ("1.5", "0.5"): at("2003-01-01 12:00:30"),
        ("365", "2400"): at("2004-01-01"),
        ("366", "0"): at("2004-01-01"),
        ("0", "0"): None,
        ("367", "0"): None,
        ("1", "2401"): None,
        (None, "100"): None,
    }
    df = bronze(
        spark, ERA2, 2003, ({"dia": day, "horas": hhmm} for day, hhmm in cases)
    )[ERA2]
    assert values(with_wall_time(df, ERA2), "wall_time", by=["row_no"]) == list(
        cases.values()
    )


def test_timestamps_must_be_valid_with_no_leading_whitespace(spark):
    cases = {
        "2020-01-01": at("2020-01-01"),
        "2020-01-01T06:30  ": at("2020-01-01 06:30"),
        "2020-01-01 06:30:15.25": at("2020-01-01 06:30:15.25"),
        "2020-12-31 24:00:00": at("2021-01-01"),
        **dict.fromkeys(
            [
                "TS",
                " 2020-01-01",
                "2020-13-01",
                "2021-02-29 24:00",
                "2020-01-01 24:01",
                "0000-01-01",
            ]
        ),
    }
    df = bronze(spark, ERA3, 2020, ({"timestamp_text": text} for text in cases))[ERA3]
    assert values(with_wall_time(df, ERA3), "wall_time", by=["row_no"]) == list(
        cases.values()
    )


def test_wind_column_maps_to_speed_or_direction_by_layout(spark):
    base_row = {"dia_juliano": "200", "horario": "1200", "vento_4": "40"}
    bronze_dfs = bronze(spark, ERA1A, 1999, [{**base_row, "vento_5": "90"}])
    bronze_dfs |= bronze(spark, ERA1B, 2000, [{**base_row, "vento_3": "3"}])
    result = values(
        conform(bronze_dfs), "equipment_era", "vvento_ms_avg", "dvento_g", "painelt"
    )
    assert result == [("Era 1a", 40.0, 90.0, None), ("Era 1b", 3.0, 40.0, None)]


@pytest.mark.parametrize(("year", "battery"), [(2016, None), (2017, 12.5)])
def test_sensors_installed_in_2017_are_ignored_in_2016_sheet(spark, year, battery):
    bronze_dfs = bronze(
        spark,
        ERA3,
        year,
        [{"timestamp_text": "2017-01-01", "tar_avg": "20", "battv_avg": "12.5"}] * 2,
    )
    assert values(conform(bronze_dfs), "tar_avg", "battv_avg") == [(20.0, battery)] * 2


@pytest.mark.parametrize(
    ("layout", "cells", "complaint"),
    [
        (ERA1A, {"dia_juliano": "1", "horario": "0", "tar": "1,5"}, "tar is '1,5'"),
        (ERA2, {"dia": "ERR", "horas": "0"}, "dia is 'ERR'"),
        (ERA3, {"timestamp_text": "2020-13-01"}, "timestamp_text is '2020-13-01'"),
        (ERA3, {"timestamp_text": "2020-12-01", "painelt": "INF"}, "painelt is 'INF'"),
    ],
)
def test_strict_mode_raises_on_malformed_cells_even_for_count(
    spark, layout, cells, complaint
):
    with pytest.raises(PySparkException, match=complaint):
        conform(bronze(spark, layout, 2020, [cells]), strict=True).count()


def test_strict_mode_accepts_missing_cells_sentinels_and_unit_rows(spark):
    rows = [
        {"timestamp_text": "TS", "tar_avg": "Deg C"},
        {"timestamp_text": "2020-01-01", "tar_avg": "-6999"},
        {},
    ]
    assert values(conform(bronze(spark, ERA3, 2020, rows), strict=True), "tar_avg") == [
        None
    ]


def test_every_row_is_conformed_or_rejected_with_raw_cells(spark):
    rows = [
        {"dia": "1", "horas": "0", "tar": "junk"},
        {"dia": "x", "horas": " nan", "tar": "7"},
        {"dia": "0", "horas": "0"},
    ]
    bronze_dfs = bronze(spark, ERA2, 2010, rows)
    rejected_df = audit.rejected_rows(bronze_dfs)
    assert values(conform(bronze_dfs), "row_no") == [0]
    assert values(rejected_df, "row_no", "reason", "cells.tar") == [
        (1, "missing_time", "7"),
        (2, "bad_time", None),
    ]


def test_reconcile_counts_duplicate_timestamps_once_per_side(spark):
    def make_reading(hour, temperature):
        return {"recorded_at": at(f"2020-06-01 {hour:02}:00"), "tar_avg": temperature}

    left_df = observations(
        spark,
        [
            make_reading(1, 5.0),
            make_reading(2, 5.0),
            make_reading(2, 9.0),
            make_reading(3, None),
        ],
    )
    right_df = observations(
        spark,
        [
            make_reading(2, 9.0),
            make_reading(3, 1.0),
            make_reading(4, 1.0),
            make_reading(4, 1.0),
        ],
    )
    assert [tuple(row) for row in audit.reconcile(left_df, right_df).collect()] == [
        (1, 2020, 1, 1, 2, 1)
    ]
