"""Tests on small synthetic inputs with hand-computed expected results."""

import pytest
from pytest import approx

from fieldsky.layouts import EQUIPMENT_ERAS, ERA1A, ERA2, ERA3
from fieldsky.operators import (
    audit,
    checks,
    drought,
    exploration,
    extremes,
    inventory,
    plantings,
    rainfall,
    summaries,
)
from fieldsky.operators.evapotranspiration import hourly_et0
from fieldsky.queries import browse
from fieldsky.queries import exploration as exploration_queries
from fieldsky.schema import BRONZE_CATALOG, CROPS, STATIONS
from tests.builders import (
    at,
    bronze,
    days,
    downloads,
    observations,
    parse_date,
    sheet,
    table,
    values,
)

DROUGHT_INDEX_SCHEMA = "station_id bigint, obs_month date, window_months smallint, z_score double, category string"


@pytest.fixture(scope="module")
def raw(spark):
    duplicate_row = {
        "timestamp_text": "2024-03-01 10:00",
        "tar_avg": "20",
        "chuva_mm": "3",
    }
    return (
        bronze(
            spark,
            ERA1A,
            1997,
            [{"dia_juliano": "32", "horario": "130", "chuva": "1", "tar": "19"}],
        )
        | bronze(spark, ERA2, 2016, [{"dia": "400", "horas": "0", "precip": "2"}])
        | bronze(
            spark,
            ERA3,
            2024,
            [{**duplicate_row, "tar_avg": "21"}, duplicate_row, duplicate_row],
        )
    )


@pytest.fixture(scope="module")
def readings(spark):
    """Return observations for three local days, two in May and one in June. 02:00 UTC falls on the previous local day."""
    columns = ("recorded_at", "equipment_era", "tar_avg", "chuva_mm", "vvento_ms_avg")
    rows = [
        (at("2020-05-01 12:00"), "Era 2", -1.0, 0.5, 2.0),
        (at("2020-05-01 12:59"), "Era 3", 9.0, 0.5, 4.0),
        (at("2020-05-02 12:00"), "Era 3", 21.0, 15.0, 1.0),
        (at("2020-05-03 02:00"), "era 3", 31.0, 5.0, 9.0),
        (at("2020-06-01 12:00"), None, None, 0.25, None),
    ]
    return observations(spark, (dict(zip(columns, row)) for row in rows))


def test_unions_layouts_by_name_and_coalesces_column_aliases(raw):
    unioned_df = exploration.union_bronze_layouts(raw).filter("row_no = 0")
    assert values(unioned_df, "layout", "year_ref", "chuva", "precip", "chuva_mm") == [
        ("era1a", 1997, "1", None, None),
        ("era2", 2016, None, "2", None),
        ("era3", 2024, None, None, "3"),
    ]
    coalesced_rows = values(
        exploration.coalesce_aliases(unioned_df), "chuva_mm", "dia", "horas"
    )
    assert coalesced_rows == [("1", "32", "130"), ("2", "400", "0"), ("3", None, None)]


def test_select_source_years_uses_current_column_names(raw):
    selected_rows = values(
        exploration.select_source_years(raw, [1997, 2016]),
        "layout",
        "wall_time",
        "chuva_mm",
        "tar_avg",
    )
    assert selected_rows == [
        ("era1a", at("1997-02-01 01:30"), "1", None),
        ("era2", None, "2", None),
    ]


def test_duplicate_rows_are_dropped_and_previews_are_not_deduplicated(
    spark, raw, tmp_path
):
    for layout, df in raw.items():
        df.write.parquet(str(tmp_path / f"bronze_{layout.name}.parquet"))
    (tmp_path / "bronze_era1b.parquet").mkdir()
    deduplicated_df = exploration_queries.drop_duplicate_rows(
        spark, str(tmp_path), with_cells=True
    )
    assert values(
        deduplicated_df, "layout", "row_no", "copies", "tar", "tar_avg", "source_url"
    ) == [
        ("era1a", 0, 1, "19", None, "sheet-1997"),
        ("era2", 0, 1, None, None, "sheet-2016"),
        ("era3", 0, 1, None, "21", "sheet-2024"),
        ("era3", 1, 2, None, "20", "sheet-2024"),
    ]
    preview_df = browse.bronze_preview(spark, str(tmp_path), year=2024, limit=2)
    assert values(preview_df, "row_no", "tar_avg") == [(0, "21"), (1, "20")]


def test_inventory_counts_only_tables_in_catalog(spark, raw):
    catalog_rows = [
        (1, "raw_2016_s1"),
        (1, "raw_2016_s2"),
        (1, "raw_2024"),
        (1, "scratch"),
        (2, "raw_2024"),
    ]
    catalog_df = table(
        spark,
        BRONZE_CATALOG,
        ({"station_id": s, "table_name": name} for s, name in catalog_rows),
    )
    counts_df = inventory.table_row_counts(catalog_df, raw)
    assert values(counts_df, "row_count", by=["station_id", "table_name"]) == [
        1,
        0,
        3,
        0,
        0,
    ]
    assert values(inventory.loaded_years(catalog_df), "station_id", "year") == [
        (1, "2016"),
        (1, "2024"),
        (2, "2024"),
    ]
    yearly_counts = values(
        inventory.rows_per_year(counts_df),
        "source_year",
        "n_stations",
        "n_tables",
        "row_count",
    )
    assert yearly_counts == [(2016, 1, 2, 1), (2024, 2, 2, 3)]


def test_classifies_cells_as_missing_unparseable_out_of_range_or_valid(spark):
    texts = [None, " nan ", "ERR", "ERR ", "-6999", "50.1", "50", "-5", "1.5e1"]
    bronze_dfs = bronze(spark, ERA2, 2010, ({"tar": text} for text in texts))
    profile_df = audit.profile_cells(bronze_dfs).filter("measure = 'tar_avg'")
    assert values(profile_df, *profile_df.columns[4:]) == [
        (2, 2, 2, 3, -5.0, 20.0, 50.0)
    ]
    frequent_bad_cells = values(
        audit.find_frequent_bad_cells(bronze_dfs),
        "cell_text",
        "approx_count",
        "n_bad_cells",
    )
    assert frequent_bad_cells == [
        ("-6999", 1, 5),
        ("50.1", 1, 5),
        ("ERR", 2, 5),
        ("nan", 1, 5),
    ]


def test_dst_gaps_and_overlaps_are_half_open_intervals(spark):
    local_times = [
        "2017-10-15 00:00",
        "2017-10-15 01:00",
        "2018-02-17 22:59",
        "2018-02-17 23:30",
        "2018-02-18 00:00",
    ]
    audit_df = audit.audit_dst_transitions(
        bronze(spark, ERA3, 2017, ({"timestamp_text": time} for time in local_times))
    )
    assert values(audit_df, "row_no", "kind", "recorded_at") == [
        (0, "skipped", at("2017-10-15 03:00")),
        (3, "repeated", at("2018-02-18 02:30")),
    ]


def test_ranks_rain_and_wind_extremes_and_groups_them_by_era(readings):
    events_df = extremes.extreme_events(
        readings, summaries.daily_summary(readings), top=2
    )
    assert values(
        events_df.filter("unit <> 'C'"), "category", "rank", "event_at", "value"
    ) == [
        ("driest_month", 1, at("2020-06-01 03:00"), 0.25),
        ("driest_month", 2, at("2020-05-01 03:00"), 21.0),
        ("wettest_day", 1, at("2020-05-02 03:00"), 20.0),
        ("wettest_day", 2, at("2020-05-01 03:00"), 1.0),
        ("wettest_hour", 1, at("2020-05-02 12:00"), 15.0),
        ("wettest_hour", 2, at("2020-05-03 02:00"), 5.0),
        ("windiest_hour", 1, at("2020-05-03 02:00"), 9.0),
        ("windiest_hour", 2, at("2020-05-01 12:59"), 4.0),
    ]
    by_era_df = extremes.extremes_by_era(
        events_df.filter("category IN ('driest_month', 'windiest_hour')"), readings
    )
    assert values(by_era_df, *by_era_df.columns) == [
        ("driest_month", "Era 2", 1, 0, 1),
        ("driest_month", "unknown", 1, 1, 1),
        ("windiest_hour", "Era 3", 1, 0, 1),
        ("windiest_hour", "era 3", 1, 1, 1),
    ]


def test_hourly_summary_and_annual_climate_indices(readings):
    hourly_df = summaries.hourly_summary(readings)
    hourly_rows = values(
        hourly_df,
        "hour_start",
        "tar_min",
        "tar_avg",
        "vvento_max",
        "chuva_mm_sum",
        "obs_count",
    )
    assert (hourly_rows[0], len(hourly_rows)) == (
        (at("2020-05-01 12:00"), -1.0, 4.0, 4.0, 1.0, 2),
        4,
    )
    indices_df = summaries.annual_climate_indices(summaries.daily_summary(readings))
    assert values(indices_df, *indices_df.columns) == [
        (1, 2020, 2, 3, 1, 1, 1, 2, 1, 10.0, 21.25, 20.0)
    ]


def test_hourly_et0_matches_fao_56_worked_example(spark):
    night = {
        "recorded_at": at("2020-10-01 02:00"),
        "tar_avg": 28.0,
        "ur_inst": 90.0,
        "vvento_ms_avg": 1.9,
    }
    day = {
        "recorded_at": at("2020-10-01 14:00"),
        "tar_avg": 38.0,
        "ur_inst": 52.0,
        "vvento_ms_avg": 3.3,
    }
    rows = [
        {**reading, "rn_avg": mj_m2 / 0.0036, "patm_kpa_avg": 101.2}
        for reading, mj_m2 in [(night, -0.1), (day, 1.749)]
    ]
    et0_df = hourly_et0(summaries.hourly_summary(observations(spark, rows)))
    assert values(et0_df, "et0_mm_hour") == approx([0.0, 0.63], abs=0.005)


def test_daily_profile_treats_null_rainfall_as_zero(spark):
    rows = [
        {"tar_avg": 10.0, "vvento_ms_avg": 1.0, "ur_inst": 60.0},
        {"tar_avg": 20.0, "vvento_ms_avg": 5.0},
    ]
    profile_df = exploration.daily_profile(
        observations(spark, rows).selectExpr("*", "DATE '2020-01-01' AS obs_date")
    )
    assert values(profile_df, *exploration.PROFILE_METRICS) == [
        (10.0, 15.0, 20.0, 0.0, 60.0, 1.0, 3.0, 5.0)
    ]


def test_raw_sheet_correlations_are_numerically_stable_for_extreme_values(
    spark, tmp_path
):
    # The 1e200 temperature is a synthetic outlier.
    lines = [
        "2024-01-01;1;0;10",
        "2024-01-02;2;1;30",
        "2024-01-03;3;2;20",
        "2024-01-04;1e200;3;",
    ]
    content = sheet(2024, ["TIMESTAMP;Tar_AVG;Chuva_mm;UR_inst", *lines, lines[1]])
    downloads(spark, [{"source_year": 2024, "content": content}]).write.parquet(
        str(tmp_path / "sheet_files.parquet")
    )
    matrix_df = exploration_queries.sheet_exploration(spark, str(tmp_path)).filter(
        "col_a = 'tar_avg_max'"
    )
    stats_by_column = {
        name: stats for name, *stats in values(matrix_df, "col_b", "n_days", "corr")
    }
    assert stats_by_column["chuva_mm_sum"] == [
        4,
        approx(0.6**0.5),
    ] and stats_by_column["ur_inst_mean"] == [3, approx(0.5)]
    assert stats_by_column["tar_avg_max"] == [4, 1.0] and stats_by_column[
        "vvento_ms_avg_max"
    ] == [0, None]


def test_data_quality_checks_return_violations(spark, readings):
    null_rows_df = checks.find_null_rows(readings, ["recorded_at", "equipment_era"])
    assert values(null_rows_df, "column_name", "recorded_at") == [
        ("equipment_era", at("2020-06-01 12:00"))
    ]
    unaccepted_df = checks.find_unaccepted_values(
        readings, "equipment_era", EQUIPMENT_ERAS
    )
    assert values(unaccepted_df, "equipment_era", "n_records") == [("era 3", 1)]

    rows = [
        (1, 0.0, None),
        (1, -0.0, None),
        (2, 5.0, None),
        (2, None, 5.0),
        (2, None, 5.0),
        (3, 1.0, 1.0),
    ]
    df = table(
        spark,
        "k int, a double, b double",
        (dict(zip("kab", row)) for row in [*rows, (None,), (None,)]),
    )
    duplicates_df = checks.find_duplicate_keys(df, ["k"], ["a", "b"])
    assert values(duplicates_df, "k", "n_records", "n_versions") == [
        (1, 2, 1),
        (2, 3, 2),
    ]


def test_drought_episodes_and_regional_shares(spark):
    scores = [
        (1, "2019-12-01", -1.0, "moderate drought"),
        (1, "2020-01-01", -2.5, "extreme drought"),
        (1, "2020-02-01", None, "extremely wet"),
        (1, "2020-03-01", -1.5, "severe drought"),
        (2, "2020-01-01", 0.0, "near normal"),
        (3, "2020-01-01", -1.25, "moderate drought"),
    ]
    rows = (
        {
            "station_id": s,
            "obs_month": parse_date(month),
            "z_score": z,
            "category": category,
        }
        for s, month, z, category in scores
    )
    index_df = table(spark, DROUGHT_INDEX_SCHEMA, rows, window_months=3)
    assert values(
        drought.drought_episodes(index_df),
        "station_id",
        "start_month",
        "n_months",
        "lowest_z",
        "severity",
    ) == [
        (1, parse_date("2019-12-01"), 2, -2.5, 3.5),
        (1, parse_date("2020-03-01"), 1, -1.5, 1.5),
        (3, parse_date("2020-01-01"), 1, -1.25, 1.25),
    ]
    stations_df = table(
        spark, STATIONS, [{"station_id": 1}, {"station_id": 2}], region_name="south"
    )
    shares_df = drought.regional_drought_share(index_df, stations_df).filter(
        "month(obs_month) < 3"
    )
    assert values(
        shares_df,
        "region_name",
        "n_stations",
        "n_drought",
        "n_extreme",
        "drought_share",
    ) == [
        ("south", 2, 1, 1, 0.5),
        ("unknown", 1, 1, 0, 1.0),
    ]


def test_return_levels_require_five_years_and_match_gumbel_frequency_factors(spark):
    annual_maxima = {1: [10.0, 10.0, 20.0, 30.0, 30.0], 2: [10.0, 20.0, 30.0, 40.0]}
    rows = (
        {
            "station_id": station_id,
            "recorded_at": at(f"{2000 + year_offset}-06-01"),
            "chuva_mm": rain_mm,
        }
        for station_id, amounts in annual_maxima.items()
        for year_offset, rain_mm in enumerate(amounts)
    )
    levels_df = rainfall.rain_return_levels(
        observations(spark, rows), durations=[24], return_years=[2, 100]
    )
    assert values(
        levels_df,
        "station_id",
        "return_years",
        "mean_days",
        "depth_mm",
        "intensity_mm_h",
    ) == [
        (1, 2, 1.0, approx(20 - 1.643, abs=0.001), approx(0.765, abs=0.001)),
        (1, 100, 1.0, approx(20 + 31.367, abs=0.001), approx(2.140, abs=0.001)),
    ]


def test_sowing_calendar_requires_80_percent_coverage_and_spans_year_boundary(spark):
    # With no wind at 20 °C, ET0 is 0.2849 mm per MJ/m² of net radiation.
    weather = {
        "tar_min": 20.0,
        "tar_max": 20.0,
        "ur_avg": 50.0,
        "vvento_avg": 0.0,
        "rn_sum_mj_m2": 10.0,
    }
    dates = [
        *(f"2019-12-{day}" for day in range(24, 32)),
        *(f"2020-01-0{day}" for day in range(1, 5)),
    ]
    daily_df = days(
        spark,
        (
            {"obs_date": parse_date(day), "chuva_mm_sum": 1.0, **weather}
            for day in dates
        ),
    )
    crop_defaults = {
        "base_temp_c": 10.0,
        "season_days": 15,
        "kc_ini": 0.5,
        "kc_mid": 1.0,
        "kc_end": 0.5,
    }
    crops_df = table(
        spark,
        CROPS,
        [{"crop": "a", "maturity_gdd": 120.0}, {"crop": "b", "maturity_gdd": 121.0}],
        **crop_defaults,
    )
    calendar_df = plantings.sowing_calendar(crops_df, daily_df)
    expected_deficit = approx((0.5 + 8 + 3 * 0.5) * 2.849 - 12, abs=0.01)
    assert values(calendar_df, *calendar_df.columns[1:]) == [
        ("a", 12, 21, 1, expected_deficit, expected_deficit, 1.0),
        ("b", 12, 21, 1, expected_deficit, expected_deficit, 0.0),
    ]
