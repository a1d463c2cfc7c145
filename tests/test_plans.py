"""Test the physical query plans, which determine how the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from fieldsky.cli import QUERIES
from fieldsky.operators.extremes import extreme_events
from fieldsky.operators.relational import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    join_salted,
)
from fieldsky.operators.summaries import daily_summary
from fieldsky.schema import MEASURES
from fieldsky.sources.dataset import Dataset
from tests.builders import values


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query(spark, data_root):
    return lambda name: QUERIES[name](spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("scan_sheets", 0),
        ("conform_era1", 0),
        ("conform_era3", 0),
        ("silver_page", 0),
        ("daily_summary", 1),
        ("daily_climatology", 2),
        ("growing_degree_days", 2),
        ("reference_et", 2),
        ("heat_waves", 2),
        ("drought_index", 3),
        ("spi_gamma", 3),
        ("wettest_hour", 1),
        ("driest_month", 2),
    ],
)
def test_core_jobs_have_expected_shuffles_and_no_python_udfs_or_joins(
    plan_of, query, name, shuffles
):
    plan = plan_of(query(name))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Join|Cartesian|SinglePartition", plan)


def test_extreme_events_uses_three_scans_and_four_shuffles(spark, data_root, plan_of):
    observations_df = Dataset(spark, str(data_root / "sf0.001")).observations()
    plan = plan_of(extreme_events(observations_df, daily_summary(observations_df)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 4)
    assert not re.search("Python|Pandas|Join|Cartesian|SinglePartition", plan)


def test_to_bronze_uses_one_python_udf_and_no_shuffle(plan_of, query):
    plan = plan_of(query("to_bronze"))
    assert (plan.count("Exchange"), plan.count("EvalPython")) == (0, 1)


def test_mart_scan_prunes_unused_columns(plan_of, query):
    plan = plan_of(query("drought_index"), "formatted")
    assert (
        "ReadSchema: struct<station_id:bigint,recorded_at:timestamp_ntz,chuva_mm:double>"
        in plan
    )


def test_filters_are_pushed_down_to_scan(plan_of, query):
    assert "EqualTo(source_year,2025)" in plan_of(query("bronze_preview"), "formatted")
    assert "LessThanOrEqual(recorded_at" in plan_of(query("silver_page"), "formatted")


def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(query("wettest_hour"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "observation_gaps",
        "stuck_sensor_runs",
        "temperature_spikes",
        "rain_intensity_maxima",
    ],
)
def test_no_shuffle_partitions_by_station_id_alone(plan_of, query, name):
    assert not re.search(
        r"hashpartitioning\(station_id#\d+L, \d+\)", plan_of(query(name))
    )


def get_shuffle_columns(formatted_plan):
    """Return the set of input column names for each shuffle in a formatted plan."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", formatted_plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "name", ["to_bronze", "schema_drift", "sheet_exploration", "check_unique"]
)
def test_shuffles_exclude_sheet_content_and_full_readings(
    plan_of, query, no_broadcasts, name
):
    shuffled_columns = set().union(
        *get_shuffle_columns(plan_of(query(name), "formatted"))
    )
    assert not shuffled_columns & {"content", "lines", "data_lines", "painelt"}


def test_upsert_shuffles_only_merged_rows_for_labelling(plan_of, query, no_broadcasts):
    unchanged_plan, merged_plan = plan_of(query("silver_upsert_feed")).split(
        "SortMergeJoin", 1
    )
    assert "IsNull(message_id)" in unchanged_plan and "Exchange" not in unchanged_plan
    assert "IsNotNull(message_id)" in merged_plan.split("FileScan")[1]


def test_reconciliation_reads_only_compared_measures(plan_of, query):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            plan_of(query("bronze_silver_reconciliation"), "formatted"),
        )
    )
    assert {measure for measure in MEASURES if f"{measure}:" in read_schemas} == {
        "tar_avg",
        "chuva_mm",
    }


def test_paginating_computed_mart_uses_single_top_k_pass(plan_of, query):
    plan = plan_of(query("page_rows"))
    assert (
        plan.count("FileScan"),
        plan.count("TakeOrderedAndProject"),
        "ExistingRDD" in plan,
    ) == (1, 1, False)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(30_000).selectExpr("id AS key", "id AS found")
    joined_df = join_salted(facts_df, lookup_df, ["key"], "left", F.hash("id"))
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("found").alias("matched")
    )
    row_counts, match_counts = zip(*values(counts_df, "rows", "matched"))
    assert (sum(row_counts), sum(match_counts)) == (30_000, 20_000) and max(
        row_counts
    ) < 3_000


def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    spark, plan_of, no_broadcasts
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    for width, expect_broadcast in [(10, True), (1_000, False)]:
        joined_df = join_lookup(
            spark.range(50),
            spark.range(5).selectExpr("id", f"repeat('x', {width}) AS text"),
            ["id"],
        )
        assert (
            "Broadcast" in plan_of(joined_df),
            joined_df.count(),
            joined_df.dropna().count(),
        ) == (expect_broadcast, 50, 5)
