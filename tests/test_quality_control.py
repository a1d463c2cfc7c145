"""Test that the quality-controlled archive shuffles each reading once and keeps task sizes bounded."""

from pyspark.sql import functions as F

from fieldsky.operators.quality_control import controlled_archive, withheld_values
from fieldsky.operators.relational import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    bloom_prefilter,
)
from fieldsky.session import checkpoint
from tests.builders import make_regular_readings, values
from tests.support import count_rows_per_task


def test_spike_detection_stuck_runs_and_archive_share_one_readings_shuffle(
    spark, capsys
):
    controlled_archive(make_regular_readings(spark, 2, 50)).explain()
    plan = capsys.readouterr().out
    # The fourth shuffle merges runs that cross time slice boundaries.
    assert (plan.count("Exchange"), "Join" in plan) == (4, False)


def test_rows_per_task_are_bounded(spark, rows_per_task):
    task_sizes = count_rows_per_task(
        controlled_archive(make_regular_readings(spark, 400, 10))
    )
    assert sum(task_sizes) == 4_000 and max(task_sizes) <= 2 * rows_per_task


def test_stuck_run_spanning_multiple_slices_is_fully_withheld(spark, no_broadcasts):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "4000")
    in_stuck_run = F.expr(
        "station_id = 0 AND date(recorded_at) BETWEEN '2020-01-05' AND '2020-01-24'"
    )
    readings_df = make_regular_readings(spark, 2, 900).withColumn(
        "ur_inst", F.when(in_stuck_run, 50.0).otherwise(F.col("ur_inst"))
    )
    controlled_df = checkpoint(controlled_archive(readings_df))
    stuck_keys = values(readings_df.filter(in_stuck_run), "station_id", "recorded_at")
    assert (controlled_df.count(), len(stuck_keys)) == (1_800, 480)
    assert (
        values(controlled_df.filter("ur_inst IS NULL"), "station_id", "recorded_at")
        == stuck_keys
    )
    withheld_df = withheld_values(readings_df, controlled_df)
    assert values(withheld_df, *withheld_df.columns) == [
        (*key, "ur_inst", "stuck", 50.0) for key in stuck_keys
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(
    spark, no_broadcasts
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "8000")
    lookup_df = spark.range(0, 50_000, 50)
    candidate_ids = set(
        values(bloom_prefilter(spark.range(50_000), lookup_df, ["id"]), "id")
    )
    assert not fits_broadcast(lookup_df)
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 2_000
