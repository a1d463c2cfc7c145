"""Tests that the hourly summary of a long station history is spread across many small tasks."""

from fieldsky.operators.summaries import hourly_summary
from tests.builders import make_regular_readings
from tests.support import count_rows_per_task


def test_hourly_summary_skips_partial_aggregation_and_bounds_rows_per_task(
    spark, rows_per_task, capsys
):
    hourly = hourly_summary(make_regular_readings(spark, 1, 4_000, hours_apart=3))
    hourly.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    row_counts = count_rows_per_task(hourly)
    assert "Aggregate" not in pre_shuffle_plan
    assert sum(row_counts) == 4_000 and max(row_counts) <= 2 * rows_per_task
