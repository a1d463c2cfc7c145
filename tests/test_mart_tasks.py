"""Task size tests: daily rows are small when shuffled but large in memory, so they must not all land in one task."""

from fieldsky.operators.checks import Unique
from fieldsky.operators.extremes import HOTTEST_DAY, extreme_events
from fieldsky.operators.summaries import daily_summary
from tests.builders import make_regular_readings
from tests.support import count_rows_per_task


def test_extreme_event_ranking_bounds_rows_per_task(spark, rows_per_task):
    readings = make_regular_readings(spark, 400, 10, hours_apart=24)
    row_counts = count_rows_per_task(
        extreme_events(readings, daily_summary(readings), categories=[HOTTEST_DAY])
    )
    assert sum(row_counts) == 4_000 and max(row_counts) <= 2 * rows_per_task


def test_uniqueness_check_bounds_keys_per_task(spark, rows_per_task):
    duplicated_df = spark.range(4_000).selectExpr(
        "id % 2 AS station_id", "id div 4 AS serial"
    )
    row_counts = count_rows_per_task(Unique("twice", "serial").repeats(duplicated_df))
    assert sum(row_counts) == 2_000 and max(row_counts) <= rows_per_task
