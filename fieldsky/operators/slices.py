"""Partition each station's readings into time slices to limit skew.

A window partitioned by station alone would send all readings of the largest station to a single task.
Windows over readings are therefore partitioned by station and slice. Slice boundaries are handled either by
replicating rows into the adjacent slice or by merging partial results afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.clock import SECONDS_PER_DAY, epoch_seconds

SLICE_SECONDS = 7 * SECONDS_PER_DAY


def slice_number(
    slice_seconds: Column | int, offset_seconds: int = 0, moment: str = "recorded_at"
) -> Column:
    """Return the index of the slice containing the timestamp column ``moment`` plus ``offset_seconds``."""
    return F.floor((epoch_seconds(moment) + offset_seconds) / slice_seconds)


def with_overlapping_slices(
    readings: DataFrame, slice_seconds: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Add ``slice``, replicating rows so each slice has ``before`` seconds of lookback and ``after`` of lookahead.

    ``at_home`` is true for the one copy of each row in its own slice, and false for the overlap copies.
    """
    target_slices = F.sequence(
        slice_number(slice_seconds, -after), slice_number(slice_seconds, before)
    )
    replicated = readings.withColumn("slice", F.explode(target_slices))
    return replicated.withColumn(
        "at_home", F.col("slice") == slice_number(slice_seconds)
    )
