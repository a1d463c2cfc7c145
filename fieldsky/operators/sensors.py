"""Detect faults that range checks miss: time series gaps, missing months, stuck sensors and spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.functions.clock import STATION_TIMEZONE, epoch_micros, local_date
from fieldsky.functions.numeric import round_for_comparison, total
from fieldsky.operators.relational import estimate_num_partitions
from fieldsky.operators.slices import (
    SLICE_SECONDS,
    with_overlapping_slices,
    slice_number,
)
from fieldsky.operators.stations import with_interval
from fieldsky.schema import MEASURES

STUCK_CHECK_MEASURES = ("tar_avg", "ur_inst", "vvento_ms_avg")


def observation_gaps(
    observations: DataFrame, stations: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Find each station's gaps longer than two logging intervals and count the missing readings.

    A gap cannot fit inside a two-interval bucket, so only each bucket's first and last timestamps are shuffled.
    Gaps are detected within each slice first, and then between the buckets at slice boundaries.
    """
    interval_seconds = F.col("interval_minutes").cast("long") * 60
    buckets = (
        with_interval(observations.select("station_id", "recorded_at"), stations)
        .groupBy("station_id", "interval_minutes", slice_number(2 * interval_seconds))
        .agg(
            F.min("recorded_at").alias("recorded_at"),
            F.max("recorded_at").alias("last_at"),
        )
        .withColumn("slice", slice_number(slice_seconds))
    )
    elapsed = F.col("recorded_at") - F.col("gap_start")
    interval = F.expr("INTERVAL 1 SECOND") * interval_seconds

    slice_window = Window.partitionBy("station_id", "slice").orderBy("recorded_at")
    is_boundary = F.col("gap_start").isNull() | F.col("next_at").isNull()
    candidates = (
        buckets.withColumns(
            {
                "gap_start": F.lag("last_at").over(slice_window),
                "next_at": F.lead("last_at").over(slice_window),
            }
        )
        .filter(is_boundary | (elapsed > interval * 2))
        .withColumn("inside_of", F.when(~is_boundary, F.col("slice")))
    )
    boundary_window = Window.partitionBy("station_id", "inside_of").orderBy(
        "recorded_at"
    )
    return (
        candidates.withColumn(
            "gap_start", F.coalesce("gap_start", F.lag("last_at").over(boundary_window))
        )
        .filter(elapsed > interval * 2)
        .withColumn("micros", epoch_micros("recorded_at") - epoch_micros("gap_start"))
        .select(
            "station_id",
            "gap_start",
            F.col("recorded_at").alias("gap_end"),
            (F.col("micros") / 60_000_000).alias("gap_minutes"),
            (F.ceil(F.col("micros") / (interval_seconds * 1_000_000)) - 1).alias(
                "missing_readings"
            ),
        )
    )


def sensor_coverage(
    observations: DataFrame, timezone: str = STATION_TIMEZONE
) -> DataFrame:
    """Count timestamps and days with a value per station, month and measure, from a station's first to last month.

    The measures present at each timestamp and the days covered in each month are encoded as bitmasks, which
    replaces 44 distinct counts with two plain aggregations.
    """
    presence_mask = total(
        F.col(m).isNotNull().cast("int") * (1 << bit) for bit, m in enumerate(MEASURES)
    )
    per_timestamp = (
        observations.groupBy("station_id", "recorded_at")
        .agg(F.bit_or(presence_mask).alias("present"))
        .withColumn("obs_date", local_date("recorded_at", timezone))
        .selectExpr(
            "*",
            "trunc(obs_date, 'month') AS observed",
            "shiftleft(1L, day(obs_date)) AS day_bit",
        )
    )
    presence_bits = [F.getbit("present", F.lit(bit)) for bit in range(len(MEASURES))]
    monthly = per_timestamp.groupBy("station_id", "observed").agg(
        F.array(*[F.sum(bit) for bit in presence_bits]).alias("instants"),
        F.array(*[F.bit_or(bit * F.col("day_bit")) for bit in presence_bits]).alias(
            "days"
        ),
    )

    # Each observed month also generates the rows for the missing months that follow it.
    next_observed = F.lead("observed").over(
        Window.partitionBy("station_id").orderBy("observed")
    )
    missing_months = F.coalesce(
        F.months_between(next_observed, "observed").cast("int") - 1, F.lit(0)
    )
    month_measure_grid = (
        monthly.withColumn("silent_months", missing_months)
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), "silent_months")))
        .select("*", F.posexplode(F.lit(list(MEASURES))).alias("bit", "measure"))
    )

    def get_or_zero(array_col: str) -> Column:
        return F.when(F.col("months_on") == 0, F.get(array_col, "bit")).otherwise(0)

    return month_measure_grid.select(
        "station_id",
        F.add_months("observed", "months_on").alias("obs_month"),
        "measure",
        get_or_zero("instants").alias("n_instants"),
        F.bit_count(get_or_zero("days")).cast("long").alias("n_days"),
    ).withColumn("day_share", F.col("n_days") / F.dayofmonth(F.last_day("obs_month")))


def _max_per_timestamp(
    sliced: DataFrame, measures: Sequence[str], num_partitions: int
) -> DataFrame:
    """Take each measure's maximum per station, slice and timestamp. Later slice windows reuse the partitioning."""
    return (
        sliced.repartition(num_partitions, "station_id", "slice")
        .groupBy("station_id", "slice", "recorded_at")
        .agg(*[F.max(m).alias(m) for m in measures])
    )


def _find_run_boundaries(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the first and last point of each run in a slice, numbered among the measure's non-null points.

    All measures share one sort. Most readings differ from both neighbours and are filtered out right after it.
    """
    slice_window = Window.partitionBy("station_id", "slice").orderBy("recorded_at")

    def build_point(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("stuck_value"),
            F.count(measure)
            .over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("point_no"),
            F.expr(f"lag({measure}) IGNORE NULLS").over(slice_window).alias("before"),
            F.expr(f"lead({measure}) IGNORE NULLS").over(slice_window).alias("after"),
        )

    points = readings.withColumn("points", F.array(*map(build_point, measures))).select(
        "station_id", "slice", "recorded_at", F.inline("points")
    )
    value = F.col("stuck_value")
    is_isolated_or_interior = (value == F.col("before")) == (value == F.col("after"))
    return points.filter(value.isNotNull() & ~is_isolated_or_interior.eqNullSafe(True))


def _runs_within_slices(boundaries: DataFrame) -> DataFrame:
    """Return one row per run within a slice, flagging the runs at the start or end of the slice."""
    slice_window = Window.partitionBy("station_id", "slice", "measure").orderBy(
        "recorded_at"
    )
    value = F.col("stuck_value")
    prev_value = F.col("before")
    next_value = F.col("after")

    def value_at_run_start(name: str) -> Column:
        return F.when(value == prev_value, F.lag(name).over(slice_window)).otherwise(
            F.col(name)
        )

    return (
        boundaries.withColumns(
            {
                "run_start": value_at_run_start("recorded_at"),
                "first_no": value_at_run_start("point_no"),
            }
        )
        .filter(~value.eqNullSafe(next_value))
        .select(
            "station_id",
            "measure",
            "slice",
            "run_start",
            F.col("recorded_at").alias("run_end"),
            (F.col("point_no") - F.col("first_no") + 1).alias("n_points"),
            value,
            (F.col("first_no") == 1).alias("opens_slice"),
            next_value.isNull().alias("closes_slice"),
        )
    )


def stuck_sensor_runs(
    observations: DataFrame,
    measures: Sequence[str] = STUCK_CHECK_MEASURES,
    min_points: int = 12,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive timestamps at which a sensor reported an identical value.

    Nulls and gaps do not end a run, and duplicate timestamps use their maximum value. Runs are detected per
    slice; only the first and last run of each slice are then grouped by station and merged across slices.
    """
    sliced = observations.withColumn("slice", slice_number(slice_seconds))
    deduplicated = _max_per_timestamp(
        sliced, measures, estimate_num_partitions(observations)
    )
    is_boundary = F.col("opens_slice") | F.col("closes_slice")
    partial_runs = (
        _runs_within_slices(_find_run_boundaries(deduplicated, measures))
        .filter(is_boundary | (F.col("n_points") >= min_points))
        .withColumn("inside_of", F.when(~is_boundary, F.col("slice")))
    )
    partition_cols = ["station_id", "measure", "inside_of"]
    run_window = Window.partitionBy(*partition_cols).orderBy("run_start")
    continues_run = F.col("opens_slice") & F.col("stuck_value").eqNullSafe(
        F.lag("stuck_value").over(run_window)
    )
    return (
        partial_runs.withColumn("starts_run", ~continues_run)
        .withColumn("run_no", F.count_if("starts_run").over(run_window))
        .groupBy(*partition_cols, "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_points").alias("n_points"),
            F.max("stuck_value").alias("stuck_value"),
        )
        .filter(F.col("n_points") >= min_points)
        .drop("inside_of", "run_no")
    )


def temperature_spikes(
    observations: DataFrame,
    threshold_c: float = 8.0,
    within_minutes: int = 60,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Find readings more than ``threshold_c`` above both adjacent readings, or that far below both.

    Both adjacent readings must be at most ``within_minutes`` away. Duplicate timestamps use their maximum value.
    """
    overlap_seconds = within_minutes * 60
    sliced = with_overlapping_slices(
        observations.filter(F.col("tar_avg").isNotNull()),
        slice_seconds,
        overlap_seconds,
        overlap_seconds,
    )
    deduplicated = _max_per_timestamp(
        sliced, ["tar_avg"], estimate_num_partitions(observations)
    )
    slice_window = Window.partitionBy("station_id", "slice").orderBy("recorded_at")
    timestamp = F.col("recorded_at")
    value = F.col("tar_avg")
    with_neighbours = deduplicated.withColumns(
        {
            "tar_before": F.lag(value).over(slice_window),
            "tar_after": F.lead(value).over(slice_window),
            "longer_step": F.greatest(
                timestamp - F.lag(timestamp).over(slice_window),
                F.lead(timestamp).over(slice_window) - timestamp,
            ),
        }
    )
    prev_diff = round_for_comparison(value - F.col("tar_before"))
    next_diff = round_for_comparison(value - F.col("tar_after"))
    is_spike = ((prev_diff > threshold_c) & (next_diff > threshold_c)) | (
        (prev_diff < -threshold_c) & (next_diff < -threshold_c)
    )
    within_time_limit = F.col("longer_step") <= F.make_dt_interval(
        mins=F.lit(within_minutes)
    )
    in_own_slice = F.col("slice") == slice_number(slice_seconds)
    return with_neighbours.filter(in_own_slice & within_time_limit & is_spike).select(
        "station_id", timestamp, value, "tar_before", "tar_after"
    )
