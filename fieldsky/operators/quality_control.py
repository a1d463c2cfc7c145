"""Quality-controlled archive, deduplicated by station and timestamp, with suspect values masked and flagged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsky.operators.feed import READING_KEY
from fieldsky.operators.relational import (
    join_lookup,
    bloom_prefilter,
    union_by_name,
    estimate_num_partitions,
)
from fieldsky.operators.sensors import (
    STUCK_CHECK_MEASURES,
    stuck_sensor_runs,
    temperature_spikes,
)
from fieldsky.operators.slices import SLICE_SECONDS, slice_number
from fieldsky.schema import MEASURES
from fieldsky.session import checkpoint


def _stuck_run_markers(observations: DataFrame) -> DataFrame:
    """Return a row per stuck run and time slice it spans, with its start in ``recorded_at`` and end in ``until_<measure>``."""
    spanned_slices = F.sequence(
        *[
            slice_number(SLICE_SECONDS, moment=bound)
            for bound in ("run_start", "run_end")
        ]
    )
    return stuck_sensor_runs(observations).select(
        "station_id",
        F.col("run_start").alias("recorded_at"),
        F.explode(spanned_slices).alias("slice"),
        *[
            F.when(F.col("measure") == name, F.col("run_end")).alias(f"until_{name}")
            for name in STUCK_CHECK_MEASURES
        ],
    )


def _qc_flag(measure: str) -> Column:
    """Return a measure's first failed quality check as ``<measure>:<reason>``, or null if there is none."""
    checks = {"conflict": f"conflict_{measure}"}
    if measure == "tar_avg":
        checks["spike"] = "spike"
    if measure in STUCK_CHECK_MEASURES:
        checks["stuck"] = f"recorded_at <= until_{measure}"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{measure}:{reason}'"
        for reason, condition in checks.items()
    )
    return F.expr(f"CASE WHEN {measure} IS NULL THEN NULL {when_clauses} END")


def controlled_archive(observations: DataFrame) -> DataFrame:
    """Return one row per station and timestamp, with ``n_rows``, the measures and ``flags`` for any masked values.

    A measure is set to null and flagged with the first reason that applies: ``conflict`` (duplicate rows disagree),
    ``spike`` or ``stuck``. Missing values are neither flagged nor imputed.

    The readings are shuffled once, by station and time slice, together with the spike and stuck-run markers.
    Aggregation runs after the shuffle: nearly every key has a single row, so pre-aggregating would only double
    the row width.
    """
    readings = observations.select(
        *READING_KEY, F.lit(True).alias("observed"), *MEASURES
    )
    spikes = temperature_spikes(observations).select(
        *READING_KEY, F.lit(True).alias("spike")
    )
    run_end_columns = [f"until_{measure}" for measure in STUCK_CHECK_MEASURES]
    deduplicated = (
        union_by_name(
            [
                union_by_name([readings, spikes]).withColumn(
                    "slice", slice_number(SLICE_SECONDS)
                ),
                _stuck_run_markers(observations),
            ]
        )
        .repartition(estimate_num_partitions(observations), "station_id", "slice")
        .groupBy(*READING_KEY, "slice")
        .agg(
            F.count("observed").alias("n_rows"),
            *[
                F.max(name).alias(name)
                for name in (*MEASURES, "spike", *run_end_columns)
            ],
            *[
                (F.min(measure) != F.max(measure)).alias(f"conflict_{measure}")
                for measure in MEASURES
            ],
        )
    )
    cumulative_window = (
        Window.partitionBy("station_id", "slice")
        .orderBy("recorded_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flags_csv = F.col("flags")
    return (
        deduplicated.withColumns(
            {name: F.max(name).over(cumulative_window) for name in run_end_columns}
        )
        .filter(F.col("n_rows") > 0)
        .withColumns({f"flag_{measure}": _qc_flag(measure) for measure in MEASURES})
        .select(
            *READING_KEY,
            "n_rows",
            *[
                F.expr(f"if(flag_{measure} IS NULL, {measure}, NULL)").alias(measure)
                for measure in MEASURES
            ],
            F.concat_ws(",", *[f"flag_{measure}" for measure in MEASURES]).alias(
                "flags"
            ),
        )
        .withColumn(
            "flags",
            F.when(flags_csv == "", F.array()).otherwise(F.split(flags_csv, ",")),
        )
    )


def withheld_values(observations: DataFrame, archive: DataFrame) -> DataFrame:
    """Return every distinct ``value`` masked in the quality-controlled archive, with its ``measure`` and ``reason``.

    Few readings are flagged, so a Bloom filter drops most of the others before the join can shuffle them.
    """
    flagged = checkpoint(
        archive.filter(F.size("flags") > 0).select(*READING_KEY, "flags")
    )
    candidates = bloom_prefilter(
        observations.select(*READING_KEY, *MEASURES), flagged, READING_KEY
    )
    measure, reason = (F.split("flag", ":")[index] for index in range(2))
    value = F.map_from_arrays(F.lit(list(MEASURES)), F.array(*MEASURES))[measure]
    return (
        join_lookup(candidates, flagged, READING_KEY, "inner")
        .withColumn("flag", F.explode("flags"))
        .select(
            *READING_KEY,
            measure.alias("measure"),
            reason.alias("reason"),
            value.alias("value"),
        )
        .dropna(subset=["value"])
        .distinct()
    )
