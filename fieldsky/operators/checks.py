"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.functions.numeric import case_when
from fieldsky.operators.relational import (
    join_lookup,
    explode_records,
    union_by_name,
    estimate_num_partitions,
)
from fieldsky.session import checkpoint


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with a leading ``column_name`` identifying the column."""
    invalid_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    null_column_names = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in columns])
    )
    return invalid_df.select(F.explode(null_column_names).alias("column_name"), "*")


def _count_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count in ``n_records``.

    ``n_versions`` counts the distinct values of ``compare_cols`` per key: 1 for exact duplicates, more for
    conflicts. Keys are counted first, and only duplicates are then compared, using a 64-bit hash of their
    values so that ``compare_cols`` are never shuffled.
    """
    df = df.dropna(subset=list(key_cols))
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    row_hash = F.xxhash64(F.lit(0), *compare_cols, *map(F.isnull, compare_cols)).alias(
        "version"
    )
    duplicates_df = checkpoint(_count_duplicates(df, key_cols))
    versions_df = join_lookup(
        df.select(*key_cols, row_hash), duplicates_df, key_cols, "inner"
    )
    return versions_df.groupBy(*key_cols, "n_records").agg(
        F.count_distinct("version").alias("n_versions")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence, within: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of ``column`` that are not in ``accepted``, with their row count in ``n_records``."""
    return (
        df.filter(~F.col(column).isin(*accepted))
        .groupBy(*within, column)
        .agg(F.count("*").alias("n_records"))
    )


@dataclass(frozen=True)
class NotNull:
    """Check that a column has no nulls. Each null row counts as one failure."""

    table: str
    column: str
    name = "not_null"

    def finding(self) -> Column:
        """Return an empty string for rows that violate the check, and null otherwise."""
        return F.when(F.col(self.column).isNull(), "")

    def failures(self, occurrences: Column) -> Column:
        """Return the failure count for a finding: one per occurrence."""
        return occurrences


@dataclass(frozen=True)
class Unique:
    """Check that a column is unique ``within`` each group. Each duplicated value counts as one failure."""

    table: str
    column: str
    within: tuple[str, ...] = ("station_id",)
    name = "unique"

    def repeats(self, df: DataFrame) -> DataFrame:
        """Return one row per duplicated value. Valid data has one group per row, so partitions are sized by row count."""
        key_cols = [*self.within, self.column]
        return _count_duplicates(
            df.filter(F.col(self.column).isNotNull()).repartition(
                estimate_num_partitions(df), *key_cols
            ),
            key_cols,
        )

    def failures(self, occurrences: Column) -> Column:
        """Return the failure count for a finding: one per occurrence."""
        return occurrences


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column's non-null values are in ``values``. Each distinct invalid value counts as one failure."""

    table: str
    column: str
    values: tuple
    name = "accepted_values"

    def finding(self) -> Column:
        """Return the value as a string for rows that violate the check, and null otherwise."""
        return F.when(
            ~F.col(self.column).isin(*self.values), F.col(self.column).cast("string")
        )

    def failures(self, occurrences: Column) -> Column:
        """Return the failure count for a finding: one if it occurs at all."""
        return (occurrences > 0).cast("long")


Check = NotNull | Unique | AcceptedValues


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row per check with its failure count.

    Each table is scanned once for all row-level checks, and its key columns once more per uniqueness check.
    """
    records_by_table: dict[str, list[dict]] = {}
    finding_dfs = []
    for check_no, check in enumerate(checks):
        if isinstance(check, Unique):
            finding_dfs.append(
                check.repeats(tables[check.table]).select(
                    explode_records([{"check_no": check_no, "finding": ""}])
                )
            )
        else:
            records_by_table.setdefault(check.table, []).append(
                {"check_no": check_no, "finding": check.finding()}
            )
    finding_dfs += [
        tables[name].select(explode_records(records))
        for name, records in records_by_table.items()
    ]
    counts_df = (
        union_by_name(finding_dfs)
        .filter(F.col("finding").isNotNull())
        .groupBy("check_no", "finding")
        .count()
    )
    # Add a zero-count row per check so that checks with no findings still appear in the result.
    zero_counts_df = counts_df.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id) check_no", "0L count")
    failures = case_when(
        (F.col("check_no") == i, check.failures(F.col("count")))
        for i, check in enumerate(checks)
    )

    def lookup_by_check_no(values: list[str]) -> Column:
        return F.get(F.lit(values), "check_no")

    totals_df = (
        union_by_name([counts_df, zero_counts_df])
        .groupBy("check_no")
        .agg(F.sum(failures).alias("failures"))
    )
    return totals_df.select(
        lookup_by_check_no([check.table for check in checks]).alias("table_name"),
        lookup_by_check_no([check.column for check in checks]).alias("column_name"),
        lookup_by_check_no([check.name for check in checks]).alias("check_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )
