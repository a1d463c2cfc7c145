"""Test helpers for comparing results and simulating job failures."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.sources.table import Manifest


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows sorted in an order that is robust to floating-point error."""
    float_indices = [
        index
        for index, field in enumerate(table.schema)
        if pa.types.is_floating(field.type)
    ]
    non_float_indices = [
        index for index in range(table.num_columns) if index not in float_indices
    ]

    def sort_key(row: tuple) -> tuple:
        return repr([row[i] for i in non_float_indices]), [
            math.inf if row[i] is None else round(row[i], 6) for i in float_indices
        ]

    return sorted(to_tuples(table), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: Path | str
) -> None:
    """Assert that ``actual`` matches the result of running ``sql`` on the tables in ``data_dir``."""
    assert_same_rows(actual, run_sql(sql, data_dir))


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def interrupted_at_commit(commit_number: int) -> Iterator[None]:
    """Simulate one crash at the given commit (1-based), after its files are written but before they are published."""
    commit_counter = count(1)
    original_update = Manifest.update

    def update_or_crash(manifest: Manifest, loaded: dict, **changes: object) -> None:
        if next(commit_counter) == commit_number:
            raise SimulatedCrash(f"killed at commit {commit_number}")
        original_update(manifest, loaded, **changes)

    with mock.patch.object(Manifest, "update", update_or_crash):
        yield
