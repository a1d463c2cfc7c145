"""Deterministic pagination and table previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from fieldsky.operators.relational import top_n_per_key
from fieldsky.session import checkpoint

# Spark computes a page by merging each partition's first offset + limit rows in a single task. Above this offset,
# the rows before the page are counted and filtered out first.
DEEP_OFFSET = 20_000
_PIVOT_SAMPLE = 2_000
# Types whose values round-trip losslessly through a cast to string.
_SEEKABLE_TYPES = (BooleanType, DateType, NumericType, StringType, TimestampNTZType)


def _total_order(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in dict.fromkeys([*order_by, *df.columns])]


def _validate_page_bounds(limit: int, offset: int) -> None:
    if limit < 0 or offset < 0:
        raise ValueError(
            f"limit and offset must not be negative, but are {limit} and {offset}"
        )


def _nulls_last_key(value: Column) -> Column:
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))


def _find_pivot(
    df: DataFrame, column: str, row_count: int, rank: int, tolerance: int
) -> tuple[Column, int, int]:
    """Find a ``column`` value that occurs at ``rank`` or first occurs fewer than ``tolerance`` rows before it.

    Returns the pivot and the counts of rows less than and equal to it. As in quickselect, each iteration picks a
    pivot from a sample, computes its exact rank, and continues on the side that contains the target row.
    """
    key, n_skipped = _nulls_last_key(F.col(column)), 0
    while True:
        sample = df.select(column).orderBy(F.rand()).limit(_PIVOT_SAMPLE).orderBy(key)
        sample_rows = sample.select(F.col(column).cast("string")).collect()
        pivot = _nulls_last_key(
            F.lit(sample_rows[len(sample_rows) * rank // row_count][0]).cast(
                df.schema[column].dataType
            )
        )
        n_less, n_equal = df.agg(
            F.count_if(key < pivot), F.count_if(key == pivot)
        ).first()
        if rank < n_less:
            df, row_count = df.filter(key < pivot), n_less
        elif rank - n_less < max(n_equal, tolerance):
            return pivot, n_skipped + n_less, n_equal
        else:
            n_dropped = n_less + n_equal
            df = df.filter(key > pivot)
            row_count = row_count - n_dropped
            rank = rank - n_dropped
            n_skipped = n_skipped + n_dropped


def _seek(
    df: DataFrame,
    sort_columns: Sequence[str],
    offset: int,
    limit: int,
    deep_offset: int,
) -> tuple[DataFrame, int]:
    """Filter out rows before the page until at most ``deep_offset`` remain, and return the result and remaining offset.

    Sort columns are searched in order, each among the rows tied with the start of the page on all earlier columns.
    """
    is_tied, row_count = F.lit(True), df.count()
    if offset >= row_count:
        return df.limit(0), 0
    for column in sort_columns:
        if not isinstance(df.schema[column].dataType, _SEEKABLE_TYPES):
            return df, offset
        key = _nulls_last_key(F.col(column))
        pivot, n_less, row_count = _find_pivot(
            df.filter(is_tied), column, row_count, offset, deep_offset
        )
        df = df.filter(~(is_tied & (key < pivot)))
        is_tied = is_tied & (key == pivot)
        offset = offset - n_less
        if offset <= deep_offset:
            return df, offset
    # Rows that are still tied are exact duplicates, so it does not matter which ones are kept.
    return (
        df.filter(is_tied)
        .limit(min(limit, row_count - offset))
        .union(df.filter(~is_tied)),
        0,
    )


def _prefilter_top_n(df: DataFrame, sort_column: str, n: int) -> DataFrame:
    """Keep the rows that could be among the first ``n``, using only the leading sort column.

    The predicate is pushed down to the scan, so most rows of a wide table are never read in full.
    """
    top_values = df.select(sort_column).orderBy(F.asc_nulls_last(sort_column)).limit(n)
    cutoff = top_values.agg(
        F.when(F.count(sort_column) == n, F.max(sort_column)).cast("string")
    ).first()[0]
    return (
        df
        if cutoff is None
        else df.filter(
            F.col(sort_column) <= F.lit(cutoff).cast(df.schema[sort_column].dataType)
        )
    )


def page(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int = 100,
    offset: int = 0,
    deep_offset: int = DEEP_OFFSET,
    stored: bool = True,
) -> DataFrame:
    """Return one page of a table, with a 1-based ``row_position`` column.

    The remaining columns break ties, so pages never overlap or skip rows, regardless of the physical layout. With
    ``stored=False``, the input is evaluated only once: offsets up to ``deep_offset`` take a single top-k pass.
    """
    _validate_page_bounds(limit, offset)
    sort_order = _total_order(df, order_by)
    remaining_offset = offset
    if offset > deep_offset:
        sort_columns = list(dict.fromkeys([*order_by, *df.columns]))
        df, remaining_offset = _seek(
            df if stored else checkpoint(df), sort_columns, offset, limit, deep_offset
        )
    candidates = (
        _prefilter_top_n(df, order_by[0], remaining_offset + limit) if stored else df
    )
    page_df = candidates.orderBy(*sort_order).offset(remaining_offset).limit(limit)
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("long") + offset
    return page_df.select(position.alias("row_position"), "*")


def paginate_observations(
    observations: DataFrame, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return one page of the silver table, ordered by timestamp and station."""
    return page(observations, ["recorded_at", "station_id"], limit, offset)


def paginate_per_station(
    df: DataFrame, order_by: Sequence[str], limit: int = 100, offset: int = 0
) -> DataFrame:
    """Apply the same limit and offset to each station. ``page_count`` is the row count of the page, not the table."""
    _validate_page_bounds(limit, offset)
    other_columns = [name for name in df.columns if name != "station_id"]
    sort_order = _total_order(df.drop("station_id"), order_by)
    page_df = top_n_per_key(
        df, ["station_id"], sort_order, offset + limit, "row_position"
    ).filter(F.col("row_position") > offset)
    page_count = F.count("*").over(Window.partitionBy("station_id"))
    return page_df.select(
        "station_id", "row_position", page_count.alias("page_count"), *other_columns
    )


def preview(df: DataFrame, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` bronze rows per station and year, unchanged. This is not a random sample."""
    return top_n_per_key(df, ["station_id", "source_year"], ["row_no"], limit).drop(
        "rank"
    )
