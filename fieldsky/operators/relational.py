"""Skew-tolerant helpers for joins, rankings and consecutive runs."""

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fieldsky.functions.numeric import total
from fieldsky.session import cached

BROADCAST_LIMIT_SETTING = "spark.fieldsky.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
ROWS_PER_TASK_SETTING = "spark.fieldsky.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_MIN_HOT_KEY_ROWS = 100
_BYTES_PER_FILTER_WORD = 32


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"working_{uuid.uuid4().hex}"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that expands each row into one row per record. Values are Columns or literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(v).alias(k) for k, v in record.items()])
                for record in records
            ]
        )
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown.

    Spark would otherwise inline the whole expression into the pushed-down filter and evaluate it twice.
    """
    return F.explode(F.array(value))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return _estimate_size_bytes(F.to_json(value), StringType())
    return F.lit(8)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast limit. Triggers a Spark job."""
    row_bytes = (
        total(
            _estimate_size_bytes(F.col(field.name), field.dataType)
            for field in df.schema
        )
        + 8
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit; otherwise leave it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast join.

    Spark's size estimates ignore the rows added by an explode, so it could otherwise broadcast a very large side.
    """
    return df.hint("merge")


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count that bounds the rows per task and uses all cores. Triggers a count of ``df``.

    Spark sizes tasks by compressed bytes, which is a poor proxy for the memory used by hash tables and sorts.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task)
    )


def _find_hot_keys(rows_per_key: DataFrame) -> DataFrame | None:
    """Return the keys with more than half an average partition's rows, with their salt count in ``salts``.

    This threshold yields fewer than two hot keys per shuffle partition, so the result can be broadcast.
    """
    spark = rows_per_key.sparkSession
    total_rows = rows_per_key.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        _MIN_HOT_KEY_ROWS,
        total_rows // (2 * int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    hot_keys = (
        rows_per_key.filter(F.col("count") > threshold)
        .withColumn("salts", F.ceil(F.col("count") / threshold))
        .drop("count")
    )
    return (
        spark.createDataFrame(collected, hot_keys.schema)
        if total_rows > threshold and len(collected := hot_keys.toArrow())
        else None
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Column,
    rows_per_key: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key by ``spread_by``, with a salt count proportional to its rows.

    Only the lookup rows of hot keys are replicated. The facts are first counted by key, unless ``rows_per_key``
    provides the keys with their ``count``.
    """
    with (
        cached(facts.groupBy(*on).count())
        if rows_per_key is None
        else nullcontext(rows_per_key)
    ) as key_counts:
        hot_keys = _find_hot_keys(key_counts)
    if hot_keys is None:
        return facts.join(lookup, list(on), how)

    key_cols = [temp_column_name() for _ in on]
    salt_col = temp_column_name()
    hot_keys = F.broadcast(hot_keys.select(*on, "salts").toDF(*key_cols, salt_col))
    join_condition = [
        F.col(name).eqNullSafe(F.col(key)) for name, key in zip(on, key_cols)
    ]
    num_salts = F.coalesce(salt_col, F.lit(1))
    salted_facts = facts.join(hot_keys, join_condition, "left").withColumn(
        salt_col, F.pmod(spread_by, num_salts)
    )
    salted_lookup = lookup.join(hot_keys, join_condition, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop(*key_cols)
        .join(with_shuffle_hint(salted_lookup.drop(*key_cols)), [*on, salt_col], how)
        .drop(salt_col)
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed facts to a lookup table that has few rows per key and is cheap to read twice.

    Broadcasts the lookup if it fits the broadcast limit, and salts the hot keys otherwise.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return join_salted(facts, lookup, on, how, spread_by=F.spark_partition_id())


def bloom_prefilter(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the facts whose key is in the lookup, plus a few false positives, without shuffling the facts.

    Key types must match. The keys are broadcast as a Bloom filter that uses a few bits per key and stays within
    the broadcast limit.
    """
    key_hash = F.xxhash64(*on)
    index_col = temp_column_name()
    bits_col = temp_column_name()
    word_index = F.pmod(
        F.shiftright(key_hash, 18),
        F.lit(max(1, _get_broadcast_limit(lookup) // _BYTES_PER_FILTER_WORD)),
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = lookup.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    return facts.join(
        F.broadcast(bloom_filter),
        (word_index == F.col(index_col)) & (mask.bitwiseAND(F.col(bits_col)) == mask),
        "left_semi",
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Each input partition is reduced to its local top rows before the shuffle by key. Spark applies this
    optimization automatically for small limits; for larger ones it is done explicitly.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.filter(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_n(
            df.withColumn("salt", F.spark_partition_id()), *keys, "salt"
        ).drop("salt", rank_col)
    return keep_top_n(df, *keys).withColumn(rank_col, F.col(rank_col).cast("long"))


def with_run_id(df: DataFrame, keys: Sequence[str], ordinal: Column) -> DataFrame:
    """Add a ``run_id`` shared by a key's rows with consecutive ``ordinal`` values (gaps and islands).

    Intended for daily or monthly rows, so that the date range bounds the size of each window partition.
    """
    return df.withColumn(
        "run_id",
        ordinal - F.row_number().over(Window.partitionBy(*keys).orderBy(ordinal)),
    )
