"""Helpers for applying Python functions to Arrow batches of text, in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldsky.llm.expressions import whole_text, with_struct_fields
from fieldsky.session import broadcast_model

SLICE_BYTES = 2 * 1024 * 1024

# Takes an array of non-null values and returns one sequence of the same length per output column.
Analyser = Callable[[pa.Array], Sequence[Sequence]]
# Takes the batches of a partition and yields batches of any length, each as one sequence per output column.
Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[Sequence]]]


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _build_record_batch(
    columns: Sequence[Sequence], schema: pa.Schema
) -> pa.RecordBatch:
    """Build a record batch from one list, NumPy array or Arrow array per column."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices that exceed ``slice_bytes`` by at most one text. Texts are never split."""
    if len(values):
        end_offsets = np.cumsum(pc.binary_length(values).to_numpy() + 1, dtype=np.int64)
        slice_ids = (
            (end_offsets - 1) * -(-end_offsets[-1] // slice_bytes) // end_offsets[-1]
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
            len(values),
        ]
        yield from (slice(start, end) for start, end in pairwise(boundaries))


def add_derived_columns(
    df: DataFrame,
    analyser: Analyser,
    output_ddl: str,
    source: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying the analyser to ``source``, which defaults to the text column.

    No shuffle is needed, and only the source column is sent to the Python workers.
    """
    broadcast_fn = broadcast_model(df.sparkSession, analyser)
    schema = _ddl_to_arrow_schema(output_ddl)

    @F.arrow_udf(StructType.fromDDL(output_ddl))
    def analyse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch_slice in iter_slices(values, slice_bytes):
                yield _build_record_batch(
                    broadcast_fn.value(values[batch_slice]), schema
                ).to_struct_array()
            # Python workers outlive the job and would otherwise retain their peak memory allocation.
            pa.default_memory_pool().release_unused()

    return with_struct_fields(df, analyse(whole_text() if source is None else source))


def map_batches(df: DataFrame, mapper: Mapper, output_ddl: str) -> DataFrame:
    """Apply the mapper to the Arrow batches of each partition."""
    broadcast_fn = broadcast_model(df.sparkSession, mapper)
    schema = _ddl_to_arrow_schema(output_ddl)
    return df.mapInArrow(
        lambda batches: (
            _build_record_batch(cols, schema) for cols in broadcast_fn.value(batches)
        ),
        output_ddl,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[pa.Table], Sequence[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Apply the reducer to each group. Each group is loaded into memory, so its size must be bounded."""
    broadcast_fn = broadcast_model(df.sparkSession, reducer)
    schema = _ddl_to_arrow_schema(output_ddl)

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_build_record_batch(broadcast_fn.value(group), schema)]
        )

    return df.groupBy(*keys).applyInArrow(reduce_group, output_ddl)
