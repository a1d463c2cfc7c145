"""Column expressions for text, arrays and spans. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.operators.relational import pushdown_barrier, temp_column_name

_BLOCK_SIZE = 128


def whole_text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, replacing any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, pushdown_barrier(struct_expr))
    field_names = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body reads it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an accumulator would copy it for every element, so block sums are precomputed instead.
    """

    def compute_prefix_sums(values: Column) -> Column:
        def prefix_sum_at(index: Column, block_sums: Column) -> Column:
            offset = index % _BLOCK_SIZE
            preceding_sums = F.slice(
                block_sums, 1, F.floor(index / _BLOCK_SIZE).cast("int")
            )
            return array_sum(preceding_sums) + array_sum(
                F.slice(values, index - offset + 1, offset + 1)
            )

        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return let(
            F.transform(
                block_starts,
                lambda start: array_sum(F.slice(values, start, _BLOCK_SIZE)),
            ),
            lambda block_sums: F.transform(
                values, lambda _, index: prefix_sum_at(index, block_sums)
            ),
        )

    return let(numbers, compute_prefix_sums)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each span, or each group of overlapping spans, with a single mask.

    Spans may be in any order and must be at least two characters long. Text without spans is returned unchanged.
    """
    interior_offsets = F.flatten(
        F.transform(spans, lambda span: F.sequence(span.start + 1, span.end - 1))
    )
    boundaries = F.array_except(F.sequence(F.lit(0), F.length(text)), interior_offsets)

    def join_segments(split_text: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            length = F.get(split_text.cuts, index + 1) - start
            return F.when(length == 1, F.get(split_text.characters, start)).when(
                length > 1, mask
            )

        return F.array_join(F.transform(split_text.cuts, render_segment), "")

    split_text = F.struct(
        boundaries.alias("cuts"), F.split(text, "").alias("characters")
    )
    return F.when(F.size(spans) > 0, let(split_text, join_segments)).otherwise(text)
