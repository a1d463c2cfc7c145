"""Tests for batch slicing, sampling, and array and span expressions."""

from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldsky.llm.batches import iter_slices
from fieldsky.llm.expressions import redact_spans, array_cumsum, whole_text
from fieldsky.llm.sampling import sample_per_label
from fieldsky.llm.words import split_words
from tests.builders import table, values
from tests.llm import brute_force


@given(st.lists(st.integers(0, 50)), st.integers(1, 80))
def test_slices_cover_all_texts_in_order_with_bounded_size(lengths, target_size):
    slices = list(
        iter_slices(
            pa.array(["x" * length for length in lengths], pa.string()), target_size
        )
    )
    assert [
        length for batch_slice in slices for length in lengths[batch_slice]
    ] == lengths
    assert all(sum(lengths[batch_slice][1:]) <= target_size for batch_slice in slices)


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\x85 é"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["before", *texts])[1:])
    expected = [brute_force.words_of(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for doc_words in expected for word in doc_words
    ]


def test_array_cumsum_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 127, 128, 129, 700)]
    df = table(
        spark,
        "id int, numbers array<int>",
        ({"id": n, "numbers": numbers} for n, numbers in enumerate(arrays)),
    )
    totals_df = df.withColumn("totals", array_cumsum(F.col("numbers")))
    assert values(totals_df, "totals", by=["id"]) == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_redaction_merges_overlapping_spans_and_uses_code_point_offsets(spark):
    cases = [
        ("😀abcdefgh", [(6, 9), (1, 4), (2, 5)]),
        ("abcd", [(0, 2), (2, 4)]),
        ("abc", []),
        (None, []),
    ]
    records = (
        {"id": n, "text": text, "spans": spans} for n, (text, spans) in enumerate(cases)
    )
    df = table(
        spark, "id int, text string, spans array<struct<start: int, end: int>>", records
    )
    masked_df = df.withColumn(
        "masked", redact_spans(F.col("text"), F.col("spans"), "#")
    )
    assert values(masked_df, "masked", by=["id"]) == ["😀#e#", "##", "abc", None]


def test_invalid_utf8_becomes_replacement_characters(spark):
    # The invalid 0xFF byte is synthetic test data.
    assert (
        spark.sql("SELECT string(X'61FF62') AS text").select(whole_text()).first()[0]
        == "a�b"
    )


def test_sample_is_bounded_and_ignores_duplicates_nulls_and_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "if(id < 3, 'rare', 'common') AS label", "string(nullif(id, 0)) AS value"
    )
    sample = sample_per_label(df, 20)
    assert (len(set(sample["common"])), sorted(sample["rare"])) == (20, ["1", "2"])
    duplicates_df = spark.range(5_000).select(
        F.lit("common"), F.lit(sample["common"][0])
    )
    assert sample_per_label(df.union(duplicates_df).repartition(5), 20) == sample
    with pytest.raises(ValueError, match="more than 1 labels"):
        sample_per_label(df, 20, max_labels=1)
