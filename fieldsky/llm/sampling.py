"""Deterministic, size-bounded training samples that are independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 256

_HASH_RANGE = 2**52


def sample_per_label(
    examples: DataFrame, limit: int, max_labels: int = MAX_LABELS
) -> dict[str, list[str]]:
    """Sample the ``limit`` distinct values with the smallest hashes per label from ``(label, value)`` rows.

    Rows containing a null are ignored, and more than ``max_labels`` labels raise a ``ValueError``. A first pass
    estimates each label's hash cutoff, so that the second pass shuffles little more than the sample itself.
    """
    value_hash = F.pmod(F.xxhash64(F.lit("sample"), "value"), F.lit(_HASH_RANGE))
    examples = examples.select("label", "value").dropna()
    distinct_counts = (
        examples.groupBy("label")
        .agg(F.approx_count_distinct("value"))
        .limit(max_labels + 1)
        .collect()
    )
    if len(distinct_counts) > max_labels:
        raise ValueError(f"The examples have more than {max_labels} labels")
    if not distinct_counts:
        return {}

    rank_cutoff = 2 * limit + 50
    labels, counts = map(list, zip(*distinct_counts))
    estimated_rank = (
        value_hash
        / _HASH_RANGE
        * F.map_from_arrays(F.lit(labels), F.lit(counts))[F.col("label")]
    )
    candidates_df = (
        examples.filter(estimated_rank < rank_cutoff)
        .distinct()
        .select("label", estimated_rank.alias("rank"), "value")
    )
    sample: dict[str, list[str]] = {}
    for label, _, value in sorted(
        candidates_df.orderBy("rank").limit(2 * rank_cutoff * len(labels)).collect()
    ):
        sample.setdefault(label, []).append(value)
    return {label: values[:limit] for label, values in sample.items()}
