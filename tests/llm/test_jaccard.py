"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldsky.llm import queries, queries_sql, tiles
from fieldsky.llm.batches import map_groups
from fieldsky.llm.jaccard import drop_near_duplicates, jaccard_join
from fieldsky.llm.tiles import compute_bitmap_signatures, overlap_upper_bounds
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def generate_adversarial_texts(shingle_size, min_percent):
    """Generate a dense cluster, a chain, exact duplicates, a shared passage, tiny vocabularies and threshold pairs."""
    rng = random.Random(shingle_size)
    base_words = generate_text(1, 150).split()
    passage = generate_text(2, 60)

    def make_near_duplicate(n_edits):
        words = base_words[: len(base_words) - rng.randint(0, 25)]
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randint(0, 9)}"
        return " ".join(words)

    def make_sequence(prefix, start, n_shingles):
        return " ".join(
            f"{prefix}{n}" for n in range(start, start + n_shingles + shingle_size - 1)
        )

    return [
        *EDGE_CASE_TEXTS,
        *(make_near_duplicate(rng.randint(0, 5)) for _ in range(90)),
        *(make_sequence("chain", 7 * i, 100) for i in range(20)),
        *[generate_text(3)] * 40,
        generate_text(3).upper().replace(" ", "\n "),
        *(f"{passage} {generate_text(n, rng.randint(1, 30))}" for n in range(10, 60)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)),
        *(
            make_sequence(prefix, 0, length)
            for prefix, overlap in (("at", min_percent), ("by", min_percent - 1))
            for length in (100, overlap)
        ),
        generate_text(4, 30_000),
        generate_text(4, 28_000),
    ]


@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=6))
def test_bitmap_bound_never_underestimates_overlap(shingle_sets):
    sizes = np.array(list(map(len, shingle_sets)))
    signatures = compute_bitmap_signatures(
        np.array([shingle for shingles in shingle_sets for shingle in shingles]), sizes
    )
    assert (
        overlap_upper_bounds(signatures, sizes, 0, np.arange(len(shingle_sets)))
        >= [len(shingle_sets[0] & shingles) for shingles in shingle_sets]
    ).all()


def test_bitmap_bound_prunes_unrelated_sets_of_equal_size():
    sizes = np.full(50, 400)
    signatures = compute_bitmap_signatures(
        np.random.default_rng(0).integers(-(2**63), 2**63, sizes.sum()), sizes
    )
    assert overlap_upper_bounds(signatures, sizes, 0, np.arange(1, 50)).max() < 300


def test_finds_each_link_once_with_small_tiles_and_no_broadcasts(spark, no_broadcasts):
    texts = generate_adversarial_texts(5, 80)
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "shingles", "row_key", "n_links", "count"
    )
    assert values(jaccard_join(docs_df, block_sets=9), *RESULT_COLUMNS) == sorted(
        brute_force.compute_jaccard_components(rows, 5, 80)
    )


def test_block_paired_with_empty_block_does_not_double_count_links(spark):
    rows = [
        (set_id, set_id, 1, 20, [0], [*range(19), 100 + set_id]) for set_id in range(12)
    ]
    schema = "set_id long, clique long, copies long, n_shingles long, groups array<long>, shingles array<long>"
    sets_df = spark.createDataFrame(rows, schema)
    links_df = tiles.compare_in_tiles(
        sets_df, sets_df.drop("copies", "shingles"), 80, block_sets=1
    )
    assert dict(links_df.groupBy("set_id").sum("n_links").collect()) == dict.fromkeys(
        range(12), 11
    )


def test_clique_links_are_counted_exactly_and_only_outliers_are_compared(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_words = generate_text(1, 150).split()
    counts = []

    def make_near_duplicate(n_edits):
        positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(base_words)
        )

    def spy_map_groups(df, *args):
        counts.append(
            df.filter((df.tile.low.clique < 0) & (df.tile.high.clique < 0)).count()
        )
        counts.append(df.filter(df.clique >= 0).select("set_id").distinct().count())
        return map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", spy_map_groups)
    clique_texts = [make_near_duplicate(1) for _ in range(400)]
    outlier_texts = [make_near_duplicate(n_edits) for n_edits in (2, 3, 4) * 4]
    rows = list(enumerate([*clique_texts, *clique_texts[:5], *outlier_texts]))
    result_df = jaccard_join(make_documents(spark, rows), block_sets=20)
    assert values(result_df, *RESULT_COLUMNS) == brute_force.compute_jaccard_components(
        rows, 5, 80
    )
    n_intra_clique_rows, n_outlier_sets = counts
    assert n_intra_clique_rows == 0 and 0 < n_outlier_sets <= len(outlier_texts)


def test_query_matches_brute_force(spark, corpus_texts, tmp_path):
    rows = list(enumerate([*corpus_texts, *generate_adversarial_texts(4, 85)]))
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert values(
        queries.jaccard_join(spark, str(tmp_path)), *RESULT_COLUMNS
    ) == brute_force.compute_jaccard_components(rows, 4, 85)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.jaccard_join(spark, data_dir), queries_sql.JACCARD_JOIN, data_dir
    )


def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed) for seed in range(4))
    rows = [
        (5, a),
        (3, a + " more"),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (8, None),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "stays", "count", "row_key"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, a + " more"), (7, b), (7, c), (None, d), (8, None), (8, None)]
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert values(jaccard_join(documents(spark, [])), *RESULT_COLUMNS) == []
    with pytest.raises(ValueError, match="similarity"):
        jaccard_join(documents(spark, []), min_percent=0)
