"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import random

import pyarrow.parquet as pq
import pytest

from fieldsky.llm import queries, queries_sql
from fieldsky.llm.__main__ import main
from fieldsky.llm.decontamination import find_contamination
from tests.builders import table, values
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return table(
        spark,
        BENCHMARK_SCHEMA,
        ({"item_id": item_id, "text": text} for item_id, text in items),
    )


@pytest.mark.parametrize("automaton_bytes", [250, 400_000])
def test_hits_match_brute_force_with_single_or_multiple_scans(spark, automaton_bytes):
    rng = random.Random(0)
    long_item = generate_text(1, 30)
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, "Rain, rain"),
        (4, "é 7"),
        (5, None),
        (6, "?!"),
    ]
    words = long_item.split()
    fragments = [
        " ".join(words[:12]),
        " ".join(words[5:20]).upper(),
        "-".join(words[10:]),
        "rain",
        "brain",
        "É",
        "é",
        "7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices([*fragments, generate_text(n, 90)], k=6))
            for n in range(150)
        ),
    ]
    texts += [f"{'x ' * padding}rain rain" for padding in (38, 39, 50_000)]

    docs_df = with_conflicting_columns(documents(spark, texts), "hits", *RESULT_COLUMNS)
    result_df = find_contamination(
        docs_df, benchmark(spark, items), automaton_bytes=automaton_bytes
    )
    assert [
        (
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            is_contaminated,
        )
        for n_words, n_hit, item_ids, is_contaminated in values(
            result_df, *RESULT_COLUMNS, by=["doc_id"]
        )
    ] == brute_force.compute_contamination(texts, items)


@pytest.mark.parametrize("window_words", [1, 4, 5, 6, 13])
def test_matches_ngrams_at_every_offset_and_ignores_partial_matches(
    spark, window_words
):
    items = {
        str(length): [f"w{length}x{position}" for position in range(length)]
        for length in range(1, 34)
    }
    texts, expected = [], []
    for item_id, words in items.items():
        for ngram in brute_force.make_shingles(words, window_words):
            texts += [
                " ".join(ngram),
                " ".join(["other", *ngram[1:]]),
                " ".join([*ngram[:-1], "other"]),
            ]
            expected += [(len(ngram), [item_id]), (0, []), (0, [])]

    benchmark_df = benchmark(
        spark, [(int(item_id), " ".join(words)) for item_id, words in items.items()]
    )
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, window_words=window_words
    )
    assert values(result_df, "n_hit", "item_ids", by=["doc_id"]) == expected


def test_multi_megabyte_benchmark_does_not_materialize_corpus(spark):
    items = [
        (item_id, " ".join(f"w{item_id}x{position}" for position in range(60)))
        for item_id in range(4_000)
    ]
    result_df = find_contamination(
        documents(spark, [items[-1][1], "clean"]), benchmark(spark, items)
    )
    assert not result_df.inputFiles()
    assert values(result_df, "n_hit", "item_ids", by=["doc_id"]) == [
        (60, ["3999"]),
        (0, []),
    ]


def test_question_and_answer_hits_map_to_original_text_offsets(spark):
    items = [
        {"item_id": "q1", "question": "What is dew?", "answer": "water on grass"},
        {"question": "no id"},
    ]
    benchmark_df = table(spark, "item_id string, question string, answer string", items)
    text = "😀😀 So... WHAT -- is\n\ndew?! Café: water_on_grass; no id"
    row = find_contamination(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.hits] == [
        "WHAT -- is\n\ndew",
        "water_on_grass; no id",
    ]
    assert (row.n_hit, row.item_ids) == (8, ["q1"])


def test_merges_overlapping_nested_and_adjacent_spans_across_scans(spark):
    benchmark_df = benchmark(
        spark, list(enumerate(["a b c d", "b c", "d e", "f", "h i", "i j", "l"]))
    )
    text = "A b, c d e f g h i j k l"
    row = find_contamination(
        documents(spark, [text]), benchmark_df, automaton_bytes=10
    ).first()
    assert [text[span.start : span.end] for span in row.hits] == [
        "A b, c d e f",
        "h i j",
        "l",
    ]
    assert ([(span.first_word, span.last_word) for span in row.hits], row.n_hit) == (
        [(0, 5), (7, 9), (11, 11)],
        10,
    )


def test_handles_empty_benchmark_or_corpus(spark):
    assert values(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        *RESULT_COLUMNS,
    ) == [(2, 0, [], False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_query_matches_brute_force(spark, folder, corpus_texts):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pandas().to_numpy()
    expected = brute_force.compute_contamination(corpus_texts, items)
    result_df = queries.decontamination(spark, folder)
    assert any(row[-1] for row in expected)
    assert values(result_df, *result_df.columns[1:6], by=["doc_id"]) == expected


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.decontamination(spark, data_dir), queries_sql.DECONTAMINATION, data_dir
    )


def test_cli_writes_result(spark, folder, corpus_texts, tmp_path):
    main(["decontamination", "--data", folder, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(corpus_texts)
