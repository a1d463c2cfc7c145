"""End-to-end tests for the pipeline from documents to token IDs. All credentials are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from fieldsky.llm.sources import BYTE_BPE_RANKS, get_tokenizer_path
from tests.builders import table, values
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(500, 30)
CLEAN_DOCS = [
    (n, generate_text(n, 120, language), language)
    for n, language in enumerate(["xa", "xb"] * 20)
]


@pytest.fixture
def inputs(spark, tmp_path):
    table(
        spark, BENCHMARK_SCHEMA, [{"item_id": 1, "text": BENCHMARK_TEXT}]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_output_token_ids_reflect_all_stages(spark, inputs):
    unlabelled_text = generate_text(100, 20_000)
    low_overlap_text = f"{generate_text(101, 900)} {BENCHMARK_TEXT}"
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (50, None, "xa"),
        (51, "12 34 !!", "xa"),
        (52, CLEAN_DOCS[1][1] + " tail", "xb"),
        (53, f"{generate_text(53)} {BENCHMARK_TEXT}", "xa"),
        (54, f"{generate_text(54)} password = hunter2hunter2 end", "xa"),
        (55, unlabelled_text, None),
        (56, low_overlap_text, "xa"),
    ]
    make_documents(spark, rows).write.parquet(str(inputs / "documents.parquet"))
    reference_tokenizer = brute_force.library_bpe_from(
        get_tokenizer_path(BYTE_BPE_RANKS)
    )
    encoded = values(corpus_pipeline.run(spark, str(inputs)), "doc_id", "token_ids")
    assert [
        (doc_id, reference_tokenizer.decode(np.frombuffer(ids, "<u4").tolist()))
        for doc_id, ids in encoded
    ] == [
        *(row[:2] for row in CLEAN_DOCS),
        (54, f"{generate_text(54)} [REDACTED] end"),
        (55, unlabelled_text),
        (56, low_overlap_text),
    ]


def test_pipeline_handles_empty_input(spark, inputs):
    documents(spark, []).write.parquet(str(inputs / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(inputs)).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, inputs, name, stage
):
    rows = [
        *CLEAN_DOCS,
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, generate_text(102), "xa"),
    ]
    conflicting_columns = (
        "rejected",
        "margin",
        "hits",
        "contaminated",
        "secrets",
        "document",
        "n_tokens",
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), *conflicting_columns
    )
    result_df = stage(spark, docs_df, str(inputs))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}

    assert {None, *range(len(CLEAN_DOCS))} <= rows_by_id.keys()
    assert ({100, 101, 102} <= rows_by_id.keys()) == (name != "language_id")
    if name != "byte_bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row.n_chars == len(row.text or "") and set(row[5:]) == {"clash"}
            for row in rows_by_id.values()
        )
