"""Tests for BPE merge replay against tiktoken and for the encode/decode round trip."""

import random

import numpy as np
import pytest

from fieldsky.llm import bpe, queries
from fieldsky.llm.sources import BYTE_BPE_RANKS, get_tokenizer_path
from tests.builders import values
from tests.llm import brute_force
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def assert_encoding_matches_reference(
    spark, texts, vocabulary, reference_encoding, **options
):
    docs_df = with_conflicting_columns(
        documents(spark, texts), "token_ids", "n_tokens", "decoded"
    )
    round_trip_df = bpe.decode(bpe.encode(docs_df, vocabulary, **options), vocabulary)
    expected_ids = [reference_encoding.encode_ordinary(text or "") for text in texts]
    assert values(round_trip_df, "token_ids", "n_tokens", "decoded", by=["doc_id"]) == [
        (np.array(token_ids, "<u4").tobytes(), len(token_ids), (text or "").encode())
        for token_ids, text in zip(expected_ids, texts)
    ]


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken(spark, name):
    rng = random.Random(0)
    path = get_tokenizer_path(name)
    char_runs = [
        "".join(
            rng.choice("a0=.- \n\x1c\x85é漢😀'") * rng.randint(1, 19) for _ in range(12)
        )
        for _ in range(300)
    ]
    code_point_text = "".join(
        f"{chr(code_point)}a{chr(code_point)}1 " for code_point in range(0x800)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *char_runs,
        code_point_text,
        *(generate_text(1, 4_000, language) for language in LANGUAGES),
    ]
    vocabulary = bpe.Vocabulary.from_rank_file(path)
    assert_encoding_matches_reference(
        spark,
        texts,
        vocabulary,
        brute_force.library_bpe_from(path),
        replay_bytes=30_000,
    )


def test_deeply_nested_and_overlapping_merges(spark):
    # Synthetic vocabulary in which most merged tokens can be split into a token pair in several ways.
    rng = random.Random(1)
    tokens = [
        *BYTE_TOKENS,
        *b"aa ab ba aaa aaaa aab abab bb baa aba aaab aaaaaaaa bab".split(),
    ]
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(1, 60))) for _ in range(600)
    ]
    reference_encoding = brute_force.build_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert_encoding_matches_reference(
        spark, texts, bpe.Vocabulary(tokens), reference_encoding
    )


@pytest.mark.parametrize(
    "tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"abc"], [*BYTE_TOKENS, b"abc", b"ab"]]
)
def test_rejects_invalid_vocabularies(tokens):
    with pytest.raises(ValueError):
        bpe.Vocabulary(tokens)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_and_null_input(spark, texts):
    reference_encoding = brute_force.build_tiktoken_encoding(
        {token: rank for rank, token in enumerate(BYTE_TOKENS)}
    )
    assert_encoding_matches_reference(
        spark, texts, bpe.Vocabulary(BYTE_TOKENS), reference_encoding
    )


def test_query_digests_match_tiktoken_ids_and_original_bytes(
    spark, folder, corpus_texts
):
    expected_ids = brute_force.library_bpe_from(
        get_tokenizer_path(BYTE_BPE_RANKS)
    ).encode_ordinary_batch(corpus_texts)
    assert values(
        queries.byte_bpe(spark, folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        by=["doc_id"],
    ) == [
        (
            len(token_ids),
            brute_force.sha256(np.array(token_ids, "<u4").tobytes()),
            brute_force.sha256(text),
        )
        for token_ids, text in zip(expected_ids, corpus_texts)
    ]
