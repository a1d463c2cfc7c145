"""Tests for directly addressable codes and the token store, using the tokenizers library as a reference."""

import random
import zlib
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldsky.llm import addressable_codes as codes
from fieldsky.llm import queries
from fieldsky.llm.sources import WORD_BPE, get_tokenizer_path
from fieldsky.llm.token_store import write_token_store
from fieldsky.llm.tokenizing import TextEncoder
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None)
@given(
    st.integers(0, 1_500),
    st.integers(0, 99),
    st.sampled_from([None, [32], [8] * 4, [1, 2, 29], [13, 19]]),
)
def test_codes_round_trip_via_full_decode_and_random_access(count, seed, widths):
    rng = np.random.default_rng(seed)
    numbers = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    levels = codes.encode(numbers, widths)
    positions = rng.permutation(count)
    assert codes.decode(levels, count).tolist() == numbers.tolist()
    assert codes.access(levels, positions).tolist() == numbers[positions].tolist()


def test_default_widths_minimize_size_and_insufficient_widths_raise():
    numbers = np.minimum(np.random.default_rng(0).zipf(1.6, 60_000), 255).astype(
        np.uint32
    )

    def get_encoded_size(widths):
        return sum(
            len(part) for level in codes.encode(numbers, widths) for part in level[1:]
        )

    candidate_splits = (
        split for count in range(4) for split in combinations(range(1, 8), count)
    )
    assert (
        get_encoded_size(None)
        <= min(
            get_encoded_size([high - low for low, high in pairwise([0, *split, 8])])
            for split in candidate_splits
        )
        + 100
    )
    with pytest.raises(ValueError, match="too narrow"):
        codes.encode(numbers, [3, 4])


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    fragments = [*"abZé.,'!<= \n\tΣİ̸́ 7", "'s", "ll", "<|endoftext|>", "rain"]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=25)) for _ in range(2_000)),
    ]
    expected = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    for _ in range(2):
        encoded = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder(pa.array(texts)).to_pylist()
        ]
        assert encoded == [encoding.ids for encoding in expected]


def test_store_contains_all_rows_sorted_by_id_and_supports_random_access(
    spark, tmp_path, library_ids
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *((n * 7 % 61 + 10, generate_text(n, 40)) for n in range(60)),
    ]
    rows += [(None, "no id"), (99, "twice"), (99, "twice"), (99, "one id, two texts")]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "shard", "start")
    store = write_token_store(
        docs_df,
        str(tmp_path / "store"),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
        segment_bytes=900,
    )

    stored_rows = values(store.documents(), "start", "doc_id", "token_ids")
    decoded_rows = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored_rows
    ]
    assert [doc_id for doc_id, _ in decoded_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sorted(decoded_rows, key=repr) == sorted(
        ((doc_id, library_ids(text)) for doc_id, text in rows), key=repr
    )
    assert [start for start, _, _ in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in decoded_rows[:-1]),
    ]

    all_tokens = [token for _, ids in decoded_rows for token in ids]
    positions = [None, -1, len(all_tokens), 0, *range(len(all_tokens))]
    tokens_df = store.tokens_at(
        table(
            spark, "position bigint", ({"position": position} for position in positions)
        )
    )
    assert values(tokens_df, "position", "token_id") == list(enumerate(all_tokens))


def test_empty_input_yields_empty_store(spark, tmp_path):
    store = write_token_store(
        documents(spark, []),
        str(tmp_path / "store"),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    assert store.documents().count() == 0


def test_query_matches_reference_tokenizer(spark, folder, corpus_texts, library_ids):
    ids_per_doc = list(map(library_ids, corpus_texts))
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, ids in zip(offsets, ids_per_doc)
    ]
    assert (
        values(
            queries.token_store(spark, folder),
            "start",
            "n_tokens",
            "ids_crc32",
            by=["doc_id"],
        )
        == expected
    )
