"""Fixtures shared by the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def folder(data_root) -> str:
    """Return the directory of the smallest test corpus."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus_texts(folder) -> list[str]:
    """Return the texts of the smallest test corpus, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
