"""Readers for the input tables of a corpus, and tokenizer file paths."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Corpus:
    """A directory with one Parquet file or directory per table, each named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of the documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
        return self._read("labels")
