"""Compute each text's set of word shingles as sorted 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from fieldsky.llm.batches import add_derived_columns
from fieldsky.llm.words import to_list_array, split_words, hash_windows


def _build_shingle_set(word_hashes: np.ndarray, size: int) -> np.ndarray:
    if not len(word_hashes):
        return np.empty(0, np.int64)
    shingles = np.sort(
        hash_windows(word_hashes, min(size, len(word_hashes))).view(np.int64)
    )
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


@dataclass(frozen=True)
class _Shingler:
    shingle_words: int
    share: float

    def __call__(self, texts: pa.Array) -> list:
        words = split_words(pc.ascii_lower(texts))
        shingle_sets = [
            _build_shingle_set(hashes, self.shingle_words)
            for hashes in np.split(words.hashes(), np.cumsum(words.counts)[:-1])
        ]
        max_hash = int(self.share * 2**64) - 2**63 - 1
        sampled_sets = [
            shingles[: shingles.searchsorted(max_hash, "right")]
            for shingles in shingle_sets
        ]
        return [
            [len(shingles) for shingles in shingle_sets],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            to_list_array(
                np.concatenate(sampled_sets),
                np.array([len(shingles) for shingles in sampled_sets]),
            ),
        ]


def with_shingles(
    docs: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and the ``shingles`` themselves.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle. A text without words has no shingles and a null fingerprint. If
    ``sample_fraction`` is below 1, ``shingles`` contains only the hashes in that lowest fraction of the hash range,
    so sampling is consistent across texts.
    """
    output_schema = "n_shingles long, fingerprint binary, shingles array<long>"
    return add_derived_columns(
        docs, _Shingler(shingle_words, sample_fraction), output_schema
    )
