"""Compression-based language identification: a text compresses best with a dictionary in its own language."""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.batches import add_derived_columns
from fieldsky.llm.expressions import whole_text
from fieldsky.llm.sampling import MAX_LABELS, sample_per_label
from fieldsky.llm.words import as_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
# Keep frames short: in longer ones, back-references to the text itself dominate and the dictionary has less effect.
_FRAME_BYTES = 2048
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 3,
    "min_match": 5,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and strip digits and ASCII punctuation, which carry little language signal."""
    return [
        text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        for text in as_bytes(pc.utf8_lower(texts))
    ]


def fit_dictionaries(
    labelled_df: DataFrame,
    max_passages: int = 1000,
    passage_chars: int = 256,
    max_languages: int = MAX_LABELS,
) -> dict[str, bytes]:
    """Build one raw-content dictionary per ``lang`` value from a sample of at most ``max_passages`` passages.

    Each document contributes one passage at an offset derived from its text hash, so duplicates count once and
    shared headers are rarely sampled. Rows with no language or no letters are ignored.
    """
    text = whole_text()
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - passage_chars, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    passages_df = labelled_df.filter(text.rlike(_LETTER_PATTERN)).select(
        F.col("lang").cast("string").alias("label"),
        F.substring(text, start, passage_chars).alias("value"),
    )
    sample = sample_per_label(passages_df, max_passages, max_languages)
    return {
        language: b" ".join(_normalise_texts(pa.array(texts)))
        for language, texts in sample.items()
    }


@dataclass(frozen=True)
class _LanguageClassifier:
    dictionaries: Mapping[str, bytes]
    min_margin: float

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
        dictionaries = [
            zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            for content in self.dictionaries.values()
        ]
        if len(dictionaries) == 1:
            dictionaries.append(None)
        return [
            zstandard.ZstdCompressor(dict_data=entry, compression_params=params)
            for entry in dictionaries
        ]

    def _classify(self, text: bytes) -> tuple[str, float]:
        frames = [
            text[start : start + _FRAME_BYTES]
            for start in range(0, len(text), _FRAME_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(frame)) for frame in frames)
            for compressor in self._compressors
        ]
        best_size, language = min(zip(sizes, self.dictionaries))
        sizes.remove(best_size)
        return language, max(0.0, 1 - best_size / min(sizes))

    def __call__(self, texts: pa.Array) -> list:
        letter_mask = pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist()
        predictions = [
            (
                self._classify(text)
                if has_letter and self.dictionaries
                else (UNDETERMINED, 0.0)
            )
            for text, has_letter in zip(_normalise_texts(texts), letter_mask)
        ]
        languages, margins = map(np.array, zip(*predictions))
        return [
            languages,
            margins,
            (margins < self.min_margin) | (languages == UNDETERMINED),
        ]


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.005
) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``margin`` and ``rejected`` columns.

    ``lang_pred`` is the language whose dictionary gives the smallest compressed size. ``margin`` (0 to 1) is the
    fraction of bytes saved relative to the runner-up; with a single language, the baseline is compression without
    a dictionary. Predictions below ``min_margin`` are still returned but flagged as rejected. Ties are broken by
    language name and have margin 0.

    Null texts and texts with no letters are labelled ``und`` and rejected, as is every text if ``dictionaries`` is
    empty. Duplicate rows, extra columns and empty DataFrames follow the package conventions.
    """
    return add_derived_columns(
        docs,
        _LanguageClassifier(dictionaries, min_margin),
        "lang_pred string, margin double, rejected boolean",
    )
