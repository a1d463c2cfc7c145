"""Detect benchmark contamination in training texts with a single Aho-Corasick scan of each text.

An automaton of all windows (word n-grams) would store each benchmark word once per window containing it. This one
stores seeds instead: shorter n-grams, spaced so that every window contains one. When a text matches a seed, the
surrounding windows are looked up by their 128-bit digests.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.batches import add_derived_columns
from fieldsky.llm.expressions import array_sum, let, whole_text
from fieldsky.llm.words import as_bytes
from fieldsky.operators.relational import temp_column_name
from fieldsky.session import written_out

# Every non-alphanumeric ASCII character is a word separator.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_HITS_TYPE = "array<struct<start: int, end: int, first_word: int, last_word: int>>"
_SEED_WORDS = 5
_DIGEST_DTYPE = "S16"


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_with_padding(words: Sequence[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that matches start and end at word boundaries."""
    return b" %b " % b" ".join(words)


def _find_space_offsets(padded: bytes) -> np.ndarray:
    """Return the offsets of the space before each word and of the trailing space."""
    return np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))


def _hash_windows(padded: bytes, offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_128_digest(padded[start:end]) for start, end in offsets.tolist()],
        _DIGEST_DTYPE,
    )


def _merge_hit_ranges(text: str, ranges: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word ranges and map them to character offsets in the original text."""
    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(word_spans) + 1) for bounds in ranges.T
    )
    merged = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    ).reshape(-1, 2)
    return [
        (word_spans[start][0], word_spans[end - 1][1], start, end - 1)
        for start, end in merged.tolist()
    ]


class _BenchmarkIndex:
    """An index of benchmark items: an automaton of their seeds, and sorted window digests mapped to item indices."""

    def __init__(self, texts: Sequence[str], window_words: int) -> None:
        self.window_words = window_words
        self.seed_words = min(_SEED_WORDS, window_words)
        self.stride = window_words - self.seed_words + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        item_digests = [self._add(_tokenize(text.encode())) for text in texts]
        self.automaton.make_automaton()
        digests = np.concatenate([np.empty(0, _DIGEST_DTYPE), *item_digests])
        order = np.argsort(digests)
        self.digests = digests[order]
        self.holders = np.repeat(
            np.arange(len(texts), dtype=np.int32), list(map(len, item_digests))
        )[order]

    def _add(self, words: list[bytes]) -> np.ndarray:
        """Index an item's seeds and return its window digests. A short item is used whole as both seed and window."""
        if not words:
            return np.empty(0, _DIGEST_DTYPE)
        window_size = min(self.window_words, len(words))
        seed_size = self.seed_words if window_size == self.window_words else window_size
        for start in range(
            window_size - seed_size, len(words) - seed_size + 1, self.stride
        ):
            self.automaton.add_word(
                _join_with_padding(words[start : start + seed_size]).decode("latin-1")
            )
        padded = _join_with_padding(words)
        spaces = _find_space_offsets(padded)
        return _hash_windows(
            padded, np.column_stack([spaces[:-window_size], spaces[window_size:]])
        )

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Return the word ranges that match a benchmark window, and the indices of the matching items."""
        padded = _join_with_padding(words)
        matches = (
            list(self.automaton.iter(padded.decode("latin-1")))
            if len(self.automaton)
            else []
        )
        if not matches:
            return np.empty((0, 2), int), set()
        spaces = _find_space_offsets(padded)
        match_ranges = spaces.searchsorted(
            [(last - length + 1, last) for last, length in matches]
        )
        seed_starts = match_ranges[
            match_ranges[:, 1] - match_ranges[:, 0] == self.seed_words, :1
        ]
        window_starts = np.unique(seed_starts - np.arange(self.stride))
        window_starts = window_starts[
            (window_starts >= 0) & (window_starts + self.window_words <= len(words))
        ]
        candidates = np.concatenate(
            [
                match_ranges,
                np.column_stack([window_starts, window_starts + self.window_words]),
            ]
        )

        digests = _hash_windows(padded, spaces[candidates])
        starts, ends = (
            self.digests.searchsorted(digests, side) for side in ("left", "right")
        )
        is_hit = starts < ends
        digest_ranges = set(zip(starts[is_hit].tolist(), ends[is_hit].tolist()))
        return candidates[is_hit], {
            item
            for start, end in digest_ranges
            for item in self.holders[start:end].tolist()
        }


@dataclass(frozen=True)
class _ContaminationScanner:
    items: Sequence[tuple[str | None, str]]
    window_words: int

    @cached_property
    def _benchmark(self) -> _BenchmarkIndex:
        return _BenchmarkIndex([text for _, text in self.items], self.window_words)

    def _scan(self, text: bytes) -> tuple[int, list, list[str]]:
        words = _tokenize(text)
        ranges, item_indices = self._benchmark.find(words)
        item_ids = {self.items[index][0] for index in item_indices} - {None}
        return (
            len(words),
            _merge_hit_ranges(text.decode(), ranges) if item_indices else [],
            list(item_ids),
        )

    def __call__(self, texts: pa.Array) -> list:
        return list(zip(*map(self._scan, as_bytes(texts))))


def _merged(spans: Column) -> Column:
    """Sort the spans and merge those that overlap or are adjacent.

    With starts and ends sorted independently, there is a gap wherever a start is more than one word past the previous end.
    """

    def sort_bounds(word_field: str, offset_field: str) -> Column:
        return F.sort_array(
            F.transform(
                spans,
                lambda span: F.struct(
                    span[word_field].alias("word"), span[offset_field].alias("at")
                ),
            )
        )

    def merge_bounds(bounds: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(bounds.starts, index).word
                > F.get(bounds.ends, index - 1).word + 1,
                F.lit(True),
            )

        starts = F.filter(bounds.starts, lambda _, index: has_gap_before(index))
        ends = F.filter(bounds.ends, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.at, end.at, start.word, end.word),
        )

    bounds = F.struct(
        sort_bounds("first_word", "start").alias("starts"),
        sort_bounds("last_word", "end").alias("ends"),
    )
    return let(bounds, merge_bounds).cast(_HITS_TYPE)


def _add_hits(docs: DataFrame, scanner: _ContaminationScanner) -> DataFrame:
    hits_col = temp_column_name()
    ids_col = temp_column_name()
    scanned = add_derived_columns(
        docs, scanner, f"n_words long, {hits_col} {_HITS_TYPE}, {ids_col} array<string>"
    )
    merged_cols = {
        "hits": _merged(F.concat("hits", hits_col)),
        "item_ids": F.sort_array(F.array_union("item_ids", ids_col)),
    }
    return scanned.withColumns(merged_cols).drop(hits_col, ids_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 13,
    min_hit_percent: int = 5,
    automaton_bytes: int = 8_000_000,
) -> DataFrame:
    """Find benchmark overlap, adding ``n_words``, ``hits``, ``item_ids``, ``n_hit`` and ``contaminated``.

    The benchmark has ``item_id`` and the ``text_columns``, such as a question and its answer. ASCII case and
    punctuation are ignored. A window is any ``window_words`` consecutive words of an item's text, or the whole text
    if it is shorter. ``hits`` holds the spans of words covered by a matching window, with their offsets in the
    original text, and ``n_hit`` counts those words. A document is contaminated if it has a hit and at least
    ``min_hit_percent`` of its words are covered. ``item_ids`` holds the matched items' distinct ids, sorted as strings.

    The automaton uses about 25 bytes per byte of benchmark text. A benchmark whose measured size exceeds
    ``automaton_bytes`` is therefore hash-partitioned into shards of about that size, with one scan per shard.
    Sharding does not affect the results.

    Texts that are null or have no words never match, on either side. An item with a null id produces hits but is
    omitted from ``item_ids``. Duplicate rows, extra columns and empty tables follow the package conventions.
    """
    if window_words < 1:
        raise ValueError("A window needs a word")
    texts = F.explode(F.array(*map(whole_text, text_columns)))
    items = benchmark.select(
        F.col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = total_bytes // automaton_bytes + 1

    docs = docs.withColumns(
        {
            "hits": F.array().cast(_HITS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        docs = _add_hits(
            written_out(docs) if shard else docs,
            _ContaminationScanner(list(map(tuple, shard_items)), window_words),
        )

    n_hit = array_sum(
        F.transform("hits", lambda span: span.last_word - span.first_word + 1)
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )
    return docs.withColumn("n_hit", n_hit.cast("long")).withColumn(
        "contaminated", is_contaminated
    )
