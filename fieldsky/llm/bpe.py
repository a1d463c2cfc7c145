"""Byte-level BPE that applies the merges in one pass over the distinct words of a batch of documents.

Instead of searching each word for its best pair, an inverted index lists the positions of every mergeable pair.
Merges are applied in rank order, each vectorised over all its positions, and only the new pairs created on either
side are added to the index.
"""

import base64
import itertools
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsky.llm.batches import add_derived_columns
from fieldsky.llm.words import (
    as_list,
    counts_to_offsets,
    pack_uint32_ids,
    decode_tokens,
)

# Pre-tokenization pattern of the 50,000-token byte-level vocabularies. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MERGE_BATCH_BYTES = 10_000_000

_NO_MERGE = -1
_MERGED_SYMBOL = -1


class Vocabulary:
    """BPE tokens in rank order, and the merge table derived from them. A token's rank is also its id.

    Every byte must be a token, and every longer token must result from earlier merges, as it does after training.
    Applying the merges in rank order is then equivalent to merging each word's lowest-ranked pair first.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.boundary = len(tokens)
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, self._merged = np.array(
            sorted([*merges, (self.boundary, self.boundary, _NO_MERGE)])
        ).T.copy()
        self._pairs = left << 32 | right

        ids, _ = _BatchMerger(self, tokens).run()
        if ids.tolist() != [rank for rank, token in enumerate(tokens) if token]:
            raise ValueError("Some tokens cannot be reached by merging in rank order")

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        tokens = {int(rank): base64.b64decode(token) for token, _, rank in lines}
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the token that each pair merges into, or -1 if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)


class _BatchMerger:
    """Applies merges to words stored as one doubly linked list of symbols, delimited by boundary symbols."""

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]) -> None:
        self.vocabulary = vocabulary
        byte_ids = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.symbols = np.insert(
            byte_ids, counts_to_offsets(lengths), vocabulary.boundary
        )
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.due = np.full(len(positions), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = defaultdict(list)
        self._index_pairs(positions[:-1])

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions by merge rank. Older entries for them become stale."""
        ranks = self.vocabulary.merged(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.due[positions] = ranks
        entries = (ranks << 32 | positions)[ranks != _NO_MERGE]
        if len(entries):
            entries.sort()
            ranks = entries >> 32
            positions = entries.astype(np.int32)
            offsets = [
                0,
                *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(),
                len(ranks),
            ]
            for rank, start, end in zip(
                ranks[offsets[:-1]].tolist(), offsets, offsets[1:]
            ):
                self.index[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of identical symbols, keeping every other pair from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self.after[positions[:-1]] != positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        if self.symbols[positions[0]] == self.symbols[self.after[positions[0]]]:
            positions = self._without_overlaps(positions)
        removed = self.after[positions]
        following = self.after[removed]
        preceding = self.before[positions]
        self.symbols[positions], self.symbols[removed], self.due[removed] = (
            rank,
            _MERGED_SYMBOL,
            _NO_MERGE,
        )
        self.after[positions], self.before[following] = following, positions
        self._index_pairs(
            np.concatenate(
                [preceding[self.symbols[preceding] != _MERGED_SYMBOL], positions]
            )
        )

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and the token count of each word."""
        for rank in range(self.vocabulary.boundary):
            if rank in self.index:
                candidates = np.concatenate(self.index.pop(rank))
                if len(positions := candidates[self.due[candidates] == rank]):
                    self._merge(rank, positions)
        symbols = self.symbols[self.symbols != _MERGED_SYMBOL]
        is_boundary = symbols == self.vocabulary.boundary
        return symbols[~is_boundary], np.diff(np.flatnonzero(is_boundary)) - 1


@dataclass(frozen=True)
class _Encoder:
    vocabulary: Vocabulary
    split_pattern: str

    @cached_property
    def _splitter(self) -> regex.Pattern:
        return regex.compile(self.split_pattern)

    def __call__(self, texts: pa.Array) -> list:
        word_to_id: dict[str, int] = defaultdict(itertools.count().__next__)
        split_texts = map(self._splitter.findall, as_list(texts))
        word_ids = [
            np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
            for words in split_texts
        ]
        encoded_words = pack_uint32_ids(
            *_BatchMerger(self.vocabulary, [word.encode() for word in word_to_id]).run()
        )
        return [
            decode_tokens(
                encoded_words,
                np.concatenate(word_ids),
                np.array([len(ids) for ids in word_ids]),
            )
        ]


@dataclass(frozen=True)
class _Decoder:
    tokens: pa.BinaryArray

    def __call__(self, packed_ids: pa.Array) -> list:
        rows = as_list(packed_ids)
        counts = np.array([len(row) // 4 for row in rows])
        return [
            decode_tokens(self.tokens, np.frombuffer(b"".join(rows), "<u4"), counts)
        ]


@dataclass(frozen=True)
class _RoundTripCodec(_Encoder):
    def __call__(self, texts: pa.Array) -> list:
        (packed_ids,) = super().__call__(texts)
        return [packed_ids, *_Decoder(self.vocabulary.tokens)(packed_ids)]


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    split_pattern: str = SPLIT_PATTERN,
    replay_bytes: int = MERGE_BATCH_BYTES,
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` (packed little-endian unsigned 32-bit ids) and ``n_tokens``.

    Each merge pass covers ``replay_bytes`` of a partition's text, which bounds memory use and needs no shuffle.
    There are no special tokens. When identical pairs overlap, the leftmost merges first. Null or empty text
    produces no ids. Duplicate rows, extra columns and empty tables follow the package conventions.
    """
    encoder = _Encoder(vocabulary, split_pattern)
    return _with_token_count(
        add_derived_columns(docs, encoder, "token_ids binary", slice_bytes=replay_bytes)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null gives empty bytes; an unknown id raises an error."""
    return add_derived_columns(
        encoded_df,
        _Decoder(vocabulary.tokens),
        "decoded binary",
        F.coalesce("token_ids", F.lit(b"")),
    )


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    split_pattern: str = SPLIT_PATTERN,
    replay_bytes: int = MERGE_BATCH_BYTES,
) -> DataFrame:
    """Run :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    codec = _RoundTripCodec(vocabulary, split_pattern)
    return _with_token_count(
        add_derived_columns(
            docs, codec, "token_ids binary, decoded binary", slice_bytes=replay_bytes
        )
    )
