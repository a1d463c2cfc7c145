"""Dictionary-encode a batch of texts as flat word arrays, so Python processes each distinct word only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``; text ``t`` has ``counts[t]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
        ngram_hashes = hash_windows(self.hashes(), ngram_size)
        starts = np.flatnonzero(
            self.owners[: len(ngram_hashes)] == self.owners[ngram_size - 1 :]
        )
        keys = ngram_hashes[starts] + self.owners[starts].astype(np.uint64)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.zeros(len(self.codes), bool)
        is_repeated[
            starts[np.bincount(codes)[codes] > 1, None] + np.arange(ngram_size)
        ] = True
        return is_repeated


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    encoded = word_lists.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        text_indices,
        counts,
    )


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, _PUNCTUATION))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string."""
    return as_list(strings.cast(pa.large_binary()))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of hashes, or an empty array if no full window fits."""
    n_windows = max(0, len(hashes) - window_size + 1)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_uint32_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split flat IDs into rows by ``counts`` and pack each row as little-endian unsigned 32-bit integers."""
    offsets = pa.array(4 * counts_to_offsets(counts), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(ids.astype("<u4"))]
    )


def decode_tokens(
    lookup_table: pa.BinaryArray, codes: np.ndarray, counts: np.ndarray
) -> pa.BinaryArray:
    """Split flat codes into rows by ``counts`` and concatenate each row's entries from ``lookup_table``."""
    return pc.binary_join(to_list_array(lookup_table.take(codes), counts), b"")
