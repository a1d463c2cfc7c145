"""Directly addressable codes (Brisaboa, Ladra and Navarro 2013): variable-length integers with random access.

Level 1 stores the lowest bits of every value, plus a continuation bitmap marking the values that have more bits.
Level 2 stores the next bits of only those values, and so on. A value's index in the next level is the number of
set bits before its own (its rank), which a directory of cumulative counts provides in constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEVEL_TYPE = "struct<width: int, chunks: binary, continues: binary, ranks: binary>"

_WORDS_PER_RANK = 4
_BITS_PER_RANK = 64 * _WORDS_PER_RANK
_FLAG_OVERHEAD_BITS = 1 + 32 / _BITS_PER_RANK


class Level(NamedTuple):
    """One level of the encoding, stored little-endian. The last level has no bitmap or rank directory.

    ``chunks`` packs ``width`` bits per value and ends with 8 padding bytes. ``continues`` has one bit per value,
    padded to blocks of 256. ``ranks`` has a 32-bit count of the bits set before each block.
    """

    width: int
    chunks: bytes
    continues: bytes = b""
    ranks: bytes = b""


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size, including bitmaps and rank directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                counts[low] * (high - low + _FLAG_OVERHEAD_BITS * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack the chunks. Every 64 chunks fill ``width`` words, so all chunks in a lane share a word and shift."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes() + bytes(8)


def _read_chunks(level: Level, positions: np.ndarray) -> np.ndarray:
    unaligned_words = np.ndarray(
        len(level.chunks) - 7, "<i8", level.chunks, strides=(1,)
    )
    bit_offsets = positions * level.width
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
        (1 << level.width) - 1
    )


def _build_rank_bitmap(flags: np.ndarray) -> tuple[bytes, bytes]:
    words = np.packbits(
        np.pad(flags, (0, -len(flags) % _BITS_PER_RANK)), bitorder="little"
    ).view("<u8")
    block_counts = np.bitwise_count(words).reshape(-1, _WORDS_PER_RANK).sum(axis=1)
    return (
        words.tobytes(),
        (np.cumsum(block_counts) - block_counts).astype("<u4").tobytes(),
    )


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the continuation bits set before each position."""
    blocks, offsets = np.divmod(positions, _BITS_PER_RANK)
    words = np.frombuffer(level.continues, "<u8").reshape(-1, _WORDS_PER_RANK)[blocks]
    prefix_bits = np.clip(
        offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
    ).astype(np.uint64)
    rank_in_block = np.bitwise_count(words << (64 - prefix_bits)).sum(
        axis=1, dtype=np.int64
    )
    return np.frombuffer(level.ranks, "<u4")[blocks] + rank_in_block


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode unsigned 32-bit values as levels. ``widths`` must cover the largest value and defaults to the optimum."""
    *inner_widths, last_width = widths or find_optimal_widths(values)
    levels = []
    for width in inner_widths:
        continues = values >= 1 << width
        levels.append(
            Level(
                width,
                _pack_chunks(values & ((1 << width) - 1), width),
                *_build_rank_bitmap(continues),
            )
        )
        values = values.compress(continues) >> width
    if int(values.max(initial=0)) >> last_width:
        raise ValueError(f"The widths {widths} are too narrow for these values")
    return [*levels, Level(last_width, _pack_chunks(values, last_width))]


def access(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the values at the given positions. Each costs one chunk read and one rank query per level."""
    level, *remaining_levels = levels
    values = _read_chunks(level, positions)
    if remaining_levels:
        continued = np.flatnonzero(
            np.frombuffer(level.continues, np.uint8)[positions >> 3] >> (positions & 7)
            & 1
        )
        values[continued] |= (
            access(remaining_levels, _rank(level, positions[continued])) << level.width
        )
    return values


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` values. Sequential decoding needs no rank queries."""
    level, *remaining_levels = levels
    values = _read_chunks(level, np.arange(count))
    if remaining_levels:
        flags = np.unpackbits(
            np.frombuffer(level.continues, np.uint8), bitorder="little"
        ).view(bool)
        continued = np.flatnonzero(flags)
        values[continued] |= decode(remaining_levels, len(continued)) << level.width
    return values
