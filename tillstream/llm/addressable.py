"""Directly addressable codes (Brisaboa, Ladra and Navarro): variable-length codes with random access.

Each id is replaced by its frequency rank, and that value is split into chunks, least significant bits first.
Level 0 holds the first chunk of every value, level 1 the second chunk of those that need one, and so on. A bitmap
per level marks which values continue, and the count of set bits before a value is its index in the next level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

_LEVEL_SCHEMA = (
    "struct<width: int, count: long, chunks: binary, more: binary, ranks: binary>"
)
CODE_SCHEMA = f"struct<symbols: binary, levels: array<{_LEVEL_SCHEMA}>>"

# The chunk width of each level in bits. Each divides a byte evenly, and together they total 32 bits.
_WIDTHS = (8, 2, 2, 4, 8, 8)
_WORD_BITS = 64
_BLOCK_WORDS = 4


@dataclass(frozen=True)
class Level:
    """One level: ``count`` packed ``chunks``, the continuation bitmap ``more`` and its rank directory (little-endian).

    ``ranks`` stores, for each 256-bit block of the bitmap, a 32-bit count of the set bits before that block.
    """

    width: int
    count: int
    chunks: bytes
    more: bytes
    ranks: bytes

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> Level:
        lanes = _pad_and_reshape((values & (2**width - 1)).astype(np.uint8), 8 // width)
        chunks = sum(lanes[:, lane] << (lane * width) for lane in range(8 // width))
        continuation_bitmap = np.packbits(
            _pad_and_reshape(values >= 2**width, _BLOCK_WORDS * _WORD_BITS),
            axis=1,
            bitorder="little",
        )
        block_popcounts = np.bitwise_count(continuation_bitmap.view("<u8")).sum(axis=1)
        ranks = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
        return cls(
            width,
            len(values),
            chunks.tobytes(),
            continuation_bitmap.tobytes(),
            ranks.tobytes(),
        )

    def chunks_at(self, places: np.ndarray) -> np.ndarray:
        return _read_bit_fields(self.chunks, self.width, places)

    def continues_at(self, places: np.ndarray) -> np.ndarray:
        return _read_bit_fields(self.more, 1, places).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Count the set bits before each index in ``places``, using one rank directory entry and one bitmap block."""
        block, bit_offset = np.divmod(places, _BLOCK_WORDS * _WORD_BITS)
        words = np.frombuffer(self.more, "<u8").reshape(-1, _BLOCK_WORDS)[block]
        prefix_bits = np.clip(
            bit_offset[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS), 0, _WORD_BITS
        )
        rank_in_block = np.bitwise_count(
            words << (_WORD_BITS - prefix_bits).astype(np.uint64)
        ).sum(axis=1, dtype=np.int64)
        return np.frombuffer(self.ranks, "<u4")[block] + rank_in_block

    def all_chunks(self) -> np.ndarray:
        packed = np.frombuffer(self.chunks, np.uint8)
        lanes = [
            (packed >> shift) & (2**self.width - 1) for shift in range(0, 8, self.width)
        ]
        return np.stack(lanes, axis=1).ravel()[: self.count].astype(np.uint32)

    def all_continuing(self) -> np.ndarray:
        return np.flatnonzero(
            np.unpackbits(np.frombuffer(self.more, np.uint8), bitorder="little").view(
                bool
            )
        )


@dataclass(frozen=True)
class AddressableCode:
    """An encoded sequence of token ids. ``symbols`` lists the distinct ids as 32-bit integers, most frequent first."""

    symbols: bytes
    levels: Sequence[Level]

    @classmethod
    def of(cls, ids: np.ndarray) -> AddressableCode:
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        symbols = distinct_ids[np.argsort(-counts[distinct_ids], kind="stable")]
        frequency_ranks = np.zeros(len(counts), np.uint32)
        frequency_ranks[symbols] = np.arange(len(symbols))
        values, levels = frequency_ranks[ids], []
        for width in _WIDTHS:
            if len(values):
                levels.append(Level.of(values, width))
                values = values[levels[-1].all_continuing()] >> width
        return cls(symbols.astype("<u4").tobytes(), levels)

    @classmethod
    def from_stored(cls, record: Mapping) -> AddressableCode:
        """Deserialize a record that follows ``CODE_SCHEMA``."""
        return cls(record["symbols"], [Level(**level) for level in record["levels"]])

    def at(self, places: Sequence[int]) -> np.ndarray:
        """Decode only the ids at the indices in ``places``."""
        places = np.asarray(places, np.int64)
        values = np.zeros(len(places), np.int64)
        pending_indices = np.arange(len(places))
        shift = 0
        for level in self.levels:
            values[pending_indices] |= level.chunks_at(places) << shift
            has_next_chunk = level.continues_at(places)
            places = level.rank(places[has_next_chunk])
            pending_indices = pending_indices[has_next_chunk]
            shift = shift + level.width
        return np.frombuffer(self.symbols, "<u4")[values]

    def decode(self) -> np.ndarray:
        """Decode all ids. Sequential decoding needs no rank lookups."""
        values = np.zeros(0, np.uint32)
        for level in reversed(self.levels):
            high_bits, values = values, level.all_chunks()
            values[level.all_continuing()] |= high_bits << level.width
        return np.frombuffer(self.symbols, "<u4")[values]


def _pad_and_reshape(values: np.ndarray, length: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % length)).reshape(-1, length)


def _read_bit_fields(packed: bytes, width: int, places: np.ndarray) -> np.ndarray:
    byte_index, shift = np.divmod(places * width, 8)
    return (np.frombuffer(packed, np.uint8)[byte_index] >> shift) & (2**width - 1)
