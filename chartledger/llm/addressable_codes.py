"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 stores the first chunk of every value, level 1
the second chunk of values that have one, and so on. A level's bitmap holds the continuation bits, and a value's *rank*
(the number of set bits before it) is its index in the next level. Reading one value touches a few bytes per level.

Layout, all little-endian and padded to 8 bytes: the number of levels; each level's chunk width and count; then for
each level its packed chunks and, except for the last level, its bitmap and two-tier rank directory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WORDS_PER_BLOCK = 4
# Overhead per value: one bitmap bit, plus the rank directory's 32 bits per block and 8 bits per word, amortised.
_BITS_PER_FLAG = 1 + 32 / (64 * _WORDS_PER_BLOCK) + 8 / 64


class _Level(NamedTuple):
    width: int
    windows: np.ndarray
    """Overlapping 64-bit windows over the packed chunks, one per byte offset."""
    bitmap: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            (self.windows[bit_offsets >> 3] >> (bit_offsets & 7))
            & ((1 << self.width) - 1)
        ).astype(np.uint32)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap.view(np.uint8)[indices >> 3] >> (indices.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        word_indices = indices >> 6
        preceding_bits = self.bitmap[word_indices] & (
            (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        )
        block_ranks = self.block_ranks[word_indices // _WORDS_PER_BLOCK].astype(
            np.int64
        )
        return (
            block_ranks
            + self.word_ranks[word_indices]
            + np.bitwise_count(preceding_bits)
        )


class AddressableCodes:
    """Reads values directly from an encoded buffer, such as a memory-mapped file, without decoding all of it."""

    def __init__(self, buffer, offset: int = 0):
        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(buffer, dtype, count, offset)
            offset += -(-values.nbytes // 8) * 8
            return values

        shapes = (
            read_section("<i8", 2 * int(read_section("<i8", 1)[0]))
            .reshape(-1, 2)
            .tolist()
        )
        self._count = shapes[0][1]
        self._levels = []
        for depth, (width, count) in enumerate(shapes, start=1):
            packed = read_section("<u8", _packed_word_count(count, width))
            windows = np.ndarray(packed.nbytes - 7, "<i8", packed, strides=1)
            n_words = _bitmap_word_count(count) if depth < len(shapes) else 0
            directory = (
                read_section("<u8", n_words),
                read_section("<u4", n_words // _WORDS_PER_BLOCK),
                read_section("u1", n_words),
            )
            self._levels.append(_Level(width, windows, *directory))

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``, using one rank lookup per value per level."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"there are {self._count} numbers")
        return self._read(0, indices, consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values at ``[start, stop)``. The range is contiguous in every level, so each needs one rank lookup."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"there are {self._count} numbers")
        return self._read(0, np.arange(start, stop), consecutive=True)

    def _read(self, depth: int, indices: np.ndarray, consecutive: bool) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks(indices)
        if depth + 1 < len(self._levels) and len(indices):
            continued = np.flatnonzero(level.goes_on(indices))
            next_indices = (
                level.rank(indices[:1]) + np.arange(len(continued))
                if consecutive
                else level.rank(indices[continued])
            )
            values[continued] |= (
                self._read(depth + 1, next_indices, consecutive) << level.width
            )
        return values


def encode_numbers(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit integers, by default with the chunk widths that minimise encoded size."""
    values = np.asarray(values, np.uint32)
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"chunks of {widths} bits cannot hold {values.max()}")
    header, sections = [len(widths)], []
    for depth, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack(values & np.uint32((1 << width) - 1), width))
        if depth < len(widths):
            high_bits = values >> width
            sections += _build_rank_bitmap(high_bits > 0)
            values = high_bits.compress(high_bits > 0)
    return b"".join(
        part.tobytes() + bytes(-part.nbytes % 8)
        for part in [np.array(header, "<i8"), *sections]
    )


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise total bits, by dynamic programming from the most significant bit down."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_values = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_values * (high - low + _BITS_PER_FLAG * (high < max_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]


def _packed_word_count(count: int, width: int) -> int:
    """Count ``width`` words per 64 chunks, plus one padding word so that the last chunk's window stays in bounds."""
    return -(-count // 64) * width + 1


def _bitmap_word_count(count: int) -> int:
    return -(-count // (64 * _WORDS_PER_BLOCK)) * _WORDS_PER_BLOCK


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * width, 64)
        words[word_index] |= values << shift
        if shift + width > 64:
            words[word_index + 1] |= values >> (64 - shift)
    return np.pad(words.T.ravel(), (0, 1)).astype("<u8", copy=False)


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    """Return the bitmap, the set-bit count before each block, and the set-bit count before each word in its block."""
    bitmap = np.packbits(
        np.pad(flags, (0, 64 * _bitmap_word_count(len(flags)) - len(flags))),
        bitorder="little",
    ).view("<u8")
    popcounts = np.bitwise_count(bitmap).astype(np.int64)
    ranks = (np.cumsum(popcounts) - popcounts).reshape(-1, _WORDS_PER_BLOCK)
    return [
        bitmap,
        ranks[:, 0].astype("<u4"),
        (ranks - ranks[:, :1]).astype("u1").ravel(),
    ]
