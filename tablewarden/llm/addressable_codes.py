"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of
every value, level 1 the second chunk of those that need one, and so on. Each level has a bitmap of
continuation bits, and the number of set bits before a value is its index in the next level. A rank
directory gives that number in constant time, so random access reads a few words per level and
decodes no other values.
"""

import functools
from dataclasses import dataclass

import numpy as np

WORD = np.dtype("<u8")

# Number of bitmap words per rank directory entry.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @staticmethod
    def sizes(width: int, count: int, is_last: bool) -> list[int]:
        """Return the sizes of the chunks, bitmap and rank directory, in words."""
        num_blocks = 0 if is_last else -(-count // _BLOCK_BITS)
        return [-(-count // 64) * width, num_blocks * _BLOCK_WORDS, num_blocks]

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(indices * self.width, 64)
        shift = shift.astype(WORD)
        high_bits = (
            self.chunks[np.minimum(word + 1, len(self.chunks) - 1)] << 1 << (63 - shift)
        )
        return (self.chunks[word] >> shift | high_bits) & (2**self.width - 1)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices // 64] >> (indices % 64).astype(WORD) & 1).astype(
            bool
        )

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        block, bit_offset = np.divmod(indices, _BLOCK_BITS)
        popcounts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block])
        word_rank = (
            popcounts * (np.arange(_BLOCK_WORDS) < bit_offset[:, None] // 64)
        ).sum(axis=1)
        low_bits = self.bitmap[indices // 64] << 1 << (63 - indices % 64).astype(WORD)
        return (self.directory[block] + word_rank + np.bitwise_count(low_bits)).astype(
            np.int64
        )


@dataclass(frozen=True)
class AddressableCodes:
    levels: tuple[Level, ...]

    @classmethod
    def encode(cls, values: np.ndarray) -> "AddressableCodes":
        """Encode the values using the chunk widths that minimize the encoded size."""
        *widths, last_width = _optimal_bit_widths(values)
        levels = []
        for width in widths:
            has_next = np.zeros(-(-len(values) // _BLOCK_BITS) * _BLOCK_BITS, bool)
            has_next[: len(values)] = values >= 2**width
            bitmap = np.packbits(has_next, bitorder="little").view(WORD)
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=WORD)
            )
            chunks = _pack(values & (2**width - 1), width)
            levels.append(
                Level(
                    width, len(values), chunks, bitmap, popcounts.cumsum() - popcounts
                )
            )
            values = values.compress(has_next[: len(values)]) >> width
        empty = np.empty(0, WORD)
        last_level = Level(
            last_width, len(values), _pack(values, last_width), empty, empty
        )
        return cls((*levels, last_level))

    @classmethod
    def from_words(cls, words: np.ndarray) -> "AddressableCodes":
        """Return a zero-copy view of the output of `to_words`, which may be memory-mapped."""
        num_levels = int(words[0])
        offset, levels = 1 + 2 * num_levels, []
        for width, count in words[1:offset].reshape(num_levels, 2).tolist():
            ends = np.cumsum(
                Level.sizes(width, count, is_last=len(levels) == num_levels - 1)
            )
            levels.append(Level(width, count, *np.split(words[offset:], ends)[:3]))
            offset += ends[-1]
        return cls(tuple(levels))

    def to_words(self) -> np.ndarray:
        """Serialize the number of levels, their widths and counts, then each level's arrays."""
        header = [
            len(self.levels),
            *(n for lv in self.levels for n in (lv.width, lv.count)),
        ]
        arrays = (
            part for lv in self.levels for part in (lv.chunks, lv.bitmap, lv.directory)
        )
        return np.concatenate([np.array(header, WORD), *arrays])

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"Places must lie between 0 and {len(self) - 1}")
        values = np.zeros(len(indices), WORD)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self.levels[-1]:
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.width
        return values.astype("<u4")

    def decode(self) -> np.ndarray:
        """Decode all values sequentially, which needs no rank queries."""
        *lower_levels, last_level = self.levels
        values = _unpack(last_level)
        for level in reversed(lower_levels):
            has_next = np.unpackbits(
                level.bitmap.view(np.uint8), bitorder="little"
            ).view(bool)
            high_bits, values = values, _unpack(level)
            values[np.flatnonzero(has_next)] |= high_bits << level.width
        return values


def _optimal_bit_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize total size, by dynamic programming over bit positions."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]
    flag_bits = 1 + 1 / _BLOCK_WORDS

    @functools.cache
    def find_best_split(bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(counts_by_bit[bit] * (max_bits - bit), (max_bits - bit,))]
        for width in range(1, max_bits - bit):
            cost, widths = find_best_split(bit + width)
            candidates.append(
                (counts_by_bit[bit] * (width + flag_bits) + cost, (width, *widths))
            )
        return min(candidates)

    return find_best_split(0)[1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the chunks. Groups of 64 are word-aligned, so each of the 64 lanes is vectorized."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T.astype(WORD, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), WORD)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 64)
        words[word] |= values << shift
        if shift + width > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.ravel()


def _unpack(level: Level) -> np.ndarray:
    words = level.chunks.reshape(-1, level.width).T.copy()
    lanes = np.empty((64, words.shape[1]), "<u4")
    for lane in range(64):
        word, shift = divmod(lane * level.width, 64)
        values = words[word] >> shift
        if shift + level.width > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & (2**level.width - 1)
    return lanes.T.ravel()[: level.count]
