"""A wavelet matrix (Claude and Navarro, SPIRE 2012) for counting symbols in any prefix of a sequence without a scan.

Each level stores one bit of every symbol and stably partitions the symbols by that bit, zeros first. After the
last level, equal symbols are contiguous and in their original order, so mapping a position through the levels
gives the number of occurrences before it. All queries are vectorized over arrays.
"""

from collections.abc import Sequence

import numpy as np

from ladderworks.llm.arrays import lengths_to_offsets

_WORD_BITS = 64


class BitVector:
    """A bit vector packed into 64-bit words, with a cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index, bit_offset = np.divmod(ends, _WORD_BITS)
        mask = (np.uint64(1) << bit_offset.astype(np.uint64)) - np.uint64(1)
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletMatrix:
    """A sequence of symbols in [0, `alphabet_size`), stored in two bits per symbol per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = {}
        for shift in reversed(range((alphabet_size - 1).bit_length())):
            bits = (symbols >> shift & 1).astype(bool)
            self._levels[shift] = BitVector(bits)
            symbols = (
                np.concatenate([symbols[~bits], symbols[bits]]) if shift else symbols
            )

    def rank(self, symbols: Sequence[int], ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of `symbols` before each position."""
        positions = np.concatenate([[0], ends]).astype(np.int64)
        mapped_positions = sum(self._follow(symbol, positions) for symbol in symbols)
        return mapped_positions[1:] - mapped_positions[0]

    def select(
        self,
        symbols: Sequence[int],
        ranks: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Binary search between `low` and `high` for the first position whose `rank` is at least each of `ranks`."""
        while (low < high).any():
            middle = (low + high) // 2
            is_reached = self.rank(symbols, middle) >= ranks
            low = np.where(is_reached, low, np.minimum(middle + 1, high))
            high = np.where(is_reached, middle, high)
        return low

    def _follow(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for shift, level in self._levels.items():
            ones = level.rank(positions)
            positions = level.zeros + ones if symbol >> shift & 1 else positions - ones
        return positions
