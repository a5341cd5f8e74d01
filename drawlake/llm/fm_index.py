"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000) with vectorized phrase search."""

from __future__ import annotations

import numpy as np

from drawlake.llm.arrays import lengths_to_offsets


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before_word = lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - int(self._ones_before_word[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A wavelet tree stored as a wavelet matrix: one bit vector per level, with the zero branches first.

    It branches on the least significant bit first, so the leaves are sorted by symbol. Traversing from a position to
    its leaf therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: for each symbol, count all smaller symbols plus equal ones before its position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            goes_right = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.ones_before(positions)
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied, which quickly become a small fraction in natural text.
    """
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied, prefix_len = order.copy(), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + prefix_len, mode="clip")
        by_key = np.argsort(keys)
        keys, order[tied] = keys[by_key], suffixes[by_key]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_len = 2 * prefix_len
    return order


class FMIndex:
    """A phrase search index over non-negative `symbols`. The last symbol must be unique.

    Stores the Burrows-Wheeler transform as a wavelet tree and samples the suffix array every `sample_rate` positions
    of the input.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        order = suffix_array(symbols)
        is_sampled = order % sample_rate == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[order - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = order.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows that start with each phrase `symbols[start:stop]`.

        Uses backward search and stops early for a phrase once its range is empty.
        """
        ranges = np.zeros((2, len(starts)), np.int64)
        ranges[1] = self._size
        active, step = np.flatnonzero(starts < stops), 1
        while len(active):
            ranges[:, active] = lo, hi = self._preceding.sorted_place(
                ranges[:, active], symbols[stops[active] - step]
            )
            active = active[(lo < hi) & (stops[active] - step > starts[active])]
            step = step + 1
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping back to the nearest sampled position."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._is_sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._is_sampled.ones_before(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            steps = steps + 1
        return positions
