"""An FM-index over integer symbols, storing the Burrows-Wheeler transform in a wavelet tree.

The index stores neither the text nor its suffix array. All operations are vectorized over queries.
"""

import numpy as np

from offblock.llm.tasks import sizes_to_offsets

_ONE = np.uint64(1)


class _BitVector:
    """A packed bit vector with a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.uint32)

    def rank(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bit value before the corresponding position."""
        word_idx = positions >> 6
        prefix_mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        ones = self._ones[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )
        return np.where(bits, ones, positions - ones)


class WaveletTree:
    """A level-wise wavelet tree: one bit vector per symbol bit, concatenating that level's nodes.

    Each node holds the symbols that share the same higher-order bits, in their original order.
    """

    def __init__(self, symbols: np.ndarray):
        depth = int(symbols.max(initial=1)).bit_length()
        self.alphabet = 1 << depth
        symbol_offsets = sizes_to_offsets(np.bincount(symbols, minlength=self.alphabet))
        positions = np.arange(len(symbols))
        self._levels: list[tuple[int, _BitVector, np.ndarray]] = []
        for shift in reversed(range(depth)):
            bits = (symbols >> shift & 1).astype(bool)
            vector = _BitVector(bits)
            child = np.arange(self.alphabet >> shift)
            parent_starts = symbol_offsets[(child & ~1) << shift]
            bases = symbol_offsets[child << shift] - vector.rank(
                child & 1, parent_starts
            )
            self._levels.append((shift, vector, bases))
            ones = np.cumsum(bits) - bits
            next_level = np.empty_like(symbols)
            next_level[
                bases[symbols >> shift] + np.where(bits, ones, positions - ones)
            ] = symbols
            symbols = next_level

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        for shift, vector, bases in self._levels:
            child = symbols >> shift
            positions = bases[child] + vector.rank(child & 1, positions)
        return positions


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation offsets sorted by their first ``depth`` symbols, using prefix doubling."""
    ranks, width = text, 1
    while True:
        pairs = ranks * (ranks.max() + 1) + np.roll(ranks, -width)
        order, width = np.argsort(pairs), 2 * width
        differs = np.diff(pairs[order]) != 0
        if width >= depth or differs.all():
            return order
        ranks = np.empty_like(order)
        ranks[order] = sizes_to_offsets(differs)


class FMIndex:
    """Counts patterns of up to ``max_length`` symbols in a text that ends with a separator."""

    def __init__(self, text: np.ndarray, max_length: int):
        text = text.astype(np.int64)
        self._size = len(text)
        self._max_length = max_length
        self._transform = WaveletTree(text[_sorted_rotations(text, max_length) - 1])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest suffix of each ``query[:end]`` that occurs at least ``min_count`` times.

        Returns its length, capped at ``max_length``, and its first row in the index, which is the
        same for identical matches. Backward search extends all suffixes one symbol at a time.
        """
        lengths, first_rows = np.zeros((2, len(ends)), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, self._max_length + 1):
            positions = ends[active] - length
            is_valid = (positions >= 0) & (query[positions] < self._transform.alphabet)
            symbols = np.where(is_valid, query[positions], 0)
            intervals = self._transform.sorted_position(symbols, intervals)
            is_match = is_valid & (intervals[1] - intervals[0] >= min_count)
            active = active[is_match]
            intervals = np.compress(is_match, intervals, axis=1)
            lengths[active], first_rows[active] = length, intervals[0]
        return lengths, first_rows
