"""Wu-Manber (1994) multi-pattern search, vectorized across segments of a buffer."""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from offblock.llm.words import first_bytes, sliding_uint64, mix64

_LANE_BYTES = 512
_MAX_SPAN = 64
_MAX_TABLE_BITS = 26


class _SearchTables:
    """The shift table and hash buckets for patterns of similar length.

    Only the first ``span`` bytes of each pattern are indexed. The shift table maps a block of
    bytes to how far a span ending in that block can advance without skipping a match.
    """

    def __init__(self, patterns: list[bytes]):
        self.span = min(_MAX_SPAN, min(map(len, patterns)))
        self.block = min(8, self.span // 2 + 1)
        prefix_windows = sliding_uint64(
            b"".join(pattern[: self.span] for pattern in patterns)
        )
        starts = np.arange(len(patterns)) * self.span
        max_offset = self.span - self.block

        self.bits = min(_MAX_TABLE_BITS, (8 * len(prefix_windows)).bit_length())
        self.shifts = np.full(1 << self.bits, max_offset + 1, np.uint8)
        for offset in range(max_offset + 1):
            self.shifts[self._slots(prefix_windows, starts + offset)] = (
                max_offset - offset
            )

        keys = self._bucket_keys(prefix_windows, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = [patterns[index] for index in order]

    def _slots(self, windows: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        blocks = first_bytes(windows[block_starts], self.block)
        return (mix64(blocks) >> np.uint64(64 - self.bits)).view(np.int64)

    def _bucket_keys(self, windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket spans by suffix hash, then order them by prefix hash."""
        suffix_hash = self._slots(windows, starts + self.span - self.block)
        return suffix_hash << self.bits | self._slots(windows, starts)

    def _stops(self, windows: np.ndarray, buffer_size: int) -> np.ndarray:
        """Return the offsets of zero-shift spans, advancing one cursor per lane in lockstep."""
        scan_end = buffer_size - self.span + 1
        cursors = np.arange(0, scan_end, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, scan_end)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(windows, cursors + (self.span - self.block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def find(self, buffer: bytes, windows: np.ndarray) -> Iterator[tuple[int, bytes]]:
        starts = self._stops(windows, len(buffer))
        keys = self._bucket_keys(windows, starts)
        lows = self.keys.searchsorted(keys)
        highs = self.keys.searchsorted(keys, "right")
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            for pattern in self.patterns[low:high]:
                if buffer.startswith(pattern, start):
                    yield start, pattern


class WuManber:
    """Finds all matches of multiple byte patterns, including overlapping matches.

    The shortest pattern caps the shift distance, so patterns are grouped by similar length and
    each group is searched separately.
    """

    def __init__(self, patterns: Iterable[bytes]):
        length_groups = defaultdict(list)
        for pattern in set(patterns) - {b""}:
            length_groups[min(len(pattern), _MAX_SPAN // 2).bit_length()].append(
                pattern
            )
        self._classes = [_SearchTables(group) for group in length_groups.values()]

    def find(self, buffer: bytes) -> list[tuple[int, bytes]]:
        """Return all matches as sorted ``(start, pattern)`` pairs."""
        windows = sliding_uint64(buffer)
        return sorted(
            match for tables in self._classes for match in tables.find(buffer, windows)
        )
