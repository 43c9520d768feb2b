"""Suffix array for one text shard, with vectorized binary search over many phrases.

A *slot* is an index into the suffix array. A half-open *range* ``(low, high)`` covers the slots
whose suffixes start with a given phrase, and is empty if the phrase does not occur. One binary
search combines two phrases' ranges into the range of their concatenation, so matching ``n`` words
takes about ``log n`` searches.
"""

import numpy as np

from tillstream.llm.text import lengths_to_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Symbols must be non-negative, and the last one must be unique. Uses prefix doubling (Larsson
    and Sadakane, 2007), where each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_slots = np.arange(size)
    rank = np.append(lengths_to_offsets(np.bincount(symbols))[symbols], 0)
    step = 1
    while len(tied_slots):
        positions = suffix_array[tied_slots]
        keys = rank[positions] * size + rank[positions + step]
        sort_order = np.argsort(keys)
        suffix_array[tied_slots] = positions = positions[sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[positions] = np.maximum.accumulate(tied_slots * is_group_start[:-1])
        tied_slots = tied_slots[~(is_group_start[:-1] & is_group_start[1:])]
        step *= 2
    return suffix_array


class SuffixIndex:
    """A suffix array (``suffixes``, slot to position) and its inverse (``slot_of``)."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.suffixes = build_suffix_array(symbols)
        self.slot_of = np.empty_like(self.suffixes)
        self.slot_of[self.suffixes] = np.arange(len(symbols))
        self.first_slots = np.int32(lengths_to_offsets(np.bincount(symbols)))

    def search(
        self, query: np.ndarray, min_lengths: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Match up to ``max_lengths`` symbols of each suffix of ``query``; -1 never matches.

        Returns a row ``(start, low, high, slot, length)`` for each suffix that matches at least
        ``min_lengths`` symbols. ``(low, high)`` is the range of the minimum-length match, while
        ``slot`` and ``length`` identify one occurrence of the longest match.
        """
        ranges_by_level = self._phrases(query, max_lengths)
        length_bound = 1 << sum(map(_is_nonempty_range, ranges_by_level))
        starts = np.flatnonzero(
            (min_lengths <= max_lengths) & (min_lengths < length_bound)
        )
        lengths, ranges = self._longest(ranges_by_level, starts, min_lengths[starts])
        meets_min_length = lengths == min_lengths[starts]
        starts = starts[meets_min_length]
        ranges = ranges[meets_min_length]
        lengths, longest_ranges = self._longest(
            ranges_by_level, starts, max_lengths[starts]
        )
        return np.column_stack([starts, ranges, longest_ranges[:, 0], lengths])

    def common_prefixes(self, ranges: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length between each slot and the previous one.

        An entry is 0 unless one of ``ranges`` contains both slots. Suffixes are visited in text
        order, so the end of the common prefix never moves backwards (Kasai et al., 2001).
        """
        size = len(self.symbols)
        start_counts, end_counts = (
            np.bincount(bounds, minlength=size + 1) for bounds in (ranges + [1, 0]).T
        )
        positions = np.sort(
            self.suffixes[np.flatnonzero(np.cumsum(start_counts - end_counts))]
        )
        offsets = self.suffixes[self.slot_of[positions] - 1] - positions
        symbols = memoryview(self.symbols)
        end = 0
        ends = []
        for position, offset in zip(positions.tolist(), offsets.tolist()):
            end = max(end, position)
            while symbols[end] == symbols[end + offset]:
                end += 1
            ends.append(end)
        lcp = np.zeros(size, np.int32)
        lcp[self.slot_of[positions]] = np.int64(ends) - positions
        return lcp

    def _phrases(self, query: np.ndarray, max_lengths: np.ndarray) -> list[np.ndarray]:
        """Return ranges for phrases of length 1, 2, 4, ... at each position, until none match."""
        ranges = self.first_slots[query[:, None] + [0, 1]] * (query >= 0)[:, None]
        ranges_by_level = []
        while _is_nonempty_range(ranges).any():
            length = 1 << len(ranges_by_level)
            ranges_by_level.append(ranges)
            starts = np.flatnonzero(
                _is_nonempty_range(ranges) & (max_lengths >= 2 * length)
            )
            next_ranges = self._join(
                ranges[starts], np.full_like(starts, length), ranges[starts + length]
            )
            ranges = np.zeros_like(ranges)
            ranges[starts] = next_ranges
        return ranges_by_level

    def _longest(
        self,
        ranges_by_level: list[np.ndarray],
        starts: np.ndarray,
        max_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and range of the longest match at each start, using binary lifting."""
        lengths = np.zeros_like(starts)
        ranges = np.tile([0, len(self.symbols)], (len(starts), 1))
        for level in reversed(range(len(ranges_by_level))):
            rows = np.flatnonzero(lengths + (1 << level) <= max_lengths)
            next_ranges = ranges_by_level[level][starts[rows] + lengths[rows]]
            extended_ranges = self._join(ranges[rows], lengths[rows], next_ranges)
            is_match = _is_nonempty_range(extended_ranges)
            ranges[rows[is_match]] = extended_ranges[is_match]
            lengths[rows[is_match]] += 1 << level
        return lengths, ranges

    def _join(
        self, left_ranges: np.ndarray, lengths: np.ndarray, right_ranges: np.ndarray
    ) -> np.ndarray:
        """Return ranges for the left phrases, of size ``lengths``, followed by the right phrases."""
        low, high = np.int64(
            left_ranges * _is_nonempty_range(right_ranges)[:, None]
        ).T.repeat(2, axis=1)
        lengths = lengths.repeat(2)
        targets = right_ranges.ravel()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = (
                self.slot_of[self.suffixes[middle] + lengths[active]] < targets[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low.reshape(-1, 2)


def _is_nonempty_range(ranges: np.ndarray) -> np.ndarray:
    return ranges[:, 0] < ranges[:, 1]
