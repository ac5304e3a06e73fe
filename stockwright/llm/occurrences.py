"""Internal pattern matching indexes for finding repeated occurrences of a block in a sequence.

Suffixes that start with a given block form a contiguous range of the suffix array. A wavelet tree
over that array answers range successor queries: the smallest position in the range at or above a
lower bound is the block's next occurrence. All operations are vectorised over batches of queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockwright.llm.text import run_start_mask

# Substring ranks ("names") are stored for widths that grow by this factor, trading memory against
# the number of comparisons.
_NAME_RATIO = 8


class WaveletTree:
    """A wavelet tree in the level-wise layout of Claude and Navarro (2012), using two bits per
    value per level. Each level stably partitions zeros before ones, most significant bit first.
    """

    def __init__(self, values: np.ndarray):
        self.beyond = 1 << int(values.max(initial=1)).bit_length()
        self._levels = []
        for bit in reversed(range(self.beyond.bit_length() - 1)):
            is_one = values & (1 << bit) != 0
            words = np.zeros(len(values) // 64 + 1, "<u8")
            words.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(
                is_one, bitorder="little"
            )
            popcounts = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                (1 << bit, words, np.cumsum(popcounts), len(values) - popcounts.sum())
            )
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    @staticmethod
    def _children(level: tuple, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its zero-bit and one-bit child ranges on the next level."""
        _, words, cumulative_ones, num_zeros = level
        word_idx = ranges >> 6
        ones_before = cumulative_ones[word_idx] - np.bitwise_count(
            words[word_idx] >> (ranges & 63).view(np.uint64)
        )
        return ranges - ones_before, num_zeros + ones_before

    def successors(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return each range's smallest value at or above its lower bound, or ``beyond`` if none.

        ``ranges`` has a row of starts and a row of exclusive ends. One traversal follows the bits
        of the bound. Whenever it skips a branch of larger values, a fallback traversal restarts
        there and follows the leftmost path.
        """
        exact_ranges = np.where(lower_bounds < self.beyond, ranges, 0).astype(np.int64)
        fallback_ranges = np.zeros_like(exact_ranges)
        value = np.zeros(len(lower_bounds), np.int64)
        for level in self._levels:
            bit = level[0]
            left, right = self._children(level, fallback_ranges)
            is_left_empty = left[0] == left[1]
            fallback_ranges = np.where(is_left_empty, right, left)
            value = value | is_left_empty * bit

            left, right = self._children(level, exact_ranges)
            is_zero = lower_bounds & bit == 0
            restart = is_zero & (right[0] < right[1])
            fallback_ranges = np.where(restart, right, fallback_ranges)
            value = np.where(restart, lower_bounds & -bit | bit, value)
            exact_ranges = np.where(is_zero, left, right)
        fallback = np.where(fallback_ranges[0] < fallback_ranges[1], value, self.beyond)
        return np.where(exact_ranges[0] < exact_ranges[1], lower_bounds, fallback)


class RepeatedBlocks(NamedTuple):
    """Blocks that start at a multiple of their width and occur more than once in the sequence."""

    width: int
    starts: np.ndarray
    ranges: np.ndarray


class SuffixIndex:
    """A suffix array built by prefix doubling. The first and last symbols must be unique.

    Each round sorts only the suffixes that are still tied. The tied groups are the ranges of the
    dyadic ``blocks`` of that width, and a group's first index is the unique rank of its substring.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = np.argsort(symbols).astype(np.int32)
        self.blocks: list[RepeatedBlocks] = []
        self._names: list[tuple[int, np.ndarray]] = []
        ranks = np.empty_like(self.order)
        slots = np.arange(len(symbols), dtype=np.int32)
        keys = symbols[self.order]
        suffixes = self.order
        width = 1
        while len(slots):
            group_starts = np.flatnonzero(run_start_mask(keys))
            sizes = np.diff(group_starts, append=len(slots)).astype(np.int32)
            range_starts = np.repeat(slots[group_starts], sizes)
            sizes = np.repeat(sizes, sizes)
            ranks[suffixes] = range_starts
            if not self._names or width == self._names[-1][0] * _NAME_RATIO:
                self._names.append((width, ranks.copy()))

            tied = np.flatnonzero(sizes > 1)
            slots = slots[tied]
            suffixes = suffixes[tied]
            range_starts = range_starts[tied]
            sizes = sizes[tied]
            aligned = np.flatnonzero(suffixes & (width - 1) == 0)
            ranges = np.stack(
                [range_starts[aligned], range_starts[aligned] + sizes[aligned]]
            )
            self.blocks.append(RepeatedBlocks(width, suffixes[aligned], ranges))

            keys = range_starts.astype(np.int64) << 32 | ranks[suffixes + width]
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            suffixes = suffixes[sort_order]
            width = 2 * width
            self.order[slots] = suffixes
        self.positions = WaveletTree(self.order)

    def matching(
        self, a: np.ndarray, b: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common prefix length at positions ``a < b``.

        With ``backwards``, return the longest common suffix length just before them instead.
        """
        lengths = np.zeros(len(a), np.int64)
        for width, ranks in reversed(self._names):
            active = np.arange(len(a))
            while len(active):
                offset = -lengths[active] - width if backwards else lengths[active]
                left = a[active] + offset
                right = b[active] + offset
                is_match = ranks.take(left, mode="clip") == ranks.take(
                    right, mode="clip"
                )
                active = active[is_match & (left >= 0)]
                lengths[active] += width
        return lengths

    def extent(
        self, position: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend one period at ``position`` to a maximal periodic span; return its start and end."""
        left_extension = self.matching(position, position + period, backwards=True)
        return position - left_extension, position + period + self.matching(
            position, position + period
        )
