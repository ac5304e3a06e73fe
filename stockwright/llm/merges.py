"""Vectorized byte-pair encoding (BPE) merges over flat arrays of words.

The merge order matches a priority queue implementation: the best-ranked adjacent pair goes first,
with ties broken leftmost first. Each iteration finds that pair in every word with a segmented
minimum, merges them all at once, and compacts the arrays. Words with no mergeable pairs left are
removed from the active set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from stockwright.llm.text import (
    RaggedArray,
    counts_to_bounds,
    run_start_mask,
    expand_group_indices,
    steps,
)

# A word takes up to one iteration per symbol, so longer words are merged in overlapping windows.
WINDOW_SIZE = 96
_STRIDE = 72
_WINDOW_CACHE_SIZE = 4096
_NO_PIECE = -1
_MAX_RANK = 1 << 62
_POSITION_BITS = 32


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules, mapping each pair of pieces to its merged piece and rank.

    The last entries of ``joined`` and ``ranks`` are sentinels for pairs that cannot be merged.
    """

    pairs: pd.Index
    joined: np.ndarray
    ranks: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, vocab: Mapping[str, int], scores: np.ndarray) -> MergeTable:
        """Build a rule for each pair that concatenates to a piece, ranked by descending score."""
        merges = {
            vocab[piece[:split]] * len(scores) + vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        ranks = (
            np.unique(-scores, return_inverse=True)[1].astype(np.int64)
            << _POSITION_BITS
        )
        widths = np.ones(len(scores), np.int64)
        widths[list(vocab.values())] = list(map(len, vocab))
        merged_ids = np.array([*merges.values(), _NO_PIECE], np.int32)
        return cls(
            pd.Index(list(merges), np.int64),
            merged_ids,
            np.append(ranks, _MAX_RANK),
            widths,
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.joined[
            self.pairs.get_indexer(left.astype(np.int64) * len(self.widths) + right)
        ]

    def merge_words(self, words: RaggedArray) -> np.ndarray:
        """Apply BPE to non-empty words and return the piece id starting at each position, or -1."""
        pieces = np.full(len(words.values), _NO_PIECE, np.int32)
        symbols = words.values.copy()
        original_idx = np.arange(len(pieces), dtype=np.int32)
        positions = original_idx.astype(np.int64)
        starts = words.bounds[:-1]
        counts = words.counts
        candidates = self._join(symbols, np.roll(symbols, -1))
        candidates[starts + counts - 1] = _NO_PIECE

        while len(starts):
            best_keys = np.minimum.reduceat(
                self.ranks[candidates] | positions[: len(candidates)], starts
            )
            has_merge = best_keys < _MAX_RANK
            merge_idx = best_keys[has_merge] & ((1 << _POSITION_BITS) - 1)
            symbols[merge_idx] = candidates[merge_idx]

            is_active = np.repeat(has_merge, counts)
            finished_idx = np.flatnonzero(~is_active)
            pieces[original_idx[finished_idx]] = symbols[finished_idx]
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            candidates = candidates[active_idx]
            original_idx = original_idx[active_idx]
            merge_offsets = merge_idx - starts[has_merge]
            counts = counts[has_merge] - 1
            starts = np.cumsum(counts) - counts

            # Only the pairs on either side of a merged piece need to be recomputed.
            merge_idx = starts + merge_offsets
            candidates[merge_idx] = _NO_PIECE
            stale_idx = np.append(
                merge_idx[merge_offsets > 0] - 1, merge_idx[merge_offsets < counts - 1]
            )
            candidates[stale_idx] = self._join(
                symbols[stale_idx], symbols[stale_idx + 1]
            )
        return pieces

    def merge_each_once(self, words: RaggedArray) -> np.ndarray:
        """Run ``merge_words`` on deduplicated words and map the results back to all occurrences."""
        counts = words.counts
        byte_offsets = words.bounds * words.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(words.values)]
        word_bytes = pa.Array.from_buffers(pa.large_binary(), len(counts), buffers)
        # Ids are assigned in order of appearance, so a first occurrence raises the running maximum.
        word_ids = word_bytes.dictionary_encode().indices.to_numpy()
        is_first = run_start_mask(np.maximum.accumulate(word_ids))
        unique_words = RaggedArray(
            words.values[np.repeat(is_first, counts)],
            counts_to_bounds(counts[is_first]),
        )
        shifts = np.repeat(unique_words.bounds[word_ids] - words.bounds[:-1], counts)
        return self.merge_words(unique_words)[np.arange(len(shifts)) + shifts]

    def merge_long_word(self, symbols: np.ndarray) -> np.ndarray:
        """Compute ``merge_words`` for a single word of any length in linear time.

        A piece sequence is a word's encoding if and only if every adjacent pair is unchanged when
        re-encoded in isolation. Two windows' encodings can therefore be spliced wherever they have
        the same piece at the same position. If there is no such piece, as in a long run of one
        character, the later window is re-encoded from progressively earlier piece boundaries of
        the previous window until the two agree.
        """
        pieces = np.full(len(symbols), _NO_PIECE, np.int32)

        @lru_cache(_WINDOW_CACHE_SIZE)
        def merge_window(window: bytes) -> np.ndarray:
            word = np.frombuffer(window, np.int32)
            return self.merge_words(RaggedArray(word, np.array([0, len(word)])))

        def try_splice(start: int, window: np.ndarray) -> bool:
            end = start + len(window)
            matching_idx = np.flatnonzero(
                (pieces[start:end] == window) & (window != _NO_PIECE)
            )
            if start and not len(matching_idx):
                return False
            splice_offset = matching_idx[0] if start else 0
            pieces[start + splice_offset : end] = window[splice_offset:]
            return True

        starts = np.arange(0, max(len(symbols) - WINDOW_SIZE, 0) + _STRIDE, _STRIDE)
        for batch_start, batch_end in steps(len(starts), weight=WINDOW_SIZE):
            window_starts = starts[batch_start:batch_end]
            lengths = np.minimum(len(symbols) - window_starts, WINDOW_SIZE)
            window_idx, offsets = expand_group_indices(lengths)
            windows = RaggedArray(
                symbols[window_starts[window_idx] + offsets], counts_to_bounds(lengths)
            )
            merged_windows = RaggedArray(self.merge_words(windows), windows.bounds)
            for start, window in zip(window_starts.tolist(), merged_windows.rows()):
                end, backtrack_step = start + len(window), 1
                while not try_splice(start, window):
                    start, backtrack_step = (
                        max(start - backtrack_step, 0),
                        2 * backtrack_step,
                    )
                    while pieces[start] == _NO_PIECE:
                        start -= 1
                    window = merge_window(symbols[start:end].tobytes())
        return pieces
