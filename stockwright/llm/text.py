"""Executor-side helpers that convert text blocks to arrays of characters, words and n-gram hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 18
# Texts are never split across blocks, so a block with a very long text is processed in batches.
VALUES_PER_STEP = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Concatenated values of several texts. Text ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split a batch of non-null texts into lists of about 256 kB, keeping each text intact."""
    lengths = pc.binary_length(texts).to_numpy()
    block_starts = np.flatnonzero(
        run_start_mask(counts_to_bounds(lengths)[:-1] // _BLOCK_BYTES)
    )
    for start, end in pairwise([*block_starts, len(texts)]):
        yield texts[start:end].to_pylist()


def counts_to_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its offset within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_bounds(counts)[group_idx]


def steps(length: int, weight: int = 1) -> Iterator[tuple[int, int]]:
    """Return (start, end) batch ranges over ``length`` items, each counted as ``weight`` values."""
    return pairwise([*range(0, length, max(VALUES_PER_STEP // weight, 1)), length])


def iter_group_index_batches(
    counts: np.ndarray, weight: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of ``expand_group_indices`` in bounded batches, regardless of group size."""
    bounds = counts_to_bounds(counts)
    for start, end in steps(bounds[-1], weight):
        first_group, last_group = (
            np.searchsorted(bounds, [start, end - 1], side="right") - 1
        )
        batch_counts = np.diff(bounds[first_group : last_group + 2].clip(start, end))
        group_idx = np.repeat(np.arange(first_group, last_group + 1), batch_counts)
        yield group_idx, np.arange(start, end) - bounds[group_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_strided_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` where item ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(
        data.nbytes - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def hash_ngrams(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at ascending ``offsets`` from each position where all are in bounds."""
    count = max(len(values) - offsets[-1], 0)
    hashes = np.full(count, len(offsets), np.uint64)
    for offset in offsets:
        hashes *= _HASH_MULTIPLIER
        hashes += values[offset : offset + count]
    return mix64(hashes)


def space_delimited_bytes(texts: list[bytes]) -> RaggedArray:
    """Concatenate the texts as bytes, with a space before each text and one after the last."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    return RaggedArray(data, counts_to_bounds([len(text) + 1 for text in texts]))


def space_delimited_code_points(texts: list[bytes]) -> RaggedArray:
    """Like ``space_delimited_bytes``, but return code points. Invalid UTF-8 becomes U+FFFD."""
    decoded = [text.decode(errors="replace") for text in texts]
    codes = np.frombuffer(" ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32)
    return RaggedArray(codes, counts_to_bounds([len(text) + 1 for text in decoded]))


def normalize_code_points(
    texts: list[bytes], keep_char: Callable[[str], bool]
) -> RaggedArray:
    """Return lowercased, space-delimited code points. Those failing ``keep_char`` become spaces."""
    codes, bounds = space_delimited_code_points(texts)
    lookup = np.zeros(max(int(codes.max()), 127) + 1, np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        lookup[code] = ord(chr(code).lower()[0]) if keep_char(chr(code)) else SPACE
    return RaggedArray(lookup[codes], bounds)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: list[bytes]) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pa.array([text.strip() or None for text in texts], pa.large_binary())
    return pc.ascii_split_whitespace(trimmed.view(pa.large_string()))


def hash_words(delimited: RaggedArray, is_delimiter: np.ndarray) -> RaggedArray:
    """Return a 64-bit hash of each word, where a word is a run of non-delimiter values."""
    data = delimited.values.view(np.uint8)
    itemsize = delimited.values.itemsize
    boundaries = (np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1) * itemsize
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    # Read each word in 8-byte chunks; the shift discards any bytes past the end of the word.
    for word_idx, chunk_idx in iter_group_index_batches((ends - starts + 7) // 8):
        offsets = starts[word_idx] + 8 * chunk_idx
        remaining = ends[word_idx] - offsets
        padded = np.concatenate(
            [data[offsets[0] : offsets[-1] + 8], np.zeros(8, np.uint8)]
        )
        chunks = byte_strided_view(padded, "<u8")[offsets - offsets[0]]
        chunks <<= (8 * (8 - remaining).clip(0)).astype(np.uint64)
        chunks = mix64(chunks + remaining.astype(np.uint64) * _HASH_MULTIPLIER)
        hashes[word_idx[0] : word_idx[-1] + 1] += np.add.reduceat(
            chunks, np.flatnonzero(run_start_mask(word_idx))
        )
    return RaggedArray(hashes, np.searchsorted(starts, delimited.bounds * itemsize))


def hash_word_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each word n-gram, without crossing text boundaries."""
    counts = (words.counts - n + 1).clip(0)
    ngrams = RaggedArray(np.empty(counts.sum(), np.uint64), counts_to_bounds(counts))
    for text_idx, offsets in iter_group_index_batches(counts):
        starts = words.bounds[text_idx] + offsets
        hashes = hash_ngrams(words.values[starts[0] : starts[-1] + n], range(n))
        ngrams.values[ngrams.bounds[text_idx] + offsets] = hashes[starts - starts[0]]
    return ngrams
