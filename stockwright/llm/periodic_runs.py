"""Detection of all periodic runs (tandem repeats) in a text, such as looping model output.

A run of period ``q`` contains a dyadic block, between ``q / 4`` and ``q / 2`` wide, that recurs
``q`` words later. Each block is therefore looked up in its adjacent window, and the distances to
its occurrences are the candidate periods. Occurrences within one block width of each other form an
arithmetic progression. Two queries describe a progression of any length, and only a few of its
terms can be periods. Candidates are extended by exact comparison, without hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockwright.llm.frames import map_text_batches, with_struct_fields
from stockwright.llm.occurrences import SuffixIndex
from stockwright.llm.text import (
    run_start_mask,
    expand_group_indices,
    steps,
    split_words,
)

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>,"
    " n_dropped long, collapsed binary"
)


def _iter_occurrence_progressions(
    index: SuffixIndex, blocks: np.ndarray, min_width: int
) -> Iterator[np.ndarray]:
    """Yield arithmetic progressions of the occurrences about two to four widths after each block.

    Blocks of ``min_width`` also include closer occurrences. ``blocks`` has four rows: start, width,
    and the start and end of the suffix array range.

    Each result has five rows: block start, block width, distance to the first occurrence, exclusive
    upper bound on the distance, and step (0 if the progression has a single term).
    """
    starts, widths = blocks[:2]
    lower_bound = starts + np.where(widths == min_width, 1, 2 * widths - 1)
    upper_bound = np.minimum(starts + 4 * widths - 1, index.positions.beyond)
    while len(upper_bound):
        first = index.positions.successors(blocks[2:], lower_bound)
        in_window = first < upper_bound
        blocks = blocks.compress(in_window, axis=1)
        first = first[in_window]
        upper_bound = upper_bound[in_window]
        if not len(upper_bound):
            return
        starts, widths = blocks[:2]
        second = index.positions.successors(blocks[2:], first + 1)
        end = np.minimum(first + widths, upper_bound)
        step = np.where(second < end, second - first, 0)
        yield np.stack([starts, widths, first - starts, end - starts, step])
        lower_bound = np.maximum(second, end)
        has_more = lower_bound < upper_bound
        blocks = blocks.compress(has_more, axis=1)
        lower_bound = lower_bound[has_more]
        upper_bound = upper_bound[has_more]


def _collect_repeated_blocks(index: SuffixIndex, min_width: int) -> np.ndarray:
    """Stack all blocks of at least ``min_width`` into one array to batch wavelet tree traversals."""
    blocks_by_width = (
        np.vstack([starts, np.full_like(starts, width), ranges])
        for width, starts, ranges in index.blocks
        if width >= min_width
    )
    return np.hstack([np.empty((4, 0), np.int32), *blocks_by_width])


def _find_candidate_periods(index: SuffixIndex, progressions: np.ndarray) -> np.ndarray:
    """Return two rows: block starts, and the progression terms that could be a run's period.

    For terms after the first, the block lies in one span whose period is the step, and its
    occurrences lie in another. A match stops at whichever span boundary comes first, unless the
    boundaries align or the spans touch. If they are the same span, the step is a smaller period.
    """
    first_candidates = progressions[[0, 2]]
    start, width, first, upper_bound, step = progressions[:, progressions[4] > 0]
    source_start, source_end = index.extent(start, step)
    target_start, target_end = index.extent(start + first, step)
    last = np.minimum(upper_bound - 1, target_end - width - start)
    last = np.where(source_start == target_start, first, last)

    boundary_shifts = np.stack([target_start - source_start, target_end - source_end])
    in_progression = (
        (first < boundary_shifts)
        & (boundary_shifts <= last)
        & ((boundary_shifts - first) % step == 0)
    )
    aligned_candidates = np.stack(
        [np.broadcast_to(start, boundary_shifts.shape), boundary_shifts]
    )[:, in_progression]

    max_period = np.minimum(
        last, np.minimum(source_end - source_start, target_end - target_start)
    )
    progression_idx, term_idx = expand_group_indices(
        ((max_period - first) // step).clip(0) * (source_end >= target_start)
    )
    crossing_candidates = np.stack(
        [
            start[progression_idx],
            first[progression_idx] + (term_idx + 1) * step[progression_idx],
        ]
    )
    return np.hstack([first_candidates, aligned_candidates, crossing_candidates])


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs (rows of starts, ends and periods) by span, keeping the smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return a sequence's maximal runs as rows of starts, exclusive ends and smallest periods.

    A run spans at least two periods and ``min_length`` symbols. Symbols must be non-negative.
    """
    index = SuffixIndex(np.concatenate([[-1], symbols, [-2]]))
    # At least half of a run recurs one period later, so it must contain a block of this width.
    min_width = 1 << max(((min_length + 1) // 2 + 1).bit_length() - 2, 0)
    blocks = _collect_repeated_blocks(index, min_width)
    run_batches = [np.empty((3, 0), np.int64)]
    for batch_start, batch_end in steps(blocks.shape[1], weight=32):
        for progressions in _iter_occurrence_progressions(
            index, blocks[:, batch_start:batch_end].astype(np.int64), min_width
        ):
            position, period = _find_candidate_periods(index, progressions)
            start, end = index.extent(position, period)
            is_long_enough = end - start >= np.maximum(2 * period, min_length)
            run_batches.append(
                _deduplicate_runs(
                    np.stack([start - 1, end - 1, period])[:, is_long_enough]
                )
            )
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_runs_in_texts(texts: list[bytes], min_words: int) -> tuple:
    words = split_words(texts)
    bounds = words.offsets.to_numpy()
    flat_words = words.values.view(pa.large_binary())
    encoded = flat_words.dictionary_encode()
    # Give each text a disjoint symbol range so that matches cannot cross text boundaries.
    symbol_offsets = np.repeat(
        np.arange(len(texts)) * len(encoded.dictionary), np.diff(bounds)
    )
    start, end, period = find_maximal_runs(
        symbol_offsets + encoded.indices.to_numpy(), min_words
    )

    text_start = bounds[np.searchsorted(bounds, start, side="right") - 1]
    runs = pa.StructArray.from_arrays(
        [start - text_start, end - start, period], _RUN_FIELDS
    )
    coverage_deltas = np.zeros(len(flat_words) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, end, -1)
    kept_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0)
    kept_bounds = np.searchsorted(kept_indices, bounds)
    kept_words = pa.LargeListArray.from_arrays(
        kept_bounds, flat_words.take(kept_indices)
    )
    return (
        np.diff(bounds),
        pa.ListArray.from_arrays(np.searchsorted(start, bounds).astype(np.int32), runs),
        np.diff(bounds - kept_bounds),
        pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())),
    )


def find_periodic_runs(
    docs: DataFrame, min_words: int = 12, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``runs``, the ``collapsed`` text and its removed word count ``n_dropped``.

    Words are split on ASCII whitespace and compared exactly. Each run has a zero-based word offset
    ``start``, a ``length`` and its smallest ``period``. It spans at least two periods and
    ``min_words`` words, and cannot be extended in either direction. All runs are listed, including
    nested and overlapping ones, ordered by start and then period. Collapsing drops the words after
    the first period of every run and joins the remaining words with single spaces.

    Null, empty and blank texts have no words and collapse to an empty string. There is no limit on
    text or period length; memory use is up to 150 bytes per word. Rows are processed independently,
    so duplicate rows get identical results and nulls in other columns pass through. Empty input
    gives empty output, and output columns overwrite input columns of the same name.
    """
    if min_words < 2:
        raise ValueError(f"A run has at least 2 words, not {min_words}")
    result_struct = map_text_batches(
        lambda texts: _find_runs_in_texts(texts, min_words), _RESULT_SCHEMA, text_col
    )
    return with_struct_fields(docs, result_struct).withColumn(
        "collapsed", col("collapsed").cast("string")
    )


def summarize_runs(runs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Summarize ``find_periodic_runs`` output with the run count, longest run and SHA-256 digests.

    Ties for the longest run are broken by smallest start, then period. If there are no runs,
    ``start``, ``length``, ``period`` and ``exponent_milli`` are null. ``runs_sha256`` hashes the
    runs, one per line, and ``collapsed_sha256`` hashes the collapsed text.
    """
    sort_keys = "transform(runs, run -> struct(-run.length AS shortness, run.start, run.period))"
    run_lines = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return runs_df.selectExpr(
        *passthrough_cols,
        "bigint(size(runs)) AS n_runs",
        f"array_min({sort_keys}).start AS start",
        f"-array_min({sort_keys}).shortness AS length",
        f"array_min({sort_keys}).period AS period",
        f"-1000 * array_min({sort_keys}).shortness DIV array_min({sort_keys}).period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )
