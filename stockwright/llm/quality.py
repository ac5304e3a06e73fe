"""Document quality filtering based on word counts, repetition and compression ratios.

The compression ratio of prose falls in a narrow band that depends on its length. Lower ratios
indicate repetitive text, and higher ones indicate encoded data or noise. Each document is
compressed with Zstandard both in full and in fixed-size chunks, which catches low-quality sections
that the overall ratio would average out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from stockwright.llm.frames import pack, map_text_batches, unpack, with_struct_fields
from stockwright.llm.text import (
    RaggedArray,
    counts_to_bounds,
    run_start_mask,
    is_ascii_whitespace,
    mix64,
    space_delimited_bytes,
    hash_word_ngrams,
    hash_words,
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_METRIC_TYPES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "compression_ratio": "double",
    "min_ratio": "double",
    "max_ratio": "double",
    "repetitive_share": "double",
    "incompressible_share": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``bands`` lists (size in bytes, min ratio, max ratio) in order of size, where the ratio is
    compressed over original size. Thresholds between sizes are interpolated on a logarithmic scale.
    The defaults suit alphabetic scripts. ``max_bad_share`` is the maximum fraction of bytes in
    out-of-band chunks, checked separately for chunks below and above the band.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.40, 1.30),
        (256, 0.36, 0.95),
        (1024, 0.30, 0.74),
        (4096, 0.24, 0.68),
        (65536, 0.15, 0.62),
    )
    chunk_bytes: int = 1024
    max_bad_share: float = 0.3
    level: int = 3


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _find_duplicate_positions(keys: np.ndarray) -> np.ndarray:
    """Return the positions of all values that occur more than once."""
    order = np.argsort(keys)
    equals_previous = ~run_start_mask(keys[order])
    return order[equals_previous | np.roll(equals_previous, -1)]


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngrams = hash_word_ngrams(words, _REPEAT_WINDOW)
    salts = mix64(np.arange(len(ngrams.counts), dtype=np.uint64))
    starts = _find_duplicate_positions(np.repeat(salts, ngrams.counts) + ngrams.values)
    starts += (words.bounds - ngrams.bounds)[ngrams.owners(starts)]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return words.where(is_covered).counts


def _compute_text_counts(texts: list[bytes]) -> tuple:
    text_bytes = space_delimited_bytes(texts)
    is_whitespace = is_ascii_whitespace(text_bytes.values)
    words = hash_words(text_bytes, is_whitespace)
    is_continuation_byte = (text_bytes.values & 0xC0) == 0x80
    return (
        words.counts,
        text_bytes.counts
        - text_bytes.where(is_whitespace | is_continuation_byte).counts,
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    )


def _compute_compression_ratios(
    texts: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return each text's size, compression ratio, and the min and max ratio allowed for its size."""
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    sizes = np.array([len(text) for text in texts])
    ratios = [
        len(compressor.compress(text)) / len(text) if text else 1.0 for text in texts
    ]
    band_sizes, *thresholds = zip(*rules.bands)
    min_ratios, max_ratios = (
        np.interp(np.log1p(sizes), np.log1p(band_sizes), threshold)
        for threshold in thresholds
    )
    return sizes, np.array(ratios), min_ratios, max_ratios


def _compute_compression_metrics(texts: list[bytes], rules: QualityRules) -> tuple:
    sizes, *doc_metrics = _compute_compression_ratios(texts, rules)
    chunk_bytes = rules.chunk_bytes
    chunk_starts = [range(0, max(len(text), 1), chunk_bytes) for text in texts]
    chunks = [
        text[start : start + chunk_bytes]
        for text, starts in zip(texts, chunk_starts)
        for start in starts
    ]
    chunk_sizes, ratios, min_ratios, max_ratios = _compute_compression_ratios(
        chunks, rules
    )
    first_chunk_indices = counts_to_bounds([len(starts) for starts in chunk_starts])[
        :-1
    ]
    out_of_band_shares = (
        np.add.reduceat(chunk_sizes * is_out_of_band, first_chunk_indices)
        / sizes.clip(1)
        for is_out_of_band in (ratios < min_ratios, ratios > max_ratios)
    )
    return *doc_metrics, *out_of_band_shares


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, text_col: str
) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = map_text_batches(
        lambda texts: _compute_text_counts(texts)
        + _compute_compression_metrics(texts, rules),
        schema,
        "text",
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(expr("compression_ratio < min_ratio"), "repetitive")
        .when(expr("compression_ratio > max_ratio"), "incompressible")
        .when(col("repetitive_share") > rules.max_bad_share, "repetitive_chunks")
        .when(
            col("incompressible_share") > rules.max_bad_share, "incompressible_chunks"
        )
    )
    result_cols = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_struct_fields(pack(docs, text=col(text_col)), metrics).withColumns(
        result_cols
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag, and the first failed rule, if any, as ``reason``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in repeated 8-grams. ``base_failed`` flags
    texts that are too short or repeat too many words; the rest are checked by compression ratio.

    Rows are evaluated independently on their full text, so duplicate rows get identical results
    and nulls in other columns pass through. Null and empty texts fail as too short. Values exactly
    at a threshold pass. Empty input gives empty output, and output columns overwrite input columns
    of the same name.
    """
    return unpack(
        _apply_quality_rules(docs, rules, text_col),
        *_METRIC_TYPES,
        "base_failed",
        "kept",
        "reason",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, unchanged."""
    return unpack(_apply_quality_rules(docs, rules, text_col).filter("kept"))
