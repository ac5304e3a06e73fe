"""Word-shingle sets, their Jaccard similarity, and MinHash sketches that estimate it."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size, zip_with

from stockwright.llm.frames import map_text_batches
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

_INT64_MAX = np.iinfo(np.int64).max


def _dictionary_encode_words(texts: list[bytes]) -> RaggedArray:
    """Encode lowercased words as 1-based ids, using a dictionary shared by all texts."""
    trimmed = pa.array(
        [text.lower().strip() or None for text in texts], pa.large_binary()
    )
    words = pc.ascii_split_whitespace(trimmed.view(pa.large_string()))
    return RaggedArray(
        words.values.dictionary_encode().indices.to_numpy() + 1,
        words.offsets.to_numpy(),
    )


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle; a text without words has no shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.threshold <= 1 <= self.shingle_words):
            raise ValueError(f"Settings out of range: {self}")

    def reached(self, intersection_size, size_a, size_b):
        """Check whether the set sizes meet the threshold. Accepts integers or long columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * intersection_size >= numerator * (
            size_a + size_b - intersection_size
        )

    def _filled(self, words: RaggedArray) -> RaggedArray:
        """Zero-pad non-empty texts that are shorter than one shingle."""
        pad_counts = (self.shingle_words - words.counts).clip(0) * (words.counts > 0)
        if not pad_counts.any():
            return words
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
        return RaggedArray(padded, counts_to_bounds(words.counts + pad_counts))

    def shingle_hashes(self, texts: list[bytes]) -> RaggedArray:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        text_bytes = space_delimited_bytes([text.lower() for text in texts])
        word_hashes = hash_words(text_bytes, is_ascii_whitespace(text_bytes.values))
        shingles = hash_word_ngrams(self._filled(word_hashes), self.shingle_words)
        for row in shingles.rows():
            row.sort()
        is_first = run_start_mask(shingles.values)
        is_first[shingles.bounds[:-1][shingles.counts > 0]] = True
        return shingles.where(is_first)

    def _numbered(self, word_ids: np.ndarray) -> np.ndarray:
        """Assign a collision-free id to the shingle at each position, using word ids as digits.

        If appending another digit would overflow, the partial ids are first replaced by their ranks.
        """
        base = int(word_ids.max(initial=0)) + 1
        shingle_ids = np.zeros(max(len(word_ids) - self.shingle_words + 1, 0), np.int64)
        for offset in range(self.shingle_words):
            if shingle_ids.max(initial=0) >= _INT64_MAX // base:
                shingle_ids = np.searchsorted(np.sort(shingle_ids), shingle_ids)
            shingle_ids *= base
            shingle_ids += word_ids[offset : offset + len(shingle_ids)]
        return shingle_ids

    def overlap(self, text_a: bytes, text_b: bytes) -> tuple[int, int, int]:
        """Return the exact intersection size of two texts' shingle sets, and the size of each."""
        word_ids = self._filled(_dictionary_encode_words([text_a, text_b]))
        shingle_ids = self._numbered(word_ids.values)
        boundary = word_ids.bounds[1]
        a = shingle_ids[: max(boundary - self.shingle_words + 1, 0)]
        b = shingle_ids[boundary:]
        size_a, size_b, union_size = (
            int(run_start_mask(np.sort(x)).sum()) for x in (a, b, np.append(a, b))
        )
        return size_a + size_b - union_size, size_a, size_b

    def confirms(self, text_a_col: str, text_b_col: str) -> Column:
        """Check two binary text columns for near-duplicates by exact Jaccard, without hashing."""

        def is_near_duplicate(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            overlaps = (
                self.overlap(a.as_py(), b.as_py()) for a, b in zip(texts_a, texts_b)
            )
            return pa.array(
                [self.reached(*overlap) for overlap in overlaps], pa.bool_()
            )

        return arrow_udf(is_near_duplicate, "boolean")(text_a_col, text_b_col)


@dataclass(frozen=True)
class MinHash:
    """MinHash sketches with enough LSH bands to keep the false negative rate within ``miss_rate``.

    With the defaults, this is 30 bands of 6 rows at a threshold of 0.85, and 46 bands at 0.8.
    """

    similarity: Similarity = Similarity()
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 7

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.similarity.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values required of a candidate pair.

        A true near-duplicate pair falls below this with probability at most ``miss_rate``.
        """
        threshold = self.similarity.threshold
        binomial_pmf = np.ones(1)
        for _ in range(self.bands * self.rows_per_band):
            binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, side="right")
        )

    def _minima(self, shingles: RaggedArray) -> np.ndarray:
        """Compute each text's MinHash values by multiply-add-shift hashing (Dietzfelbinger 1996)."""
        shape = self.bands * self.rows_per_band, 2
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype="u8"
        )
        keys = shingles.values & np.uint64(0xFFFFFFFF)
        has_shingles = shingles.counts > 0
        starts = shingles.bounds[:-1][has_shingles]
        hashes = np.empty_like(keys)
        minima_per_hash = []
        for multiplier, addend in coefficients:
            np.add(np.multiply(keys, multiplier, out=hashes), addend, out=hashes)
            minima_per_hash.append(np.minimum.reduceat(hashes, starts))
        min_hashes = np.zeros((len(has_shingles), len(coefficients)), np.uint64)
        min_hashes[has_shingles] = np.transpose(minima_per_hash) >> np.uint64(32)
        return min_hashes

    def _sketch_block(self, texts: list[bytes]) -> tuple:
        shingles = self.similarity.shingle_hashes(texts)
        min_hashes = self._minima(shingles)
        indexed_hashes = min_hashes + (
            np.arange(min_hashes.shape[1], dtype=np.uint64) << np.uint64(32)
        )
        buckets = (
            mix64(indexed_hashes)
            .reshape(-1, self.rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        row_offsets = np.arange(len(texts) + 1)
        return (
            shingles.counts,
            [xxhash.xxh3_128_digest(row) for row in shingles.rows()],
            RaggedArray(buckets, row_offsets * self.bands).to_arrow(),
            RaggedArray(
                min_hashes.astype(np.int8).ravel(), row_offsets * min_hashes.shape[1]
            ).to_arrow(),
        )

    def sketch(self, text_col: str) -> Column:
        """Return each text's shingle set ``size``, 128-bit set ``fingerprint``, LSH ``buckets``
        (one per band) and ``signature`` (the low byte of each MinHash value)."""
        schema = "size long, fingerprint binary, buckets array<long>, signature array<tinyint>"
        return map_text_batches(self._sketch_block, schema, text_col)

    def agree(self, signature_a_col: str, signature_b_col: str) -> Column:
        """Check whether two signatures match in enough positions to warrant comparing the texts."""
        matches = F.filter(
            zip_with(signature_a_col, signature_b_col, lambda a, b: a == b), lambda x: x
        )
        return size(matches) >= self.least_agreement
