"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored bit-sliced, with one bit per language in each cell, so ANDing an n-gram's
cells gives a bitmask of all languages that contain it. The predicted language is the one with the
most hits across the text, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from stockwright.llm.frames import (
    map_text_batches,
    checkpoint_and_cleanup,
    utf8_bytes,
    with_struct_fields,
)
from stockwright.llm.text import (
    SPACE,
    RaggedArray,
    blocks,
    normalize_code_points,
    hash_ngrams,
    steps,
)
from stockwright.session import create_small_dataframe

UNDETERMINED = "und"
# With 2 ** 21 cells, the filters for this many languages take 64 MB.
MAX_LANGUAGES = 256

# An n-gram's cell indices are three disjoint bit ranges of its 64-bit hash.
_CELL_BITS = 21
_CELLS = 1 << _CELL_BITS
_CELL_SHIFTS = (0, _CELL_BITS, 2 * _CELL_BITS)
# Number of partial n-gram count tables that a task pre-aggregates before the shuffle.
_COUNTERS_PER_BATCH = 48


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with languages ordered by descending training n-gram count.

    Language ``i`` is stored in bit ``i % 8`` of ``planes[i // 8]``.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray


def _iter_ngram_hashes(
    texts: list[bytes], orders: Sequence[int]
) -> Iterator[RaggedArray]:
    """Yield bounded chunks of within-word n-gram hashes, allowing a space at either end."""
    code_points, bounds = normalize_code_points(texts, str.isalpha)
    for (start, end), order in product(steps(len(code_points)), orders):
        chunk = code_points[start : end + order - 1]
        hashes, is_letter = hash_ngrams(chunk, range(order)), chunk != SPACE
        letter_masks = [
            is_letter[offset : offset + len(hashes)] for offset in range(order)
        ]
        in_word = (
            np.all(letter_masks[1:-1], axis=0)
            if order > 2
            else np.any(letter_masks, axis=0)
        )
        yield RaggedArray(hashes, bounds - start).where(in_word)


def _count_ngrams(labelled_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                count_tables = (
                    pa.table(
                        np.unique(ngrams.values.view(np.int64), return_counts=True),
                        ["g", "n"],
                    )
                    for texts in blocks(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    )
                    for ngrams in _iter_ngram_hashes(texts, orders)
                )
                for table_batch in batched(count_tables, _COUNTERS_PER_BATCH):
                    grouped = pa.concat_tables(table_batch).group_by(
                        "g", use_threads=False
                    )
                    sums = grouped.aggregate([("n", "sum")])
                    columns = [pa.repeat(lang, len(sums)), sums["g"], sums["n_sum"]]
                    yield from pa.table(columns, ["lang", "gram", "n"]).to_batches()

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "lang string, gram long, n long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _build_bit_sliced_filters(
    ngrams_df: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the bit planes and false positive rates from ``language`` and ``gram`` rows.

    Only the aggregated bitmaps are collected to the driver.
    """
    cells_sql = ", ".join(
        f"shiftrightunsigned(gram, {shift}) & {_CELLS - 1}" for shift in _CELL_SHIFTS
    )
    bitmaps = (
        ngrams_df.selectExpr("language", f"explode(array({cells_sql})) AS cell")
        .groupBy("language", expr("CAST(cell DIV 64 AS INT) AS word"))
        .agg(expr("bit_or(shiftleft(1L, CAST(cell % 64 AS INT))) AS bits"))
        .toArrow()
    )
    filters = np.zeros((num_languages, _CELLS // 64), "<i8")
    filters[bitmaps["language"].to_numpy(), bitmaps["word"].to_numpy()] = bitmaps[
        "bits"
    ].to_numpy()
    planes = np.zeros(((num_languages + 7) // 8, _CELLS), np.uint8)
    fill_ratios = np.zeros(num_languages)
    for language_id, packed_bits in enumerate(filters):
        bits = np.unpackbits(packed_bits.view(np.uint8), bitorder="little")
        planes[language_id // 8] |= bits << (language_id % 8)
        fill_ratios[language_id] = bits.mean()
    return planes, fill_ratios ** len(_CELL_SHIFTS)


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (2, 3, 4),
    min_frequency: float = 2e-6,
    min_ratio: float = 0.25,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageFilters:
    """Build the filters from n-gram counts over all labelled texts.

    An n-gram is added to a language's filter if its relative frequency is at least
    ``min_frequency``, which bounds the filter's load, and at least ``min_ratio`` times its
    relative frequency in any other language. Both thresholds are relative, so quotations and
    mislabelled texts are filtered out at any corpus size.

    Rows with no label, text or letters are ignored, and duplicate rows are counted each time. If
    no usable rows remain, the result has no languages. Texts are never truncated, and other
    columns are ignored. The filters are broadcast at 256 kB per language, so more than
    ``max_languages`` labels raises ``ValueError``: clean the label column or raise the limit.
    """
    labelled_df = docs.select(col(lang_col).cast("string"), utf8_bytes(text_col)).toDF(
        "lang", "text"
    )
    counts_df = checkpoint_and_cleanup(
        _count_ngrams(labelled_df.filter("lang IS NOT NULL"), orders)
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    language_rows = totals_df.orderBy(desc("total"), "lang").take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(
            f"Column {lang_col} has more labels than max_languages={max_languages}"
        )

    indexed_rows = [
        (language_id, *row) for language_id, row in enumerate(language_rows)
    ]
    totals_df = create_small_dataframe(
        docs.sparkSession, indexed_rows, "language int, lang string, total long"
    )
    frequency = col("n") / col("total")
    frequent_df = counts_df.join(broadcast(totals_df), "lang").filter(
        frequency >= min_frequency
    )
    scored_df = frequent_df.withColumn(
        "best", F.max(frequency).over(Window.partitionBy("gram"))
    )
    planes, fp_rates = _build_bit_sliced_filters(
        scored_df.filter(frequency >= min_ratio * col("best")), len(language_rows)
    )
    return LanguageFilters(
        tuple(row.lang for row in language_rows), tuple(orders), planes, fp_rates
    )


def _popcounts(ngrams: RaggedArray, planes: np.ndarray) -> np.ndarray:
    """Count, per text and language, the n-grams whose bitmask has that language's bit set."""
    hashes = ngrams.values.view(np.int64)
    num_texts = len(ngrams.counts)
    cells = [(hashes >> shift) & (_CELLS - 1) for shift in _CELL_SHIFTS]
    row_offsets = np.repeat(np.arange(num_texts) * 256, ngrams.counts)
    mask_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    hits = []
    for plane in planes:
        masks = np.bitwise_and.reduce([plane[cell] for cell in cells])
        histogram = np.bincount(row_offsets + masks, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        hits.append(histogram @ mask_to_bits)
    return np.hstack(hits)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the n-gram hit rate corrected for false positives.

    Null texts and texts without letters get ``und`` with score 0, as do all texts when ``filters``
    has no languages. Ties, including texts with no hits, resolve to the language with the most
    training text. Each row is scored independently on its full text, so duplicate rows get
    identical results and nulls in other columns pass through. Empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(filters.planes)
    labels = np.array([*filters.languages, UNDETERMINED], object)
    orders = filters.orders
    fp_rates = filters.false_positive_rates

    def predict(texts: list[bytes]) -> tuple:
        hits, lookups = 0, 0
        for ngrams in _iter_ngram_hashes(texts, orders):
            hits = hits + _popcounts(ngrams, broadcast_planes.value)[:, : len(fp_rates)]
            lookups = lookups + ngrams.counts
        scores = ((hits / lookups.clip(1)[:, None] - fp_rates) / (1 - fp_rates)).clip(
            0, 1
        )
        return labels[np.where(lookups > 0, scores.argmax(axis=1), -1)], scores.max(
            axis=1
        )

    return with_struct_fields(
        docs, map_text_batches(predict, "lang_pred string, score double", text_col)
    )
