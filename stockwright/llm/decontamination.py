"""Detect benchmark items that have leaked into training documents.

Items are stored in a BM25 index of word bigrams. Each document is split into overlapping passages,
and each passage is run as a query to retrieve all items that reach a score threshold. Candidates
are then verified by their actual question and answer overlap. Each item's threshold is the minimum
score any leak of it can have, so retrieval has no false negatives.

The index is broadcast to avoid shuffling the documents. Benchmarks too large for one broadcast are
indexed in parts that share global statistics, and each pass over the documents searches several.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    ceil,
    coalesce,
    collect_list,
    concat,
    count_if,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from stockwright.llm.bm25 import (
    FULL_SCORE,
    InvertedIndex,
    scale_impacts_to_thresholds,
    build_weighted_postings,
)
from stockwright.llm.frames import (
    pack,
    map_text_batches,
    checkpoint_and_cleanup,
    unpack,
    with_struct_fields,
)
from stockwright.llm.text import (
    SPACE,
    RaggedArray,
    counts_to_bounds,
    normalize_code_points,
    expand_group_indices,
    iter_group_index_batches,
    hash_word_ngrams,
    hash_words,
)
from stockwright.operators.skew import Lookup

log = logging.getLogger(__name__)

_TERM_WORDS = 2
# Maximum terms per indexed unit. Passages are twice this long and use it as their stride, so any
# occurrence of a unit in a document is fully contained in one passage.
_UNIT_WORDS = 64
# Worst-case broadcast size per item word: its hash plus a dedicated posting list.
_BYTES_PER_WORD = 80
_EVIDENCE_SCHEMA = (
    "score: double, question_overlap: double, answer_overlap: double, match: string"
)
# Start and end code points of the kana and Chinese character ranges, which are not space-delimited.
_CJK_RANGE_BOUNDS = (
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
    0xFF66,
    0xFFA0,
    0x20000,
    0x40000,
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. A word is a case-insensitive alphanumeric sequence or a single
    Chinese or Japanese character. An item's text is its question followed by its answer.

    Documents are split into 129-word passages with a stride of 64. Items over 65 words are split
    into 65-word units that overlap by ``sure_words - 1``, with the last aligned to the item's end.
    A word matches if it is part of an n-gram of length ``run_words`` (or the entire item, if
    shorter) that occurs in the passage. An item has leaked if any passage and unit satisfy one of:

    - At least ``sure_words`` words match, so any excerpt of that length is a leak.
    - The unit is the entire item, and at least ``min_overlap`` of both question and answer match.
      If any word matches, a question or answer shorter than the n-gram also counts when it occurs
      in full.
    - The unit has at least ``sure_words`` words, and shared bigrams cover at least ``min_overlap``
      of them (a paraphrase).

    Items shorter than ``min_words`` are skipped; ``find_skipped_items`` lists them.
    """

    run_words: int = 4
    min_overlap: float = 0.7
    sure_words: int = 13
    min_words: int = 3

    def __post_init__(self):
        lengths_valid = (
            _TERM_WORDS <= self.run_words <= self.sure_words <= _UNIT_WORDS // 2
        )
        if not (
            lengths_valid
            and 0 < self.min_overlap <= 1
            and self.min_words >= _TERM_WORDS
        ):
            raise ValueError(f"Settings out of range: {self}")

    def terms_needed(
        self, unit_len: Column, question_len: Column, item_len: Column
    ) -> Column:
        """Return the minimum number of terms a passage must share with a unit to leak it."""
        terms_per_word = 1 - 1 / self.run_words
        ngram_len = least(unit_len, lit(self.run_words))
        span_lens = question_len, item_len - question_len
        long_span_words = sum(
            when(length >= ngram_len, length).otherwise(0) for length in span_lens
        )
        span_bound = greatest(
            ngram_len - 1, long_span_words * self.min_overlap * (1 - 1 / ngram_len)
        )
        word_bound = least(
            lit(self.sure_words * terms_per_word), unit_len * self.min_overlap / 2
        )
        min_terms = least(
            when(unit_len == item_len, span_bound),
            when(unit_len >= self.sure_words, word_bound),
        )
        return greatest(ceil(min_terms - 1e-9), lit(1)).cast("int")


def _hash_normalized_words(texts: list[bytes]) -> RaggedArray:
    codes, bounds = normalize_code_points(texts, str.isalnum)
    candidates = np.flatnonzero(codes >= _CJK_RANGE_BOUNDS[0])
    cjk_positions = candidates[
        np.searchsorted(_CJK_RANGE_BOUNDS, codes[candidates], side="right") % 2 == 1
    ]
    if len(cjk_positions):
        codes = np.insert(codes, np.append(cjk_positions, cjk_positions + 1), SPACE)
        bounds = bounds + 2 * np.searchsorted(cjk_positions, bounds)
    return hash_words(RaggedArray(codes, bounds), codes == SPACE)


def _to_signed_hashes(hashes: RaggedArray) -> RaggedArray:
    return RaggedArray(hashes.values.view(np.int64), hashes.bounds)


def _hash_items(items: DataFrame) -> DataFrame:
    """Deduplicate items, hash their ``words`` and ``terms``, and add the surrogate key ``item``."""

    def hash_texts(texts: list[bytes]) -> tuple:
        words = _hash_normalized_words(texts)
        return (
            _to_signed_hashes(words).to_arrow(),
            _to_signed_hashes(hash_word_ngrams(words, _TERM_WORDS)).to_arrow(),
        )

    items = items.selectExpr(
        "item_id", "question", "concat_ws(' ', question, answer) AS text"
    )
    schema = "words array<long>, terms array<long>"
    hashes = struct(
        *(
            map_text_batches(hash_texts, schema, name).alias(name)
            for name in ("question", "text")
        )
    )
    return checkpoint_and_cleanup(
        with_struct_fields(items.distinct(), hashes)
        .selectExpr("item_id", "size(question.words) AS question_words", "text.*")
        .withColumn("item", monotonically_increasing_id())
    )


def _split_into_units(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Split items into units with an id, ``first`` word offset, ``terms`` and ``needed`` count."""
    last_offset = f"greatest(size(terms) - {_UNIT_WORDS}, 0)"
    stride = _UNIT_WORDS + _TERM_WORDS - rules.sure_words
    offsets = f"explode(array_union(sequence(0, {last_offset}, {stride}), array({last_offset}))) AS first"
    terms = F.slice("terms", F.col("first") + 1, _UNIT_WORDS)
    min_terms = rules.terms_needed(
        size(terms) + 1, F.col("question_words"), size("words")
    )
    units = items.selectExpr("*", offsets).select("item", "first", terms, min_terms)
    units_with_id = units.select("*", monotonically_increasing_id())
    return checkpoint_and_cleanup(
        units_with_id.toDF("item", "first", "terms", "needed", "unit")
    )


def _lookup_row_indices(
    sorted_table: pa.Table, probe_table: pa.Table, key: str
) -> np.ndarray:
    return np.searchsorted(sorted_table[key].to_numpy(), probe_table[key].to_numpy())


def _build_index_parts(
    items: DataFrame, rules: LeakRules, max_bytes: int
) -> Iterator[tuple]:
    """Hash-partition items into parts of about ``max_bytes``, yielding each part's index, items
    and unit metadata (item row index, first word offset and self-score)."""
    items = _hash_items(items)
    is_indexable = size("words") >= rules.min_words
    size_estimate = F.sum(
        when(is_indexable, _BYTES_PER_WORD * size("words").cast("long"))
    )
    total_bytes, num_skipped = items.agg(size_estimate, count_if(~is_indexable)).first()
    if num_skipped:
        log.warning(
            "%d benchmark items are too short to judge; see unjudged_items", num_skipped
        )
    items = items.filter(is_indexable)
    num_parts = math.ceil((total_bytes or 0) / max_bytes)
    units = _split_into_units(items, rules)
    # Without the IDF floor, terms common to most items would push their thresholds close to zero.
    postings = checkpoint_and_cleanup(
        scale_impacts_to_thresholds(
            build_weighted_postings(units, idf_floor=0.5), units
        )
    )
    for part_id in range(num_parts):
        in_part = pmod(xxhash64("item"), num_parts) == part_id
        part_items = items.filter(in_part).drop("terms").toArrow().sort_by("item")
        if len(part_items):
            part_units = units.filter(in_part).drop("terms").toArrow().sort_by("unit")
            part_postings = postings.join(
                units.filter(in_part), "unit", "semi"
            ).toArrow()
            unit_ids = _lookup_row_indices(part_units, part_postings, "unit")
            renumbered = part_postings.drop_columns("unit").append_column(
                "unit", [unit_ids]
            )
            index = InvertedIndex.build(renumbered, len(part_units))
            self_scores = np.bincount(
                unit_ids, part_postings["impact"].to_numpy()
            ).astype(np.int64)
            unit_metadata = (
                _lookup_row_indices(part_items, part_units, "item"),
                part_units["first"],
                self_scores,
            )
            # Yield plain arrays so executors can unpickle them without this package installed.
            yield tuple(index), part_items, np.column_stack(unit_metadata)


def _iter_passage_batches(
    words: RaggedArray,
) -> Iterator[tuple[RaggedArray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of passages as (terms, text indices, starting word offsets)."""
    terms = _to_signed_hashes(hash_word_ngrams(words, _TERM_WORDS))
    for text_idx, window_idx in iter_group_index_batches(
        ((terms.counts - 1) // _UNIT_WORDS).clip(1), weight=2 * _UNIT_WORDS
    ):
        lengths = np.minimum(
            terms.counts[text_idx] - window_idx * _UNIT_WORDS, 2 * _UNIT_WORDS
        )
        passage_idx, positions = expand_group_indices(lengths)
        values = terms.values[
            (terms.bounds[text_idx] + window_idx * _UNIT_WORDS)[passage_idx] + positions
        ]
        yield RaggedArray(
            values, counts_to_bounds(lengths)
        ), text_idx, window_idx * _UNIT_WORDS


def _iter_ngrams(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


def _shared_ngram_positions(
    words: list[int], passage: list[int], length: int
) -> set[int]:
    """Return the positions in ``words`` covered by n-grams that also occur in ``passage``."""
    passage_ngrams = set(_iter_ngrams(passage, length))
    starts = (
        pos
        for pos, ngram in enumerate(_iter_ngrams(words, length))
        if ngram in passage_ngrams
    )
    return {start + offset for start in starts for offset in range(length)}


def _find_leaked_positions(
    unit: list[int], spans: list[range], passage: list[int], rules: LeakRules
) -> set[int]:
    """Return the unit's word positions leaked by the passage, or an empty set if no rule is met."""
    ngram_len = min(rules.run_words, len(unit))
    ngram_matches = _shared_ngram_positions(unit, passage, ngram_len)
    if ngram_matches and len(unit) == spans[-1].stop:
        short_spans = (span for span in spans if 0 < len(span) < ngram_len)
        matched_spans = (
            s
            for s in short_spans
            if _shared_ngram_positions(unit[s.start : s.stop], passage, len(s))
        )
        positions = ngram_matches.union(*matched_spans)
        if all(
            len(positions.intersection(span)) >= rules.min_overlap * len(span)
            for span in spans
        ):
            return positions
    if len(ngram_matches) >= rules.sure_words:
        return ngram_matches
    bigram_matches = _shared_ngram_positions(unit, passage, _TERM_WORDS)
    is_paraphrase = len(unit) >= rules.sure_words and len(
        bigram_matches
    ) >= rules.min_overlap * len(unit)
    return bigram_matches if is_paraphrase else set()


def _compute_leak_evidence(positions: set[int], spans: list[range]) -> tuple:
    """Return the question overlap, answer overlap and match type."""
    overlaps = [
        sum(pos in span for pos in positions) / len(span) if span else None
        for span in spans
    ]
    if len(positions) == spans[-1].stop:
        return *overlaps, "whole"
    return *overlaps, (
        "excerpt" if max(positions) - min(positions) < len(positions) else "reworded"
    )


def _find_leaks_in_part(
    words: RaggedArray, index_part: tuple, rules: LeakRules
) -> list[list[tuple]]:
    index_fields, items, unit_metadata = index_part
    index = InvertedIndex(*index_fields)
    candidates = defaultdict(list)
    for passages, text_indices, passage_starts in _iter_passage_batches(words):
        for passage, unit_id, score in index.search(passages, FULL_SCORE).tolist():
            item_idx, unit_start, self_score = unit_metadata[unit_id].tolist()
            candidates[text_indices[passage], item_idx].append(
                (passage_starts[passage], unit_start, score / self_score)
            )

    leaks = [[] for _ in words.counts]
    for (text_idx, item_idx), hits in candidates.items():
        text_words = _to_signed_hashes(words).of(text_idx)
        item_words = items["words"][item_idx].values.to_numpy()
        question_len = items["question_words"][item_idx].as_py()
        spans = [range(question_len), range(question_len, len(item_words))]
        item_positions = set()
        scores = []
        for passage_start, unit_start, score in hits:
            unit = item_words[unit_start : unit_start + _UNIT_WORDS + 1].tolist()
            passage = text_words[
                passage_start : passage_start + 2 * _UNIT_WORDS + 1
            ].tolist()
            if unit_positions := _find_leaked_positions(unit, spans, passage, rules):
                item_positions.update(unit_start + pos for pos in unit_positions)
                scores.append(score)
        if item_positions:
            item_id = items["item_id"][item_idx].as_py()
            leaks[text_idx].append(
                (item_id, max(scores), *_compute_leak_evidence(item_positions, spans))
            )
    return leaks


def _find_leaks(
    texts: list[bytes], index_parts: list[tuple], rules: LeakRules
) -> list[list[tuple]]:
    words = _hash_normalized_words(texts)
    leaks_by_part = (_find_leaks_in_part(words, part, rules) for part in index_parts)
    return [list(chain(*text_leaks)) for text_leaks in zip(*leaks_by_part, strict=True)]


def _with_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    text_col: str = "text",
    max_index_bytes: int = 64 << 20,
    parts_per_pass: int = 4,
) -> DataFrame:
    if parts_per_pass < 1:
        raise ValueError(f"parts_per_pass must be at least 1, not {parts_per_pass}")
    leaks_type = (
        f"array<struct<item_id: {dict(items.dtypes)['item_id']}, {_EVIDENCE_SCHEMA}>>"
    )

    def build_search_col(broadcast_parts: tuple[Broadcast, ...]) -> Column:
        def search(texts: list[bytes]) -> list:
            return [_find_leaks(texts, [part.value for part in broadcast_parts], rules)]

        return map_text_batches(search, f"leaks {leaks_type}", "text")

    no_leaks = array().cast(leaks_type)
    broadcast = docs.sparkSession.sparkContext.broadcast
    index_parts = map(broadcast, _build_index_parts(items, rules, max_index_bytes))
    search_cols = list(map(build_search_col, batched(index_parts, parts_per_pass)))
    packed = pack(docs, text=F.col(text_col), digest=md5(text_col))
    result = with_struct_fields(
        packed, search_cols.pop() if search_cols else struct(no_leaks.alias("leaks"))
    )
    if search_cols:
        leak_exprs = "digest", "explode(leaks) AS leak"
        pass_results = (
            with_struct_fields(packed, col).selectExpr(*leak_exprs)
            for col in search_cols
        )
        prior_leaks = reduce(
            DataFrame.union,
            (checkpoint_and_cleanup(df.distinct()) for df in pass_results),
        )
        prior_leaks = prior_leaks.groupBy("digest").agg(
            collect_list("leak").alias("earlier")
        )
        result = result.join(Lookup(prior_leaks, "digest").table, "digest", "left")
        result = result.withColumn(
            "leaks", concat("leaks", coalesce("earlier", no_leaks))
        )
    return result.withColumn("leaks", sort_array("leaks"))


def find_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Add a ``leaks`` column listing the items leaked into each text under ``LeakRules``.

    Leaks are sorted by id. Each has an ``item_id``, its best BM25 ``score`` relative to the unit's
    self-score, the question and answer overlap fractions, and a ``match`` type: "whole", "excerpt"
    if the matched words are contiguous in the item, or "reworded" otherwise.

    ``items`` has the columns ``item_id``, ``question`` and ``answer``. A question or answer that is
    null or has no words gets a null overlap. Items are deduplicated, and a warning reports how many
    were skipped as too short. The options are ``rules``, ``text_col`` and two that do not affect
    results: ``max_index_bytes`` (size of an index part) and ``parts_per_pass`` (parts per task).

    Each row is searched independently and in full, so duplicate rows get identical results and
    nulls in other columns pass through. Null and empty texts have no leaks, and neither does any
    text if ``items`` is empty. Empty input gives empty output, and an existing ``leaks`` column is
    replaced.
    """
    return unpack(_with_leaks(docs, items, **options), "leaks")


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    return unpack(_with_leaks(docs, items, **options).filter("size(leaks) = 0"))


def find_skipped_items(items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of each distinct item that is too short to index."""
    word_counts = _hash_items(items).selectExpr("item_id", "size(words) AS n_words")
    return word_counts.filter(F.col("n_words") < rules.min_words)


def to_completion_items(texts: DataFrame) -> DataFrame:
    """Convert ``item_id`` and ``text`` rows to completion tasks, with the last third as the answer.

    A null text gives a null question and answer, and an empty text gives empty ones. A text with
    fewer than three words or no spaces gives an empty answer. Texts are never truncated, duplicate
    rows are kept, other columns are dropped, and empty input gives empty output.
    """
    words = split(trim("text"), r"\s+")
    question_len = ceil(array_size(words) * 2 / 3).cast("int")
    question = F.slice(words, 1, question_len)
    answer = F.slice(words, question_len + 1, array_size(words))
    return texts.select(
        "item_id",
        array_join(question, " ").alias("question"),
        array_join(answer, " ").alias("answer"),
    )
