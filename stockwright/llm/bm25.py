"""A BM25 inverted index, weighted in Spark and searched on executors with block-max WAND.

A unit is an indexed document. Its score for a query is the sum of its BM25 impacts for the query's
distinct terms. Impacts are normalized per unit, so one threshold works for units of any length.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, greatest, lit, log1p

from stockwright.llm.frames import join_aggregate
from stockwright.llm.text import RaggedArray, run_start_mask, expand_group_indices

# Impacts are fixed-point integers, so scores do not depend on summation order.
FULL_SCORE = 1 << 24
_POSTINGS_PER_BLOCK = 16


def build_weighted_postings(
    units: DataFrame, k1: float = 1.2, b: float = 0.75, idf_floor: float = 0.0
) -> DataFrame:
    """Expand ``terms`` into one posting per ``unit`` and ``term``, with its ``tf`` and ``impact``.

    Impacts are normalized by the unit's self-score (its score against its own text). IDF is
    floored at ``idf_floor`` times the IDF of a term that occurs in only one unit.
    """
    num_units, mean_length = units.selectExpr("count(*)", "avg(size(terms))").first()
    occurrences = units.selectExpr(
        "unit", "size(terms) AS length", "explode(terms) AS term"
    )
    postings = occurrences.groupBy("unit", "length", "term").agg(count("*").alias("tf"))
    doc_freqs = postings.groupBy("term").agg(count("*").alias("df"))
    tf, df = col("tf"), col("df")
    saturation = k1 * (1 - b + b * col("length") / (mean_length or 1))
    min_idf = idf_floor * math.log1p((num_units - 0.5) / 1.5)
    idf = greatest(log1p((num_units - df + 0.5) / (df + 0.5)), lit(min_idf))
    weight = idf * tf * (k1 + 1) / (tf + saturation)
    weighted = join_aggregate(postings, doc_freqs, "term")
    weighted = weighted.withColumn("weight", ceil(weight * FULL_SCORE))
    norm_weight = col("weight") / F.sum("weight").over(Window.partitionBy("unit"))
    return weighted.select(
        "unit", "term", "tf", ceil(norm_weight * FULL_SCORE).alias("impact")
    )


def scale_impacts_to_thresholds(postings: DataFrame, units: DataFrame) -> DataFrame:
    """Scale impacts so that each unit's ``needed`` lowest-impact terms reach ``FULL_SCORE``.

    Any query that matches at least ``needed`` term positions in the unit then retrieves it.
    """
    sorted_impacts = "sort_array(flatten(collect_list(array_repeat(impact DIV tf, int(tf))))) AS places"
    unit_impacts = (
        postings.groupBy("unit")
        .agg(expr(sorted_impacts))
        .join(units["unit", "needed"], "unit")
    )
    threshold_expr = (
        "aggregate(slice(places, 1, needed), 0L, (total, x) -> total + x) AS threshold"
    )
    scaled_impact = f"(impact * {FULL_SCORE} + threshold - 1) DIV threshold AS impact"
    thresholds = unit_impacts.selectExpr("unit", threshold_expr)
    return postings.join(thresholds, "unit").selectExpr("unit", "term", scaled_impact)


class InvertedIndex(NamedTuple):
    """Concatenated posting lists, with each posting encoded as ``list_id * stride + unit``.

    Every list ends with a sentinel posting for the nonexistent unit ``stride - 1``.
    """

    terms: np.ndarray
    stride: int
    postings: np.ndarray
    impacts: np.ndarray
    list_maxima: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(cls, table: pa.Table, num_units: int) -> InvertedIndex:
        """Build an index from rows of ``term``, ``impact`` and zero-based ``unit``."""
        terms, list_ids = np.unique(table["term"].to_numpy(), return_inverse=True)
        list_ids = np.append(list_ids, np.arange(len(terms)))
        unit_ids = np.append(table["unit"].to_numpy(), np.full(len(terms), num_units))
        order = np.lexsort((unit_ids, list_ids))
        postings = (list_ids * (num_units + 1) + unit_ids)[order]
        impacts = np.append(table["impact"].to_numpy(), np.zeros(len(terms), np.int64))[
            order
        ]
        positions = expand_group_indices(np.bincount(list_ids))[1]
        block_starts = np.flatnonzero(positions % _POSTINGS_PER_BLOCK == 0)
        return cls(
            terms,
            num_units + 1,
            postings,
            impacts,
            np.maximum.reduceat(impacts, np.flatnonzero(positions == 0)),
            np.maximum.reduceat(postings, block_starts),
            np.maximum.reduceat(impacts, block_starts),
        )

    def _open_cursors(self, queries: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query id and posting list offset for each distinct indexed term per query."""
        list_ids = np.searchsorted(self.terms, queries.values).clip(
            max=len(self.terms) - 1
        )
        pairs = expand_group_indices(queries.counts)[0] * len(self.terms) + list_ids
        matched_pairs = np.unique(pairs[self.terms[list_ids] == queries.values])
        query_ids, list_ids = np.divmod(matched_pairs, len(self.terms))
        return query_ids, np.searchsorted(self.postings, list_ids * self.stride)

    def search(self, queries: RaggedArray, threshold: int) -> np.ndarray:
        """Return all (query, unit, score) rows with score >= ``threshold``, which must be positive.

        Implements block-max WAND (Ding and Suel 2011), vectorized across queries.
        """
        hits = [np.empty((0, 3), np.int64)]
        query_ids, cursors = self._open_cursors(queries)
        while len(query_ids):
            order = np.argsort(
                query_ids * self.stride + self.postings[cursors] % self.stride
            )
            query_ids = query_ids[order]
            cursors = cursors[order]
            list_ids, unit_ids = np.divmod(self.postings[cursors], self.stride)
            is_start = run_start_mask(query_ids)
            starts = np.flatnonzero(is_start)
            group_ids = np.cumsum(is_start) - 1
            sentinel = self.stride - 1

            # The pivot is the first unit whose cumulative score upper bound reaches the threshold.
            upper_bound = np.cumsum(self.list_maxima[list_ids])
            upper_bound -= (upper_bound - self.list_maxima[list_ids])[starts][group_ids]
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= threshold, unit_ids, sentinel), starts
            )
            up_to_pivot = unit_ids <= pivot[group_ids]
            pivot_keys = list_ids * self.stride + pivot[group_ids]

            # The block maxima at the pivot give a tighter upper bound.
            block_ids = np.searchsorted(self.block_ends, pivot_keys)
            is_candidate = (
                np.add.reduceat(self.block_maxima[block_ids] * up_to_pivot, starts)
                >= threshold
            )
            to_score = np.flatnonzero(up_to_pivot & is_candidate[group_ids])
            posting_idx = np.searchsorted(self.postings, pivot_keys[to_score])
            impacts = self.impacts[posting_idx] * (
                self.postings[posting_idx] == pivot_keys[to_score]
            )
            scores = np.bincount(group_ids[to_score], impacts, len(starts)).astype(
                np.int64
            )
            hits.append(
                np.column_stack([query_ids[starts], pivot, scores])[scores >= threshold]
            )

            # If the bound is too low, skip ahead until a block ends or another list contributes.
            skip_to = np.where(
                up_to_pivot, self.block_ends[block_ids] % self.stride + 1, unit_ids
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(skip_to, starts)
            )
            next_unit_ids = np.maximum(unit_ids, target[group_ids]).clip(max=sentinel)
            cursors = np.searchsorted(
                self.postings, list_ids * self.stride + next_unit_ids
            )
            is_active = self.postings[cursors] % self.stride < sentinel
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return np.concatenate(hits)
