"""Fully grown forests stored as a table of branches, based on PLANET (Panda et al., VLDB 2009).

1. Large nodes are split using histograms that Spark aggregates over all blocks, one level at a
   time across all trees.
2. The rows of each remaining node are shuffled to a task, which grows its whole branch (subtree).
3. Branches are stored as Parquet. To predict, batches of branches are cross joined with blocks of
   rows, and Spark sums the leaf values.

This bounds the rows and nodes held by each task, and only the top-level splits reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from stockwright.models.binned import (
    Block,
    Edges,
    as_blocks,
    best_split,
    bin_count,
    bin_dtype,
    make_rng,
    histogram,
    take_unchecked,
    warm_up_allocator,
    row_bytes,
    split_gains,
)
from stockwright.session import register_pickle_by_value, create_small_dataframe
from stockwright.sources.storage import read_json, write_json, materialize_as_parquet

register_pickle_by_value(__name__)

# The splits from the root to a node, each as (feature, last left bin, 1 if the path goes right).
Path = tuple[tuple[int, int, int], ...]

_BYTES_PER_BRANCH = 2_500_000
_BYTES_PER_TASK = 64_000_000
_BYTES_PER_SCORED_BLOCK = 10_000_000
_BRANCHES_PER_BATCH = 64
_ROWS_PER_TRAVERSAL = 16_384
_LEVELS_PER_SWEEP = 4
_MAX_CACHED_CELLS_PER_ROW = 10
_MAX_DENSE_CELLS_PER_ROW = 16
_BOOTSTRAP, _TERMS = 1, 2
# Maps a random 16-bit integer to a row's bootstrap weight, which is Poisson with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_ROW_BATCH_SCHEMA = "tree long, place long, planes binary, weights binary"
# Nodes are stored breadth-first, so the children of the n-th split are nodes 2n - 1 and 2n.
_BRANCH_SCHEMA = (
    "tree long, path array<array<long>>, terms binary, cuts binary, leaves binary,"
    " gains array<double>"
)


@dataclass(frozen=True)
class BranchTable:
    """Trees stored as Parquet. ``largest`` is an upper bound on the absolute leaf values."""

    folder: str
    edges: Edges
    largest: float

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_BRANCH_SCHEMA).parquet(f"{self.folder}/branches")

    def write(self, branches_df: DataFrame) -> None:
        branches_df.write.parquet(f"{self.folder}/branches")
        metadata = {"edges": self.edges, "largest": self.largest}
        write_json(branches_df.sparkSession, f"{self.folder}/bins.json", metadata)

    def save(self, folder: str) -> None:
        BranchTable(folder, self.edges, self.largest).write(
            self.read(SparkSession.active())
        )

    @classmethod
    def load(cls, folder: str) -> BranchTable:
        return cls(folder, **read_json(SparkSession.active(), f"{folder}/bins.json"))


class Rules(NamedTuple):
    """Bin edges and hyperparameters shared by all trees."""

    edges: Edges
    terms_per_split: int
    min_leaf: int
    max_depth: int
    seed: int


def _filter_rows_by_path(bins: np.ndarray, path: Path, mask: np.ndarray) -> np.ndarray:
    for feature, cut, is_right in path:
        mask = mask & (bins[feature] > cut if is_right else bins[feature] <= cut)
    return np.flatnonzero(mask)


def _make_feature_rng(rules: Rules, tree: int, path: Path) -> np.random.Generator:
    return make_rng(
        rules.seed, _TERMS, tree, *(1 + is_right for _, _, is_right in path)
    )


def _sample_features(rules: Rules, rng: np.random.Generator, nodes: int) -> np.ndarray:
    """Sample candidate split features for each node, with shape (candidate, node)."""
    return (
        rng.random((nodes, len(rules.edges))).argsort(axis=1).T[: rules.terms_per_split]
    )


def _iter_bootstrap_samples(
    rules: Rules, nodes: Mapping[int, Sequence[Path]], block: Block
) -> Iterator[tuple]:
    """Yield (tree, node index, row indices, bootstrap weights) per node with rows in the block."""
    warm_up_allocator()
    block_id, bins, labels = block
    for tree, paths in nodes.items():
        rng = make_rng(rules.seed, _BOOTSTRAP, tree, block_id)
        weights = take_unchecked(
            _POISSON_LOOKUP, rng.integers(2**16, size=len(labels), dtype=np.uint16)
        )
        in_bag = weights > 0
        for node_idx, path in enumerate(paths):
            rows = _filter_rows_by_path(bins, path, in_bag)
            if len(rows):
                yield tree, node_idx, rows, weights[rows]


class Trunks(NamedTuple):
    """Each tree's nodes that fit in one task, oversized leaf nodes, and accumulated gains."""

    ready: dict[int, list[Path]]
    leaves: list[tuple[int, Path, float]]
    gains: dict[int, np.ndarray]

    def only(self, trees: Sequence[int]) -> Trunks:
        ready = {tree: self.ready[tree] for tree in trees if tree in self.ready}
        leaves = [leaf for leaf in self.leaves if leaf[0] in trees]
        return Trunks(ready, leaves, {tree: self.gains[tree].copy() for tree in trees})


def split_crowded(
    blocks: RDD[Block], count: int, trees: Sequence[int], rules: Rules
) -> Trunks:
    """Split nodes that are too large for one task, using one pass over the blocks per level."""
    max_rows = _BYTES_PER_BRANCH // row_bytes(rules.edges)
    num_bins = bin_count(rules.edges)
    ready = defaultdict(list)
    oversized = defaultdict(list)
    leaves = []
    gains = {tree: np.zeros(len(rules.edges)) for tree in trees}
    for tree in trees:
        (oversized if count > max_rows else ready)[tree].append(())

    def compute_histograms(nodes, candidates, block):
        _, bins, labels = block
        for tree, node_idx, rows, weights in _iter_bootstrap_samples(
            rules, nodes, block
        ):
            node_bins = [
                take_unchecked(bins[feature], rows)
                for feature in candidates[tree, node_idx]
            ]
            weights = weights.astype(float)
            yield (tree, node_idx), histogram(
                node_bins, weights, weights * labels[rows], num_bins
            )

    while oversized:
        nodes, oversized = oversized, defaultdict(list)
        candidates = {
            (tree, node_idx): _sample_features(
                rules, _make_feature_rng(rules, tree, path), 1
            )[:, 0].tolist()
            for tree, paths in nodes.items()
            for node_idx, path in enumerate(paths)
        }
        histograms = blocks.flatMap(
            partial(compute_histograms, nodes, candidates)
        ).reduceByKey(add)
        best_splits = histograms.mapValues(
            partial(best_split, min_leaf=rules.min_leaf)
        ).collectAsMap()
        for (tree, node_idx), (gain, candidate_idx, cut, child_stats) in sorted(
            best_splits.items()
        ):
            path, feature = (
                nodes[tree][node_idx],
                candidates[tree, node_idx][candidate_idx],
            )
            if not gain or len(path) == rules.max_depth:
                leaves.append(
                    (tree, path, child_stats[:, 1].sum() / child_stats[:, 0].sum())
                )
                continue
            gains[tree][feature] += gain
            for is_right, (weight, _) in enumerate(child_stats):
                (oversized if weight > max_rows else ready)[tree].append(
                    (*path, (feature, cut, is_right))
                )
    return Trunks(ready, leaves, gains)


class _WeightSumPacker(NamedTuple):
    """Packs a weight and a label sum into one number, so that one pass sums both exactly.

    If all labels are multiples of ``unit``, the weight occupies the low ``bits`` of an integer and
    the sum the remaining bits. Otherwise they are the real and imaginary parts of a complex number.
    """

    unit: float | None
    bits: int

    @classmethod
    def of(cls, weights: np.ndarray, sums: np.ndarray) -> _WeightSumPacker:
        bits = max(int(weights.sum()).bit_length(), 9)
        unit = math.ulp(np.abs(sums).sum() or 1.0) * 2 ** (bits - 9)
        scaled_sums = sums / unit
        return cls(unit if (scaled_sums == np.rint(scaled_sums)).all() else None, bits)

    def pack(self, weights: np.ndarray, sums: np.ndarray) -> np.ndarray:
        if self.unit is None:
            return weights + 1j * sums
        return (sums / self.unit).astype(np.int64) << self.bits | weights

    def unpack(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.unit is None:
            return stats.real, stats.imag
        return (stats & (2**self.bits - 1)).astype(float), (
            stats >> self.bits
        ) * self.unit

    def means(self, stats: np.ndarray) -> np.ndarray:
        weights, sums = self.unpack(stats)
        return sums / weights


class _ActiveRows(NamedTuple):
    """Rows in a level's active ``nodes``. ``places`` holds their row indices within the branch.

    Rows that have reached a leaf may remain, assigned to a sentinel node after the last one.
    """

    places: np.ndarray
    nodes: np.ndarray
    tallies: np.ndarray

    def within(self, node_mask: np.ndarray) -> _ActiveRows:
        """Filter to the rows of the nodes in ``node_mask`` and reindex those nodes."""
        selected = take_unchecked(node_mask, self.nodes).nonzero()[0]
        row_indices, nodes, stats = (take_unchecked(field, selected) for field in self)
        return _ActiveRows(
            row_indices, take_unchecked(node_mask.cumsum() - 1, nodes), stats
        )


def _sparse_indicator_indices(bins: np.ndarray, edges: Edges) -> np.ndarray:
    """Return each row's nonzero indicator indices, padded with the sentinel ``len(bins)``."""
    indicators = [
        feature
        for feature, feature_edges in enumerate(edges)
        if len(feature_edges) == 1
    ]
    indices = np.full(
        (bins[indicators].sum(axis=0, dtype=np.intp).max(), bins.shape[1]), len(bins)
    )
    counts = np.zeros(bins.shape[1], np.intp)
    for feature in indicators:
        rows = np.flatnonzero(bins[feature] > 0)
        indices[counts[rows], rows] = feature
        counts[rows] += 1
    return indices.astype(np.min_scalar_type(len(bins)))


def _tally(table: np.ndarray, marks: np.ndarray, rows: _ActiveRows) -> np.ndarray:
    """Add each row's statistics to its node's histogram in place, at the columns in ``marks``."""
    offsets = rows.nodes * table.shape[1]
    for column_indices in take_unchecked(marks, rows.places):
        np.add.at(table.ravel(), offsets + column_indices, rows.tallies)
    return table


def _derive_child_histograms(
    table: np.ndarray,
    marks: np.ndarray,
    parent_indices: np.ndarray,
    smaller_child_rows: _ActiveRows,
) -> np.ndarray:
    """Return the histograms of the larger children (parent minus sibling), then the smaller."""
    children = np.zeros((2, len(parent_indices), table.shape[1]), table.dtype)
    table.take(parent_indices, 0, children[0], mode="wrap")
    children[0] -= _tally(children[1], marks, smaller_child_rows)
    return children.reshape(2 * len(parent_indices), table.shape[1])


def _filled(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted flat indices of the non-empty cells and their packed statistics."""
    cells = np.flatnonzero(histograms.real != 0)
    return cells, take_unchecked(histograms.ravel(), cells)


def _compute_column_histogram(
    column: np.ndarray, bin_bits: int, rows: _ActiveRows, nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build one column's histograms in ``_filled`` format, by sorting if most cells are empty."""
    cells = rows.nodes << bin_bits | take_unchecked(column, rows.places)
    if nodes << bin_bits <= _MAX_DENSE_CELLS_PER_ROW * len(cells):
        histograms = np.zeros(nodes << bin_bits, rows.tallies.dtype)
        np.add.at(histograms, cells, rows.tallies)
        return _filled(histograms)
    sorted_keys = np.sort(cells << 32 | np.arange(len(cells)))
    cells = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return cells[starts], np.add.reduceat(rows.tallies[order], starts)


class _Frontier:
    """The active nodes of a growing branch, with their rows and histograms.

    Only the smaller child of a split is scanned; its sibling comes from histogram subtraction (Ke
    et al., NeurIPS 2017). Indicators need about one pass per categorical column, regardless of its
    cardinality. Once small nodes make the numeric histograms sparse, those are no longer cached,
    and each numeric feature is scanned only for the nodes where it is a split candidate.
    """

    def __init__(
        self, bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, rules: Rules
    ):
        self.bins = np.ascontiguousarray(bins)
        self.rules = rules
        sums = weights * labels
        self.tallies = _WeightSumPacker.of(weights, sums)
        packed = self.tallies.pack(weights, sums)
        self.rows = _ActiveRows(
            np.arange(len(labels)), np.zeros(len(labels), np.intp), packed
        )
        self.whole = packed.sum(keepdims=True)
        self.lines = np.zeros(1, np.intp)
        self.held_weight = weights.sum()

        self.is_number = np.array(
            [len(feature_edges) > 1 for feature_edges in rules.edges]
        )
        self.numbers = np.flatnonzero(self.is_number)
        self.bits = (bin_count(rules.edges) - 1).bit_length()
        widths = len(bins) + 1, len(self.numbers) << self.bits
        offsets = np.arange(0, widths[1], 2**self.bits).astype(
            np.min_scalar_type(widths[1])
        )
        self.marks = (
            _sparse_indicator_indices(self.bins, rules.edges),
            self.bins[self.numbers] + offsets[:, None],
        )
        self.tables = [
            _tally(np.zeros((1, width), packed.dtype), column_indices, self.rows)
            for width, column_indices in zip(widths, self.marks, strict=True)
        ]

    def _best_cuts(
        self, cells: np.ndarray, stats: np.ndarray, node_stats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each histogram's highest-gain cut (first on ties) and left child statistics."""
        bounds = cells.searchsorted(np.arange(len(node_stats) + 1) << self.bits)
        starts = bounds[:-1]
        sizes = bounds[1:] - bounds[:-1]
        stats[starts[1:]] -= node_stats[:-1]
        left_stats = stats.cumsum()
        totals = (total.repeat(sizes) for total in self.tallies.unpack(node_stats))
        gains = split_gains(
            *self.tallies.unpack(left_stats), *totals, self.rules.min_leaf
        )
        max_indices = (
            gains == np.maximum.reduceat(gains, starts).repeat(sizes)
        ).nonzero()[0]
        best_indices = max_indices[max_indices.searchsorted(starts)]
        return cells[best_indices] & (2**self.bits - 1), left_stats[best_indices]

    def _number_cuts(self, candidates: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the flat indices of the numeric ``candidates``, with their ``_best_cuts``."""
        numeric_indices = np.flatnonzero(take_unchecked(self.is_number, candidates))
        nodes = numeric_indices // candidates.shape[1]
        features = take_unchecked(candidates.ravel(), numeric_indices)
        if len(self.tables) > 1 and len(numeric_indices):
            indices = self.lines[nodes] * len(self.numbers) + self.numbers.searchsorted(
                features
            )
            histograms = self.tables[1].reshape(-1, 2**self.bits).take(indices, 0)
            yield numeric_indices, *self._best_cuts(
                *_filled(histograms), self.whole[nodes]
            )
            return
        cached_mask, rows = None, self.rows
        for feature in self.numbers:
            if len(indices := (features == feature).nonzero()[0]):
                node_mask = np.zeros(len(self.whole) + 1, bool)
                node_mask[nodes[indices]] = True
                if not np.array_equal(node_mask, cached_mask):
                    cached_mask = node_mask
                    rows = self.rows.within(node_mask)
                sparse_histograms = _compute_column_histogram(
                    self.bins[feature], self.bits, rows, len(indices)
                )
                yield numeric_indices[indices], *self._best_cuts(
                    *sparse_histograms, self.whole[nodes[indices]]
                )

    def best_splits(self, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Return the gain, feature, cut and left child statistics of each node's best split."""
        num_nodes = len(self.whole)
        num_features = len(self.bins)
        if self.rules.terms_per_split < num_features:
            candidates = np.ascontiguousarray(
                _sample_features(self.rules, rng, num_nodes).T
            )
        else:
            candidates = np.tile(np.arange(num_features), (num_nodes, 1))
        cells = self.lines[:, None] * (num_features + 1) + candidates
        left_stats = self.whole[:, None] - take_unchecked(self.tables[0].ravel(), cells)
        cuts = np.zeros(left_stats.shape, self.bins.dtype)
        for numeric_indices, *numeric_splits in self._number_cuts(candidates):
            cuts.ravel()[numeric_indices], left_stats.ravel()[numeric_indices] = (
                numeric_splits
            )
        totals = self.tallies.unpack(self.whole[:, None])
        gains = split_gains(
            *self.tallies.unpack(left_stats), *totals, self.rules.min_leaf
        )
        best_indices = gains.argmax(axis=1) + np.arange(0, gains.size, gains.shape[1])
        return tuple(
            take_unchecked(values.ravel(), best_indices)
            for values in (gains, candidates, cuts, left_stats)
        )

    def descend(
        self,
        is_split: np.ndarray,
        terms: np.ndarray,
        cuts: np.ndarray,
        child_stats: np.ndarray,
    ) -> np.ndarray:
        """Advance to the children that are large enough to split again and return their mask."""
        row_indices, nodes, stats = self.rows
        weights = self.tallies.unpack(child_stats)[0]
        is_active = is_split[:, None] & (weights >= 2 * self.rules.min_leaf)
        has_active_child = is_active[:, 0] | is_active[:, 1]
        right_is_smaller = weights[:, 1] < weights[:, 0]
        is_smaller = right_is_smaller[:, None] == [False, True]

        offsets = np.append(terms * self.bins.shape[1], 0)
        cuts = np.append(cuts, cuts[:1])
        is_right = take_unchecked(
            self.bins.ravel(), take_unchecked(offsets, nodes) + row_indices
        ) > take_unchecked(cuts, nodes)
        child_rows = _ActiveRows(row_indices, nodes + nodes + is_right, stats)

        parent_indices, self.whole = (
            self.lines[has_active_child],
            child_stats[is_active],
        )
        self.lines = (
            has_active_child.cumsum()[:, None] - 1 + len(parent_indices) * is_smaller
        )[is_active]
        if len(self.whole) * len(
            self.numbers
        ) << self.bits > _MAX_CACHED_CELLS_PER_ROW * len(row_indices):
            del self.tables[1:]
        smaller_child_rows = child_rows.within(
            np.append(is_smaller & has_active_child[:, None], [False, False])
        )
        self.tables = [
            _derive_child_histograms(
                table, column_indices, parent_indices, smaller_child_rows
            )
            for table, column_indices in zip(self.tables, self.marks)
        ]

        node_mask = np.append(is_active, [False, False])
        active_weight = weights[is_active].sum()
        if active_weight < 0.8 * self.held_weight:
            self.rows, self.held_weight = child_rows.within(node_mask), active_weight
        else:
            node_indices = np.where(node_mask, node_mask.cumsum() - 1, len(self.whole))
            self.rows = _ActiveRows(
                row_indices, take_unchecked(node_indices, child_rows.nodes), stats
            )
        return is_active


def grow_branch(
    bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rules: Rules,
    tree: int,
    path: Path,
) -> tuple[np.ndarray, ...]:
    """Grow a branch and return node features (-1 for a leaf), cuts, leaf means and feature gains."""
    warm_up_allocator()
    frontier = _Frontier(bins, labels, weights, rules)
    node_stats = frontier.whole
    active_indices = np.zeros(1, np.intp)
    rng = _make_feature_rng(rules, tree, path)
    levels = []
    gains = np.zeros(len(bins))
    while len(active_indices) and len(path) + len(levels) < rules.max_depth:
        best_gains, features, cuts, left_stats = frontier.best_splits(rng)
        is_split = best_gains > 0
        level = np.full((2, len(node_stats)), -1)
        level[:, active_indices[is_split]] = features[is_split], cuts[is_split]
        levels.append((*level, frontier.tallies.means(node_stats[level[0] < 0])))
        gains += np.bincount(features, best_gains, len(gains))

        child_stats = np.column_stack([left_stats, frontier.whole - left_stats])
        is_active = frontier.descend(is_split, features, cuts, child_stats)
        node_stats = child_stats[is_split].ravel()
        active_indices = np.flatnonzero(is_active[is_split])
    levels.append(
        (*np.full((2, len(node_stats)), -1), frontier.tallies.means(node_stats))
    )
    return *map(np.concatenate, zip(*levels)), gains


def _branch_row(tree: int, path: Path, terms, cuts, leaves, gains) -> dict:
    return {
        "tree": tree,
        "path": [list(split) for split in path],
        "terms": np.asarray(terms, np.int32).tobytes(),
        "cuts": np.asarray(cuts, np.int32)[np.asarray(terms) >= 0].tobytes(),
        "leaves": np.asarray(leaves, float).tobytes(),
        "gains": list(gains),
    }


def _encode_byte_planes(
    bins: np.ndarray, labels: np.ndarray, edges: Edges
) -> np.ndarray:
    """Encode rows as byte planes of shape (byte, row), as adjacent similar bytes compress best.

    Indicators are bit-packed, and leading bytes that are zero in every label are dropped.
    """
    is_numeric = np.array([len(feature_edges) > 1 for feature_edges in edges])
    numeric_bytes = np.ascontiguousarray(bins[is_numeric].T).view(np.uint8).T
    label_bytes = labels.view(np.uint8).reshape(-1, 8).T
    trimmed_labels = label_bytes[label_bytes.any(axis=1).argmax() :]
    return np.ascontiguousarray(
        np.vstack(
            [numeric_bytes, np.packbits(bins[~is_numeric], axis=0), trimmed_labels]
        )
    )


def _decode_byte_planes(
    parts: Sequence[np.ndarray], edges: Edges
) -> tuple[np.ndarray, np.ndarray]:
    """Decode and concatenate ``_encode_byte_planes`` outputs into bins and labels."""
    dtype = bin_dtype(edges)
    is_numeric = np.array([len(feature_edges) > 1 for feature_edges in edges])
    ends = np.cumsum(
        [is_numeric.sum() * dtype.itemsize, math.ceil((~is_numeric).sum() / 8), 8]
    )
    planes = np.zeros((ends[2], sum(part.shape[1] for part in parts)), np.uint8)
    num_rows = 0
    for part in parts:
        target = planes[:, num_rows : num_rows + part.shape[1]]
        num_rows = num_rows + part.shape[1]
        target[: ends[1]], target[ends[1] - len(part) :] = (
            part[: ends[1]],
            part[ends[1] :],
        )
    numeric_bytes, indicator_bytes, label_bytes = np.split(planes, ends[:2])
    bins = np.empty((len(edges), num_rows), dtype)
    bins[is_numeric] = np.ascontiguousarray(numeric_bytes.T).view(dtype).T
    for bit, feature in enumerate(np.flatnonzero(~is_numeric)):
        bins[feature] = indicator_bytes[bit // 8] >> (7 - bit % 8) & 1
    return bins, np.ascontiguousarray(label_bytes.T).view(float).ravel()


def grow_trees(
    spark: SparkSession,
    blocks: RDD[Block],
    count: int,
    trees: Sequence[int],
    trunks: Trunks,
    rules: Rules,
    table: BranchTable,
) -> tuple[int, list[float]]:
    """Grow ``trees``, write them to ``table``, and return the node count and mean importances."""
    ready, leaves, gains = trunks.only(trees)

    def serialize_row_batches(block):
        planes = _encode_byte_planes(*block[1:], rules.edges)
        for tree, node_idx, rows, weights in _iter_bootstrap_samples(
            rules, ready, block
        ):
            yield tree, node_idx, take_unchecked(
                planes, rows
            ).tobytes(), weights.tobytes()

    def fit_branch(group):
        tree = group["tree"][0].as_py()
        path = ready[tree][group["place"][0].as_py()]
        plane_buffers = group["planes"].to_pylist()
        weight_buffers = group["weights"].to_pylist()
        parts = [
            np.frombuffer(p, np.uint8).reshape(-1, len(w))
            for p, w in zip(plane_buffers, weight_buffers)
        ]
        bins, labels = _decode_byte_planes(parts, rules.edges)
        weights = np.frombuffer(b"".join(weight_buffers), np.uint8)
        row = _branch_row(
            tree, path, *grow_branch(bins, labels, weights, rules, tree, path)
        )
        types = {"path": pa.list_(pa.list_(pa.int64()))}
        return pa.table(
            {name: pa.array([value], types.get(name)) for name, value in row.items()}
        )

    num_tasks = math.ceil(len(trees) * count * row_bytes(rules.edges) / _BYTES_PER_TASK)
    branches_df = (
        spark.createDataFrame(
            blocks.flatMap(serialize_row_batches), _ROW_BATCH_SCHEMA, verifySchema=False
        )
        .repartition(
            max(num_tasks, 4 * spark.sparkContext.defaultParallelism), "tree", "place"
        )
        .groupBy("tree", "place")
        .applyInArrow(fit_branch, _BRANCH_SCHEMA)
    )
    leaf_rows = [
        _branch_row(tree, path, [-1], [-1], [mean], []).values()
        for tree, path, mean in leaves
    ]
    table.write(
        branches_df.union(create_small_dataframe(spark, leaf_rows, _BRANCH_SCHEMA))
        if leaf_rows
        else branches_df
    )

    # Count one parent split per branch. This overcounts by one per tree, which is subtracted below.
    totals = (
        table.read(spark)
        .selectExpr("tree", "length(terms) DIV 4 + 1 AS nodes", "gains")
        .selectExpr("tree", "nodes", "posexplode_outer(gains)")
        .groupBy("tree", "pos")
        .agg(F.sum("col"), expr("sum(IF(pos > 0, 0, nodes))"))
        .collect()
    )
    for tree, feature, gain, _ in totals:
        if feature is not None:
            gains[tree][feature] += gain
    importances = np.mean(
        [tree_gains / (tree_gains.sum() or 1) for tree_gains in gains.values()], axis=0
    )
    return sum(num_nodes for *_, num_nodes in totals) - len(trees), importances.tolist()


def _traverse_branch(
    samples: np.ndarray, rows: np.ndarray, terms: np.ndarray, cuts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Route ``rows`` of the binned samples through a branch, yielding row and leaf indices.

    Each node is packed into one integer: its feature, its left child, and the number of bins above
    its cut. Adding a row's bin carries into the child index, selecting the right child, exactly
    when the bin is above the cut.

    Rows are processed in batches that fit in the CPU cache. Leaves point to themselves, so finished
    rows only need to be filtered out every few levels.
    """
    if not len(rows):
        return
    is_split = terms >= 0
    num_features = samples.shape[1]
    bin_bits = 8 * samples.itemsize
    split_counts = is_split.cumsum()
    node_bits = len(terms).bit_length()
    left_children = np.where(is_split, 2 * split_counts - 1, np.arange(len(terms)))
    packed = (terms.clip(0).astype(np.int64) << node_bits | left_children) << bin_bits
    packed[is_split.nonzero()] += 2**bin_bits - 1 - cuts.astype(np.int64)
    for batch in np.array_split(rows, math.ceil(len(rows) / _ROWS_PER_TRAVERSAL)):
        bins = samples.take(batch, 0).ravel()
        offsets = np.arange(0, len(batch) * num_features, num_features)
        nodes = np.zeros(len(batch), np.int64)
        while len(nodes):
            for _ in range(_LEVELS_PER_SWEEP):
                nodes = take_unchecked(packed, nodes)
                flat_indices = nodes >> (node_bits + bin_bits)
                flat_indices += offsets
                nodes += take_unchecked(bins, flat_indices)
                nodes >>= bin_bits
                nodes &= 2**node_bits - 1
            is_active = take_unchecked(is_split, nodes)
            if 8 * np.count_nonzero(is_active) < 7 * len(nodes):
                finished = (~is_active).nonzero()[0]
                active = is_active.nonzero()[0]
                leaves = take_unchecked(nodes, finished)
                yield take_unchecked(
                    batch, take_unchecked(offsets, finished) // num_features
                ), leaves - take_unchecked(split_counts, leaves)
                offsets = take_unchecked(offsets, active)
                nodes = take_unchecked(nodes, active)


def sum_leaf_predictions(
    tables: Sequence[BranchTable], trees: int, rows: DataFrame
) -> DataFrame:
    """Score ``_features`` with all trees and return the materialized ``_sum`` for each ``_id``.

    Leaf values are summed in fixed point, so the result does not depend on task order.
    """
    spark, edges = rows.sparkSession, tables[0].edges
    resolution = math.ulp(trees * (tables[0].largest or 1.0)) / 2**9
    num_blocks = max(
        math.ceil(rows.count() * row_bytes(edges) / _BYTES_PER_SCORED_BLOCK), 1
    )
    samples_df = rows.select(
        xxhash64("_id").alias("_draw"),
        vector_to_array(col("_features")).alias("_features"),
        col("_id").alias("_value"),
    )
    blocks = as_blocks(samples_df, edges, num_blocks, num_blocks)

    def score_block(pair):
        warm_up_allocator()
        branches, (block_id, bins, ids) = pair
        sums = np.zeros(len(ids), np.int64)
        all_rows_mask = np.ones(len(ids), bool)
        samples = np.ascontiguousarray(bins.T)
        for path, features, cuts, leaves in branches:
            quantized_leaves = np.rint(np.frombuffer(leaves) / resolution).astype(
                np.int64
            )
            nodes = np.frombuffer(features, np.int32), np.frombuffer(cuts, np.int32)
            for row_indices, leaf_indices in _traverse_branch(
                samples, _filter_rows_by_path(bins, path, all_rows_mask), *nodes
            ):
                np.add.at(
                    sums, row_indices, take_unchecked(quantized_leaves, leaf_indices)
                )
        return block_id, (ids, sums)

    def unpack_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, sums = (np.frombuffer(buffer, np.int64) for buffer in row.values())
            yield pa.record_batch({"_id": ids, "_sum": sums * resolution})

    branches_df = spark.read.schema(_BRANCH_SCHEMA).parquet(
        *(f"{table.folder}/branches" for table in tables)
    )
    packed_rdd = (
        branches_df.select("path", "terms", "cuts", "leaves")
        .coalesce(2 * spark.sparkContext.defaultParallelism)
        .rdd.mapPartitions(
            lambda branches: batched(map(tuple, branches), _BRANCHES_PER_BATCH)
        )
        .cartesian(blocks)
        .map(score_block)
        .reduceByKey(lambda a, b: (a[0], a[1] + b[1]), num_blocks, int)
        .map(lambda entry: tuple(values.tobytes() for values in entry[1]))
    )
    totals_df = spark.createDataFrame(packed_rdd, "ids binary, sums binary")
    totals_df = materialize_as_parquet(
        totals_df.mapInArrow(unpack_sums, "_id long, _sum double")
    )
    blocks.unpersist()
    return totals_df
