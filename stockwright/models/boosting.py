"""Gradient boosting on binned blocks, for training sets where MLlib's row objects are too slow.

Each tree level is one Spark job that aggregates histograms over all blocks. Only the smaller child
of a split is aggregated; its sibling is derived by histogram subtraction from the parent (Ke et
al., NeurIPS 2017). Similarly, root counts are the full training set's counts, computed once, minus
those of the tree's few out-of-bag rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from stockwright.models.binned import (
    Block,
    Edges,
    best_split,
    bin_count,
    make_rng,
    take_unchecked,
    warm_up_allocator,
    freeze_worker_gc,
)
from stockwright.session import register_pickle_by_value
from stockwright.sources.storage import read_json, write_json

if TYPE_CHECKING:
    from stockwright.models.trees import BoostingSettings

register_pickle_by_value(__name__)

# Each node's feature and last left bin, in level order. An unsplit node sends all rows left.
Splits = list[tuple[int, int]]
Tree = tuple[Splits, np.ndarray]

_TREES_PER_UPDATE = 8
_TREES_PER_CHECKPOINT = 40
_MAX_DIRECT_SUMS = 64
_LEVELS_PER_LOOKUP = 12
_CELLS_PER_BUNDLE = 256


@dataclass(frozen=True)
class BoostedTrees:
    """Equal-depth trees, each with split features (``terms``), thresholds (``edges``) and leaves."""

    depth: int
    trees: list[dict[str, list]]

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return an executor-side function mapping a (feature, row) array to summed leaf values."""
        trees = [
            (
                list(zip(tree["terms"], tree["edges"], strict=True)),
                np.array(tree["leaves"]),
            )
            for tree in self.trees
        ]
        return lambda features: sum(
            take_unchecked(leaves, _route_rows(features, splits))
            for splits, leaves in trees
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``_prediction``, the sum of every tree's leaf value for ``_features``."""
        predict_fn = self.predictor()

        def predict(features: pa.Array) -> pa.Array:
            feature_matrix = (
                features.flatten().to_numpy().reshape(len(features), -1).T.copy()
            )
            return pa.array(predict_fn(feature_matrix))

        features = vector_to_array(col("_features"))
        return rows.withColumn("_prediction", arrow_udf(predict, "double")(features))

    def save(self, folder: str) -> None:
        write_json(SparkSession.active(), f"{folder}/trees.json", asdict(self))

    @classmethod
    def load(cls, folder: str) -> BoostedTrees:
        return cls(**read_json(SparkSession.active(), f"{folder}/trees.json"))


def _route_rows(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each row's node index within the tree level below ``splits``."""
    node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for level in range(len(splits).bit_length()):
        goes_right = np.zeros(len(node_ids), bool)
        for node_id, (feature, threshold) in enumerate(
            splits[2**level - 1 : 2 ** (level + 1) - 1]
        ):
            goes_right |= (node_ids == node_id) & (bins[feature] > threshold)
        node_ids += node_ids + goes_right
    return node_ids


def _subtract_predictions(trees: Sequence[Tree], block: Block) -> Block:
    """Subtract the predictions of equal-depth trees from a block's residuals.

    Each batch of trees shares one lookup table of summed leaf values.
    """
    warm_up_allocator()
    block_id, bins, residuals = block
    depth = len(trees[0][0]).bit_length() if trees else 0
    for batch in batched(trees, max(_LEVELS_PER_LOOKUP // max(depth, 1), 1)):
        leaf_sums = np.zeros(1)
        lookup_indices = np.zeros(
            len(residuals), np.min_scalar_type(2 ** (depth * len(batch)))
        )
        for splits, leaves in batch:
            leaf_sums = np.add.outer(leaf_sums, leaves).ravel()
            lookup_indices = lookup_indices * len(leaves) + _route_rows(bins, splits)
        residuals = residuals - take_unchecked(leaf_sums, lookup_indices)
    return block_id, bins, residuals


def _bundle_features(edges: Edges) -> list[dict[int, int]]:
    """Group features into ``{feature: num_bins}`` bundles whose joint bin index fits in a byte."""
    bundles = []
    for num_bins, feature in sorted(
        (len(bounds) + 1, feature) for feature, bounds in enumerate(edges)
    ):
        num_bins = max(num_bins, 2)
        if (
            not bundles
            or math.prod(bundles[-1].values()) * num_bins > _CELLS_PER_BUNDLE
        ):
            bundles.append({})
        bundles[-1][feature] = num_bins
    return bundles


def _bin_totals(
    bundles: Sequence[dict[int, int]],
    bins: np.ndarray,
    amounts: np.ndarray | None = None,
) -> np.ndarray:
    """Sum ``amounts`` (or count rows if omitted) per feature and bin, in one pass per bundle."""
    totals = np.zeros((len(bins), max(bundles[-1].values())))
    for bundle in bundles:
        first_feature, *other_features = bundle
        joint_bins = bins[first_feature]
        for feature in other_features:
            joint_bins = joint_bins * bundle[feature] + bins[feature]
        joint_hist = np.bincount(joint_bins, amounts, math.prod(bundle.values()))
        for feature, num_bins in bundle.items():
            joint_hist = joint_hist.reshape(num_bins, -1)
            totals[feature, :num_bins], joint_hist = joint_hist.sum(
                axis=1
            ), joint_hist.sum(axis=0)
    return totals


def _subsample_mask(rng: np.random.Generator, rows: int, fraction: float) -> np.ndarray:
    """Return a Bernoulli sampling mask, using the top 24 of 32 raw random bits per row."""
    bits = rng.bit_generator.random_raw(math.ceil(rows / 2)).view(np.uint32)[:rows]
    return bits <= math.ceil(np.float32(fraction) * 2**24) * 2**8 - 1


def _sum_over_blocks(
    blocks: RDD[Block], block_fn: Callable[[Block], np.ndarray]
) -> np.ndarray:
    def map_partition(partition: Iterator[Block]) -> Iterator[np.ndarray]:
        freeze_worker_gc()
        return map(block_fn, partition)

    partial_sums = blocks.mapPartitions(map_partition)
    reduce_on_driver = blocks.getNumPartitions() <= _MAX_DIRECT_SUMS
    return (
        partial_sums.reduce(add) if reduce_on_driver else partial_sums.treeReduce(add)
    )


def _compute_histograms(
    blocks: RDD[Block],
    pending: Sequence[Tree],
    seeds: tuple[int, int],
    subsample: float,
    bundles: Sequence[dict[int, int]],
    counts: np.ndarray,
    splits: Splits,
    wanted: Sequence[int],
) -> np.ndarray:
    """Compute count and residual histograms for the ``wanted`` nodes below ``splits``.

    The predictions of the ``pending`` trees are subtracted from the residuals first. ``counts``
    holds the row counts per feature and bin across all blocks.
    """
    compute_totals = partial(_bin_totals, bundles)

    def compute_block_histograms(block: Block) -> np.ndarray:
        block_id, bins, residuals = block
        in_bag = _subsample_mask(make_rng(*seeds, block_id), len(residuals), subsample)
        if not splits:
            oob_counts = compute_totals(take_unchecked(bins, np.flatnonzero(~in_bag)))
            return np.array(
                [
                    [
                        -oob_counts,
                        compute_totals(
                            bins, _subtract_predictions(pending, block)[2] * in_bag
                        ),
                    ]
                ]
            )
        node_ids = _route_rows(bins, splits)
        node_hists = []
        for node_id in wanted:
            rows = np.flatnonzero(in_bag & (node_ids == node_id))
            _, node_bins, node_residuals = _subtract_predictions(
                pending,
                (block_id, take_unchecked(bins, rows), take_unchecked(residuals, rows)),
            )
            node_hists.append(
                [compute_totals(node_bins), compute_totals(node_bins, node_residuals)]
            )
        return np.array(node_hists)

    level_hists = _sum_over_blocks(blocks, compute_block_histograms)
    if not splits:
        level_hists[0, 0] += counts
    return level_hists


def _update_residuals(
    blocks: RDD[Block], trees: Sequence[Tree], checkpoint: bool
) -> RDD[Block]:
    updated = blocks.map(partial(_subtract_predictions, trees)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    if checkpoint:
        updated.checkpoint()
    updated.count()
    blocks.unpersist()
    return updated


def _tree_to_dict(tree: Tree, edges: Edges) -> dict[str, list]:
    splits, leaves = tree
    max_float = np.finfo(float).max
    thresholds = [
        edges[feature][bin_index] if bin_index < len(edges[feature]) else max_float
        for feature, bin_index in splits
    ]
    return {
        "terms": [feature for feature, _ in splits],
        "edges": thresholds,
        "leaves": leaves.tolist(),
    }


def train_boosted_trees(
    blocks: RDD[Block], step: float, edges: Edges, settings: BoostingSettings
) -> tuple[BoostedTrees, np.ndarray]:
    """Train the ensemble and return it with each feature's total gain. Unpersists ``blocks``.

    As in MLlib, the first tree has weight 1 and later trees are scaled by the learning rate.
    """
    num_bins = bin_count(edges)
    gains = np.zeros(len(edges))
    trees = []
    pending = []
    bundles = _bundle_features(edges)
    counts = _sum_over_blocks(blocks, lambda block: _bin_totals(bundles, block[1]))
    for tree_index in range(settings.trees):
        if len(pending) == _TREES_PER_UPDATE:
            blocks = _update_residuals(
                blocks, pending, tree_index % _TREES_PER_CHECKPOINT == 0
            )
            pending = []
        seeds = settings.seed, tree_index
        compute_hists = partial(
            _compute_histograms,
            blocks,
            pending,
            seeds,
            settings.subsample,
            bundles,
            counts,
        )
        splits, level_hists = [], compute_hists([], [0])
        node_stats = [level_hists[0, :, 0].sum(axis=1)]
        for depth in range(1, settings.depth + 1):
            node_stats = []
            for node_hist in level_hists:
                gain, feature, threshold, child_stats = best_split(
                    node_hist, min_leaf=1
                )
                gains[feature] += gain
                splits.append((feature, threshold if gain else num_bins - 1))
                node_stats.extend(
                    child_stats if gain else [child_stats.sum(axis=0), np.zeros(2)]
                )
            if depth < settings.depth:
                smaller_children = [
                    i + int(node_stats[i + 1][0] < node_stats[i][0])
                    for i in range(0, len(node_stats), 2)
                ]
                child_hists = compute_hists(splits, smaller_children)
                level_hists = level_hists.repeat(2, axis=0)
                level_hists[smaller_children] = child_hists
                level_hists[np.bitwise_xor(smaller_children, 1)] -= child_hists
        weights, sums = np.transpose(node_stats)
        leaf_values = (
            (settings.rate if tree_index else 1) * sums / np.maximum(weights, 1)
        )
        trees.append((splits, np.rint(leaf_values / step) * step))
        pending.append(trees[-1])
    blocks.unpersist()
    return (
        BoostedTrees(settings.depth, [_tree_to_dict(tree, edges) for tree in trees]),
        gains,
    )
