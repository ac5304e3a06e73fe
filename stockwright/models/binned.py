"""Distributed blocks of binned features, and histogram-based split finding.

A row takes one byte per feature and eight for its label. Blocks depend only on the data, and labels
are quantized so that their floating-point sums are exact. Splits are therefore independent of the
cluster configuration and task order.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rint, xxhash64

from stockwright.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Block ID, bin indices of shape (feature, row), and each row's label or ID.
Block = tuple[int, np.ndarray, np.ndarray]
# Ascending bin edges for each feature. A value equal to an edge falls in the lower bin.
Edges = list[list[float]]

_EDGE_SAMPLE_ROWS = 65_536
_BYTES_PER_BLOCK = 2_500_000
# Multiples of this block count divide evenly across common core counts.
_BLOCKS_PER_SET = 24
# Safety factor for rows repeated by bootstrap sampling, and for residuals larger than their labels.
_HEADROOM = 16
_ALLOCATOR_WARMUP_BYTES = 30_000_000
_MAX_GC_TRACKED_OBJECTS = 20_000


def warm_up_allocator() -> None:
    """Allocate and free a large array so that temporary arrays reuse memory instead of new pages.

    glibc retains free memory up to twice the size of the largest array freed so far.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def freeze_worker_gc() -> None:
    """Exclude a worker's loaded libraries from cyclic garbage collection.

    Workers run a collection after every task, which takes longer than building one tree level.
    Objects created by later tasks are collected as usual.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select in-range ``indices`` along the last axis. Wrap mode is faster than bounds checking."""
    return values.take(indices, -1, mode="wrap")


def _compute_column_edges(values: np.ndarray, max_bins: int) -> list[float]:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > max_bins:
        indices = np.searchsorted(
            counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
        )
        midpoints = midpoints[np.unique(indices.clip(max=len(midpoints) - 1))]
    return midpoints.tolist()


def compute_bin_edges(
    df: DataFrame, num_rows: int, numeric_cols: Sequence[str], max_bins: int
) -> Edges:
    """Compute quantile bin edges for each column from a deterministic sample, as in MLlib."""
    stride = max(num_rows // _EDGE_SAMPLE_ROWS, 1)
    sample_df = df.filter(xxhash64(lit("edges"), *df.columns) % stride == 0)
    columns = (
        sample_df.select(*(col(c).cast("double") for c in numeric_cols))
        .toArrow()
        .columns
    )
    return [_compute_column_edges(column.to_numpy(), max_bins) for column in columns]


def bin_count(edges: Edges) -> int:
    """Return the maximum number of bins across features."""
    return max(map(len, edges)) + 1


def bin_dtype(edges: Edges) -> np.dtype:
    """Return the smallest dtype that can hold every bin index."""
    return np.min_scalar_type(bin_count(edges) - 1)


def row_bytes(edges: Edges) -> int:
    """Return the size in bytes of one row in a block."""
    return len(edges) * bin_dtype(edges).itemsize + 8


def as_blocks(df: DataFrame, edges: Edges, blocks: int, partitions: int) -> RDD[Block]:
    """Build cached blocks from ``_features`` and ``_value``, bucketed by the ``_draw`` hash.

    Rows are binned map-side, then shuffled once, in serialized chunks, to their target partition.
    """
    index_dtype = bin_dtype(edges)
    value_dtype = {"double": "f8", "bigint": "i8"}[dict(df.dtypes)["_value"]]
    num_partitions = min(partitions, blocks)
    num_features = len(edges)

    def bin_and_serialize(batches):
        for batch in filter(len, batches):
            features = (
                batch["_features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), num_features)
            )
            bins = np.array(
                [np.searchsorted(*pair) for pair in zip(edges, features.T)], index_dtype
            )
            hashes, values = batch["_draw"].to_numpy(), batch["_value"].to_numpy()
            partition_ids = hashes % blocks % num_partitions
            order = partition_ids.argsort()
            groups = np.split(order, np.flatnonzero(np.diff(partition_ids[order])) + 1)
            chunks = [
                [take_unchecked(x, indices).tobytes() for indices in groups]
                for x in (hashes, bins, values)
            ]
            shuffle_keys = [int(partition_ids[indices[0]]) for indices in groups]
            yield pa.record_batch(
                [shuffle_keys, *chunks], ["task", "draws", "bins", "labels"]
            )

    def assemble_blocks(records):
        chunks = [
            (
                np.frombuffer(hashes, np.int64),
                np.frombuffer(bins, index_dtype).reshape(num_features, -1),
                np.frombuffer(values, value_dtype),
            )
            for _, (hashes, bins, values) in records
        ]
        if chunks:
            hashes, bins, values = map(np.hstack, zip(*chunks))
            block_ids = hashes % blocks
            for block_id in np.unique(block_ids).tolist():
                indices = np.flatnonzero(block_ids == block_id)
                indices = indices[hashes[indices].argsort()]
                yield block_id, take_unchecked(bins, indices), values[indices]

    return (
        df.mapInArrow(
            bin_and_serialize, "task long, draws binary, bins binary, labels binary"
        )
        .rdd.map(lambda row: (row[0], row[1:]))
        .partitionBy(num_partitions, int)
        .mapPartitions(assemble_blocks)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def build_training_blocks(
    df: DataFrame, num_rows: int, features: Column, label: str, edges: Edges
) -> tuple[RDD[Block], float]:
    """Return all rows as blocks, with one partition per core, and the label quantization step.

    The step is a power of two smaller than 4e-15 times the sum of the absolute label values.
    """
    abs_label_sum = df.selectExpr(f"sum(abs(double({label})))").first()[0]
    step = math.ulp(_HEADROOM * (abs_label_sum or 1.0))
    training_df = df.select(
        xxhash64(*df.columns).alias("_draw"),
        features.alias("_features"),
        (rint(col(label).cast("double") / step) * step).alias("_value"),
    )
    num_sets = math.ceil(
        num_rows * row_bytes(edges) / (_BLOCKS_PER_SET * _BYTES_PER_BLOCK)
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        as_blocks(
            training_df, edges, num_sets * _BLOCKS_PER_SET, max(num_cores, num_sets)
        ),
        step,
    )


def make_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    """Create a random number generator that is reproducible across task retries."""
    return np.random.default_rng([seed % 2**64, *stream_ids])


def histogram(
    bins: np.ndarray, weights: np.ndarray | None, sums: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute the total row weight and label sum per feature and bin."""
    totals = np.empty((2, len(bins), num_bins))
    for feature, column in enumerate(bins):
        column = column.astype(np.intp)
        totals[:, feature] = np.bincount(column, weights, num_bins), np.bincount(
            column, sums, num_bins
        )
    return totals


def split_gains(
    left_weight: np.ndarray,
    left_sum: np.ndarray,
    total_weight: np.ndarray,
    total_sum: np.ndarray,
    min_leaf: int,
) -> np.ndarray:
    """Return each split's squared error reduction; 0 if a child's weight is below ``min_leaf``."""
    right_weight = total_weight - left_weight
    gains = (left_sum * total_weight - total_sum * left_weight) ** 2
    gains /= np.maximum(left_weight * right_weight * total_weight, 1)
    return gains * (np.minimum(left_weight, right_weight) >= min_leaf)


def best_split(totals: np.ndarray, min_leaf: int) -> tuple[float, int, int, np.ndarray]:
    """Return the best split's gain, feature, last left bin, and per-child weight and label sum."""
    left_stats = totals.cumsum(axis=2)
    parent_stats = left_stats[:, 0, -1]
    gains = split_gains(*left_stats, *parent_stats, min_leaf)
    feature, threshold = map(int, np.unravel_index(gains.argmax(), gains.shape))
    child_stats = np.array(
        [
            left_stats[:, feature, threshold],
            parent_stats - left_stats[:, feature, threshold],
        ]
    )
    return float(gains[feature, threshold]), feature, threshold, child_stats
