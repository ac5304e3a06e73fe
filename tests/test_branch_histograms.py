"""Test that branches scan only the smaller child of each split and match the reference tree."""

import numpy as np
import pytest

from stockwright.models import branches
from tests.test_branches import predict_with_reference_tree


def test_only_smaller_child_of_split_is_scanned(monkeypatch):
    scan_sizes, original_tally = [], branches._tally

    def spy_tally(table, columns, rows):
        scan_sizes.append(len(columns) * len(rows.places))
        return original_tally(table, columns, rows)

    monkeypatch.setattr(branches, "_tally", spy_tally)
    level = np.arange(6100) % 61
    bins = (level == np.arange(1, 61)[:, None]).astype(np.uint8)
    labels = 2.0 ** level.clip(50)
    weights = np.ones(len(level), np.uint8)
    params = branches.Rules(
        [[0.5]] * 60, terms_per_split=60, min_leaf=4, max_depth=30, seed=7
    )
    split_features, *_ = branches.grow_branch(bins, labels, weights, params, 0, ())
    assert split_features[split_features >= 0].tolist() == list(range(59, 49, -1))
    assert sum(scan_sizes) == 6100 + 10 * 100


@pytest.mark.parametrize("sizes", [(9, 2, 5, 1), (300, 2, 40), (2, 2, 2)])
@pytest.mark.parametrize("largest", [1000, 2**41])
def test_branch_matches_reference_tree_across_bin_counts_and_label_ranges(
    sizes, largest
):
    rng = np.random.default_rng(4)
    bins = np.array([rng.integers(0, size, 1100) for size in sizes], np.uint16)
    labels = rng.integers(-largest, largest, 1100)
    weights = rng.integers(1, 4, 1100, np.uint8)
    assert (
        branches._WeightSumPacker.of(weights, 1.0 * weights * labels).unit is None
    ) == (largest > 1000)
    params = branches.Rules(
        [list(range(size - 1)) for size in sizes], len(sizes), 20, 6, 7
    )
    features, thresholds, leaves, _ = branches.grow_branch(
        bins, 1.0 * labels, weights, params, 0, ()
    )
    samples = np.ascontiguousarray(bins.T)
    actual = np.zeros(1100)
    for rows, leaf_ids in branches._traverse_branch(
        samples, np.arange(1100), features, thresholds[features >= 0]
    ):
        actual[rows] = leaves[leaf_ids]
    expected = predict_with_reference_tree(
        samples.repeat(weights, 0), labels.repeat(weights), samples, 20, 6
    )
    assert actual.tolist() == expected.tolist()
