"""Test that the cost of growing a branch does not scale with categorical cardinality."""

from unittest.mock import patch

import numpy as np

from stockwright.models import branches


def test_one_hot_features_share_one_histogram_pass():
    level = np.arange(6100) % 61
    bins = (level == np.arange(1, 61)[:, None]).astype(np.uint8)
    labels = 7.0 * (level == 42)
    weights = np.ones(len(level), np.uint8)
    params = branches.Rules(
        [[0.5]] * 60, terms_per_split=60, min_leaf=4, max_depth=1, seed=7
    )
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        split_features, _, leaves, _ = branches.grow_branch(
            bins, labels, weights, params, 0, ()
        )
    assert split_features.tolist() == [41, -1, -1] and leaves.tolist() == [0, 7]
    assert bincount_spy.call_count < 10
