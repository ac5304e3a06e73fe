"""Test that optimised boosting histograms exactly match a naive pass over the sampled rows."""

import numpy as np
import pytest

from stockwright.models import binned, boosting

SIZES = [256, 2, 40, 1, 2, 200]


@pytest.mark.parametrize("share", [0.3, 0.9, 1.0])
def test_bundled_histograms_match_naive_histograms(spark, share):
    rng = np.random.default_rng(2)
    bins = np.array([rng.integers(0, size, 5001) for size in SIZES], np.uint8)
    labels = rng.integers(-99, 99, 5001).astype(float)
    pending_trees = [
        ([(0, 30 * n), (1, 0), (2, n)], np.arange(4.0) * n) for n in range(7)
    ]
    residuals = labels - sum(
        leaves[boosting._route_rows(bins, splits)] for splits, leaves in pending_trees
    )
    sampled = binned.make_rng(7, 3, 0).random(5001, np.float32) < share

    bundles = boosting._bundle_features([list(range(size - 1)) for size in SIZES])
    assert len(bundles) == 4
    blocks = spark.sparkContext.parallelize([(0, bins, labels)], 1)
    common_args = (
        blocks,
        pending_trees,
        (7, 3),
        share,
        bundles,
        boosting._bin_totals(bundles, bins),
    )
    for splits, node_index, mask in ([], 0, sampled), (
        [(2, 9)],
        1,
        sampled & (bins[2] > 9),
    ):
        expected = binned.histogram(bins[:, mask], None, residuals[mask], 256)
        assert np.array_equal(
            boosting._compute_histograms(*common_args, splits, [node_index]), [expected]
        )
