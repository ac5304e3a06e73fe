"""Test that rows shuffled to branches are encoded compactly and losslessly."""

import numpy as np
import pytest

from stockwright.models import binned, branches


@pytest.mark.parametrize(
    ("sizes", "term_bytes"),
    [([64, 2, 9, *[2] * 15], 4), ([300, 1, 2], 3), ([2], 1), ([5], 1)],
)
def test_byte_planes_pack_indicators_and_integer_labels_losslessly(sizes, term_bytes):
    rng = np.random.default_rng(6)
    edges = [list(range(size - 1)) for size in sizes]
    bins = np.array(
        [rng.integers(0, size, 50) for size in sizes], binned.bin_dtype(edges)
    )
    label_batches = [
        1.0 * rng.integers(0, 90_000, 50),
        rng.normal(size=50),
        np.zeros(50),
    ]
    encoded = [
        branches._encode_byte_planes(bins, labels, edges) for labels in label_batches
    ]
    assert encoded[0].shape == (term_bytes + 4, 50)
    decoded_bins, decoded_labels = branches._decode_byte_planes(encoded, edges)
    assert decoded_bins.dtype == bins.dtype and np.array_equal(
        decoded_bins, np.tile(bins, 3)
    )
    assert np.array_equal(decoded_labels, np.concatenate(label_batches))
