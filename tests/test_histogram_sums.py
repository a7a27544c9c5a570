"""Histogram sums for large leaves are exact, regardless of the fraction of windows in the leaf."""

import numpy as np
import pytest

from lagwise.models.histograms import (
    HISTOGRAM_UNITS,
    MAX_ROWS,
    QuantizationScale,
    LagWindows,
)
from lagwise.operators.windows import lagged_view


@pytest.mark.parametrize("window, width, bins", [(1, 1, 256), (3, 3, 9), (4, 3, 256)])
@pytest.mark.parametrize("share", [0.01, 0.3, 0.85, 1])
@pytest.mark.parametrize("weighted", [False, True])
def test_sparse_and_dense_leaf_histograms_match_bincount(
    window, width, bins, share, weighted
):
    rng, count = np.random.default_rng(bins), 120_000
    codes = rng.integers(0, bins, (count + window, width), np.uint8)
    residuals = rng.uniform(-4, 4, count)
    weights = rng.random(count) if weighted else np.ones(count)
    leaf_indices = (rng.random(count) < share).nonzero()[0]
    scale = QuantizationScale(4.0, 1.0, weighted)
    windows = LagWindows(
        np.asfortranarray(codes), residuals, weights, np.zeros(count, bool), bins
    )
    stats = [
        np.ones(count),
        np.rint(weights * residuals / 4 * HISTOGRAM_UNITS),
        np.ceil(weights * HISTOGRAM_UNITS),
    ]
    features = lagged_view(codes, window)[leaf_indices].T
    expected = [
        [np.bincount(feature, stat[leaf_indices], bins) for feature in features]
        for stat in stats
    ]
    np.testing.assert_array_equal(
        windows.units(leaf_indices, scale), stats[1][leaf_indices]
    )
    np.testing.assert_array_equal(
        windows.histogram(leaf_indices, scale), expected[: 2 + weighted]
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_full_batch_in_single_bin_does_not_overflow(sign):
    codes = np.full((MAX_ROWS + 15, 6), 255, np.uint8)
    residuals = np.full(MAX_ROWS, float(sign))
    windows = LagWindows(codes, residuals, 1.0, np.zeros(MAX_ROWS, bool), 256)
    expected = np.zeros((2, 90, 256), np.int64)
    expected[:, :, 255] = [[MAX_ROWS], [sign * MAX_ROWS * HISTOGRAM_UNITS]]
    np.testing.assert_array_equal(
        windows.histogram(np.arange(MAX_ROWS), QuantizationScale(1.0, 1.0, False)),
        expected,
    )
