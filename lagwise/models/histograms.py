"""Per-task histogram aggregation: sum the residuals of training windows by feature and bin code.

Values are quantized to integers, so all sums are exact. The totals, and therefore the model, are
bit-identical regardless of how the windows are partitioned.

A *histogram* has the shape (layers, features, bins). Its layers hold the window counts, the weighted
residual sums and, only for non-uniform weights, the weight sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lagwise.models.trees import take_unchecked, apply_split

# Row limit per LagWindows batch, so that its moments fit in 64 bits.
MAX_ROWS = 1 << 19
# Quantization units in the largest residual or weight. Histograms fit in 64 bits for up to four trillion windows.
HISTOGRAM_UNITS = 1 << 21
MOMENT_UNITS = 1 << 43

# The row count is packed into the low bits of an integer, and the residual sum into the remaining bits.
_COUNT_BITS = MAX_ROWS.bit_length()
# Up to this many windows, a single call for all features is cheaper than one call per feature.
_SMALL_WINDOW_COUNT = 768
# With at least this many windows, it is faster to aggregate two features at once, keyed by their pair of bin codes.
_LARGE_WINDOW_COUNT = 14_000
# Windows per chunk when summing and transposing, sized to keep the working set in the CPU cache.
_SUM_CHUNK_SIZE = 100_000
_TRANSPOSE_CHUNK_SIZE = 512


class Split(NamedTuple):
    """A split that moves the windows of ``leaf`` whose ``feature`` has a bin code above ``code`` into a new leaf."""

    leaf: int
    feature: int
    code: int
    missing_right: bool
    gain: float


class BoostingStep(NamedTuple):
    """A completed tree. A tree without splits predicts a constant."""

    splits: Sequence[Split]
    values: np.ndarray


class QuantizationScale(NamedTuple):
    """Upper bounds used for quantization: ``reach`` for absolute residuals and ``heaviest`` for weights."""

    reach: float
    heaviest: float
    is_weighted: bool

    @property
    def sum_unit(self) -> float:
        return self.reach * self.heaviest / HISTOGRAM_UNITS

    @property
    def weight_unit(self) -> float:
        return self.heaviest / HISTOGRAM_UNITS if self.is_weighted else self.heaviest

    @property
    def weight_layer(self) -> int:
        return 2 if self.is_weighted else 0


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``leaves`` in the current tree, using the residuals after applying ``steps``.

    A request without ``splits`` also returns the extremes and, if ``scale`` is set, the moments.
    The ``steps`` of the model's earlier requests are a prefix of this request's ``steps``.
    """

    steps: Sequence[BoostingStep] = ()
    scale: QuantizationScale | None = None
    splits: Sequence[Split] = ()
    leaves: Sequence[int] = ()


class SplitCandidate(NamedTuple):
    """A leaf's best split, with the totals of its left and right children per histogram layer."""

    split: Split
    left: np.ndarray
    right: np.ndarray


class HistogramStats(NamedTuple):
    """The statistics computed for a :class:`HistogramRequest`.

    ``extremes`` holds the maximum residual, negated residual, weight and negated weight. ``moments`` holds the
    count and the sums of weights, weighted residuals and weighted squares, for both training and held-out windows.
    Once all windows are aggregated, ``candidates`` replaces ``histograms``.
    """

    extremes: np.ndarray = np.full(4, -np.inf)
    moments: np.ndarray = np.zeros((4, 2), object)
    histograms: Sequence[np.ndarray] = ()
    candidates: Sequence[SplitCandidate] = ()

    def plus(self, other: HistogramStats) -> HistogramStats:
        histograms = [
            np.add(*pair, dtype=np.int64)
            for pair in zip(self.histograms, other.histograms)
        ]
        return HistogramStats(
            np.maximum(self.extremes, other.extremes),
            self.moments + other.moments,
            histograms,
        )


class LagWindows(NamedTuple):
    """One model's lag windows over consecutive binned rows.

    Each trailing row of ``codes`` is the target for the rows preceding it, unless its residual is NaN.
    A lag feature is a shifted view of its column, so the windows themselves are never materialized or transferred.
    Performance is best when ``codes`` is in column-major order.
    """

    codes: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray | float
    held_out: np.ndarray
    bins: int

    def less(self, steps: Sequence[BoostingStep]) -> LagWindows:
        """Return these windows with the predictions of ``steps`` subtracted from their residuals, in order."""
        residuals = self.residuals
        for splits, leaf_values in steps:
            residuals = residuals - take_unchecked(leaf_values, self.leaves(splits))
        return self._replace(residuals=residuals)

    def answer(self, request: HistogramRequest) -> HistogramStats:
        steps, scale, splits, requested_leaves = request
        windows = self.less(steps)
        leaf_ids = self.leaves(splits)
        is_training = ~(np.isnan(self.residuals) | self.held_out)
        if requested_leaves:
            windows = windows._replace(codes=np.stack(list(self.codes.T), axis=1))
        histograms = [
            windows.histogram(((leaf_ids == leaf) & is_training).nonzero()[0], scale)
            for leaf in requested_leaves
        ]
        return (HistogramStats() if splits else windows.totals(scale))._replace(
            histograms=histograms
        )

    def leaves(self, splits: Sequence[Split]) -> np.ndarray:
        """Return each window's leaf ID in the tree defined by ``splits``."""
        columns = np.ascontiguousarray(self.codes.T)
        leaf_ids = np.zeros(len(self.residuals), np.uint8)
        for new_leaf, (leaf, feature, code, missing_right, _) in enumerate(
            splits, start=1
        ):
            lag, column = divmod(feature, len(columns))
            right_mask = goes_right(
                columns[column, lag : lag + len(leaf_ids)], code, missing_right
            )
            apply_split(leaf_ids, right_mask, leaf, new_leaf)
        return leaf_ids

    def histogram(self, numbers: np.ndarray, scale: QuantizationScale) -> np.ndarray:
        """Build the histogram for the window indices in ``numbers``, which must be in ascending order."""
        rows = np.ascontiguousarray(self.codes)
        n_features = (len(rows) - len(self.residuals)) * rows.shape[1]
        # A window's features are contiguous bytes. An odd feature count is padded to even with the following byte.
        shape = len(self.residuals), n_features + n_features % 2
        features = np.ndarray(shape, np.uint8, rows, strides=(rows.shape[1], 1))
        layers = np.zeros((2 + scale.is_weighted, shape[1], self.bins), np.int64)
        for start in range(0, len(numbers), _SUM_CHUNK_SIZE):
            chunk = numbers[start : start + _SUM_CHUNK_SIZE]
            amounts = [(self.units(chunk, scale) << _COUNT_BITS) + 1]
            if scale.is_weighted:
                weights = np.ceil(
                    self._weights_at(chunk) / scale.heaviest * HISTOGRAM_UNITS
                )
                amounts.append(np.full(len(chunk), weights, np.int64))
            (
                _accumulate_per_feature
                if len(chunk) < _LARGE_WINDOW_COUNT
                else _accumulate_feature_pairs
            )(layers[1:], features, chunk, amounts)
        np.bitwise_and(layers[1], (1 << _COUNT_BITS) - 1, out=layers[0])
        layers[1] >>= _COUNT_BITS
        return layers[:, :n_features]

    def units(self, numbers: np.ndarray, scale: QuantizationScale) -> np.ndarray:
        """Quantize the weighted residuals of the selected windows to integers in units of ``scale.sum_unit``."""
        relative_weights = self._weights_at(numbers) / scale.heaviest
        return np.rint(
            relative_weights
            * take_unchecked(self.residuals, numbers)
            / scale.reach
            * HISTOGRAM_UNITS
        ).astype(np.int64)

    def _weights_at(self, numbers: np.ndarray) -> np.ndarray:
        """Return the weights of the selected windows, or the scalar weight shared by all windows."""
        return (
            self.weights[numbers]
            if isinstance(self.weights, np.ndarray)
            else np.float64(self.weights)
        )

    def totals(self, scale: QuantizationScale | None) -> HistogramStats:
        """Compute the extremes and, if ``scale`` is given, the moments."""
        has_target = ~np.isnan(self.residuals)
        residuals = self.residuals[has_target]
        weights = self._weights_at(has_target)
        if not len(residuals):
            return HistogramStats()
        extremes = np.array(
            [residuals.max(), -residuals.min(), weights.max(), -weights.min()]
        )
        if scale is None:
            return HistogramStats(extremes)
        terms = np.full(len(residuals), weights / scale.heaviest * MOMENT_UNITS)
        scaled_residuals = residuals / scale.reach
        holdout_indices = self.held_out[has_target].nonzero()[0]
        quantized = np.empty(len(scaled_residuals), np.int64)
        moments = [(len(scaled_residuals), len(holdout_indices))]
        for _ in range(3):
            np.rint(terms, out=quantized, casting="unsafe")
            moments.append(
                (int(quantized.sum()), int(quantized[holdout_indices].sum()))
            )
            terms *= scaled_residuals
        return HistogramStats(
            extremes,
            np.array(
                [(total - holdout, holdout) for total, holdout in moments], object
            ),
        )


def goes_right(codes: np.ndarray, threshold: int, missing_right: bool) -> np.ndarray:
    """Return a mask of the bin ``codes`` that a split at ``threshold`` sends to its right child (the new leaf)."""
    # Subtracting one wraps the missing-value code around to the maximum unsigned value.
    return codes - 1 >= threshold if missing_right else codes > threshold


def _accumulate_per_feature(
    layers: np.ndarray,
    features: np.ndarray,
    numbers: np.ndarray,
    amounts: Sequence[np.ndarray],
) -> None:
    """Accumulate each layer's ``amounts`` in place by feature and bin, for the window indices in ``numbers``."""
    codes = _take_rows(features, numbers)
    for layer, layer_amounts in zip(layers, amounts):
        if len(numbers) <= _SMALL_WINDOW_COUNT:
            flat_indices = codes + np.arange(0, layer.size, layer.shape[1])
            np.add.at(
                layer.reshape(-1),
                flat_indices.ravel(),
                layer_amounts.repeat(len(layer)),
            )
        else:
            for bin_sums, feature_codes in zip(layer, codes.T):
                np.add.at(bin_sums, feature_codes.astype(np.intp), layer_amounts)


def _accumulate_feature_pairs(
    layers: np.ndarray,
    features: np.ndarray,
    numbers: np.ndarray,
    amounts: Sequence[np.ndarray],
) -> None:
    """Like :func:`_accumulate_per_feature`, but halve the additions by using the marginals of pairwise joint histograms."""
    span = features[numbers[0] : numbers[-1] + 1]
    if 4 * len(span) < 5 * len(numbers):
        # The selection is dense, so adding zeros for the unselected windows is cheaper than gathering the selected ones.
        pairs = span.view("<u2").T
        padded_amounts = np.zeros((len(layers), len(span)), np.int64)
        for padded, layer_amounts in zip(padded_amounts, amounts):
            padded[numbers - numbers[0]] = layer_amounts
        amounts = padded_amounts
    else:
        pairs = np.empty((features.shape[1] // 2, len(numbers)), np.uint16)
        for start in range(0, len(numbers), _TRANSPOSE_CHUNK_SIZE):
            chunk = slice(start, start + _TRANSPOSE_CHUNK_SIZE)
            pairs[:, chunk] = _take_rows(features, numbers[chunk]).view("<u2").T
    n_bins = layers.shape[2]
    for layer, layer_amounts in zip(layers, amounts):
        joint = np.zeros((n_bins, 256), np.int64)
        marginals = np.zeros((len(pairs) + 1, 2, n_bins), np.int64)
        for pair, cumulative in zip(pairs, marginals[1:]):
            np.add.at(joint.reshape(-1), np.ascontiguousarray(pair), layer_amounts)
            cumulative[:] = joint.sum(axis=0)[:n_bins], joint.sum(axis=1)
        # The joint histogram is never reset. Differences of its marginals are exact even after integer overflow.
        layer += np.diff(marginals, axis=0).reshape(layer.shape)


def _take_rows(features: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Return ``features[numbers]``, gathering each row as a single element."""
    return (
        features.view(f"V{features.shape[1]}")[:, 0][numbers]
        .view(np.uint8)
        .reshape(-1, features.shape[1])
    )
