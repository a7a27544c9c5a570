"""Find the best split for each new leaf, from its histogram or, for small leaves local to one task, from its windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lagwise.models.histograms import (
    HISTOGRAM_UNITS,
    SplitCandidate,
    HistogramRequest,
    QuantizationScale,
    Split,
    HistogramStats,
)
from lagwise.models.trees import take_unchecked
from lagwise.settings import BoostSettings

# Cumulative histograms of a tree's newest leaves, keyed by leaf ID.
Level = dict[int, np.ndarray]

# A sort key packs the bin code into its top byte and the residual, offset to be non-negative, into the lower bits.
_CODE_SHIFT = 24
_COUNT_UNIT = 1 << _CODE_SHIFT
_UNIT_OFFSET = 2 * HISTOGRAM_UNITS


def build_next_level(
    parents: Level, request: HistogramRequest, histograms: Sequence[np.ndarray]
) -> Level:
    """Build cumulative histograms for the requested leaves, deriving their siblings by histogram subtraction."""
    sibling_pairs = {
        leaf: (old_leaf, new_leaf)
        for new_leaf, (old_leaf, *_) in enumerate(request.splits, start=1)
        for leaf in (old_leaf, new_leaf)
    }
    level = {}
    for leaf, histogram in zip(request.leaves, histograms):
        level[leaf] = histogram.cumsum(axis=2, dtype=np.int64)
        if sibling_pairs:
            old_leaf, new_leaf = sibling_pairs[leaf]
            level[old_leaf + new_leaf - leaf] = parents[old_leaf] - level[leaf]
    return level


def with_split_candidates(
    stats: HistogramStats,
    level: Level,
    scale: QuantizationScale,
    settings: BoostSettings,
) -> HistogramStats:
    """Return ``stats`` with its histograms replaced by the best split of each splittable leaf."""
    candidates = (
        find_best_split(leaf, histogram, scale, settings)
        for leaf, histogram in level.items()
    )
    return stats._replace(histograms=(), candidates=list(filter(None, candidates)))


def find_best_split(
    leaf: int, histogram: np.ndarray, scale: QuantizationScale, settings: BoostSettings
) -> SplitCandidate | None:
    """Return the split that reduces the squared error most. Ties go to the first candidate.

    Missing values are tried on both sides. If the leaf has none, they default to the larger child.
    """
    min_samples = settings.min_samples_leaf
    totals = histogram[:, 0, -1].tolist()
    if totals[0] < 2 * min_samples:
        return None
    weight_layer = scale.weight_layer
    missing = histogram[:, :, :1]
    counts = histogram[0].ravel()
    is_nonempty = np.append(True, counts[1:] != counts[:-1])
    best_score, best = -1.0, None
    for missing_right in (False, True)[: 1 + bool(missing[0].any())]:
        left_sums = (histogram - missing if missing_right else histogram).reshape(
            len(histogram), -1
        )
        is_valid = (
            is_nonempty
            & (left_sums[0] >= min_samples)
            & (left_sums[0] <= totals[0] - min_samples)
        )
        if weight_layer:
            is_valid &= (left_sums[2] > 0) & (left_sums[2] < totals[2])
        if not len(valid_indices := is_valid.nonzero()[0]):
            continue
        scores = _scores(
            take_unchecked(left_sums[1], valid_indices),
            take_unchecked(left_sums[weight_layer], valid_indices),
            totals,
            scale,
            settings,
        )
        if scores[best_pos := scores.argmax()] > best_score:
            best_score = float(scores[best_pos])
            best = (
                int(valid_indices[best_pos]),
                left_sums[:, valid_indices[best_pos]].copy(),
                missing_right,
            )
    if best is None:
        return None
    flat_index, left, missing_right = best
    feature, code = divmod(flat_index, histogram.shape[2])
    missing_right = missing_right or bool(
        not missing[0, feature, 0] and 2 * left[0] < totals[0]
    )
    return build_split_candidate(
        (leaf, feature, code, missing_right), best_score, left, totals, scale, settings
    )


def find_best_split_by_sorting(
    leaf: int,
    codes: np.ndarray,
    quantized_residuals: np.ndarray,
    scale: QuantizationScale,
    settings: BoostSettings,
) -> SplitCandidate | None:
    """Find the same split as :func:`find_best_split` by sorting equally weighted windows; ``codes`` has a row per feature.

    The cost scales with the number of windows, whereas a histogram search scales with the number of bins.
    """
    min_samples = settings.min_samples_leaf
    totals = [len(quantized_residuals), int(quantized_residuals.sum())]
    if (max_samples := totals[0] - min_samples) < min_samples:
        return None
    keys = codes.astype(np.uint32)
    keys <<= _CODE_SHIFT
    keys = np.bitwise_or(
        keys, (quantized_residuals + _UNIT_OFFSET).astype(np.uint32), order="C"
    )
    keys.sort()
    if len(features_with_missing := (keys[:, 0] < _COUNT_UNIT).nonzero()[0]):
        # Append a second copy of these features, with the missing-value code wrapped around so that it sorts last.
        keys = np.concatenate(
            [keys, np.sort(keys[features_with_missing] - _COUNT_UNIT)]
        )

    residuals = (keys[:, :max_samples] & (_COUNT_UNIT - 1)).astype(np.int64)
    residuals -= _UNIT_OFFSET
    residuals[:, min_samples - 1] = residuals[:, :min_samples].sum(axis=1)
    left_sums = residuals[:, min_samples - 1 :].cumsum(axis=1)
    scores = _scores(
        left_sums, np.arange(min_samples, max_samples + 1), totals, scale, settings
    )
    sorted_codes = keys[:, min_samples - 1 : max_samples + 1] >> _CODE_SHIFT
    scores *= sorted_codes[:, :-1] != sorted_codes[:, 1:]
    best_row, best_pos = divmod(int(scores.argmax()), scores.shape[1])

    left = np.array([min_samples + best_pos, left_sums[best_row, best_pos]])
    code = int(sorted_codes[best_row, best_pos])
    if best_row < len(codes):
        split_fields = (
            leaf,
            best_row,
            code,
            bool(keys[best_row, 0] >= _COUNT_UNIT and 2 * left[0] < totals[0]),
        )
    else:
        split_fields = (
            leaf,
            int(features_with_missing[best_row - len(codes)]),
            code + 1,
            True,
        )
    return build_split_candidate(
        split_fields, float(scores[best_row, best_pos]), left, totals, scale, settings
    )


def _scores(
    left_sums: np.ndarray,
    weights: np.ndarray,
    totals: list,
    scale: QuantizationScale,
    settings: BoostSettings,
) -> np.ndarray:
    """Score each split by how far its left residual sum deviates from its weight-proportional share of the total."""
    l2 = settings.l2_regularization / scale.weight_unit
    weights = weights + l2
    total_weight = totals[scale.weight_layer] + 2 * l2
    scores = left_sums.astype(np.float64)
    scores -= weights * (totals[1] / total_weight)
    scores *= scores
    weights *= total_weight - weights
    scores /= weights
    return scores


def build_split_candidate(
    split_fields: tuple,
    score: float,
    left: np.ndarray,
    totals: list,
    scale: QuantizationScale,
    settings: BoostSettings,
) -> SplitCandidate | None:
    """Build a candidate from the leading :class:`Split` fields and a score. Return ``None`` if the gain is not positive."""
    l2 = settings.l2_regularization / scale.weight_unit
    total_weight = totals[scale.weight_layer] + 2 * l2
    gain = (
        score * total_weight
        - totals[1] ** 2 * l2 / (total_weight * (total_weight - l2))
    ) / scale.weight_unit
    return (
        SplitCandidate(
            Split(*split_fields, gain * scale.sum_unit * scale.sum_unit),
            left,
            totals - left,
        )
        if gain > 0
        else None
    )
