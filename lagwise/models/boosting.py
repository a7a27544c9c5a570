"""Histogram-based gradient boosting with squared-error loss: split selection, leaf values and early stopping.

The same learner is used at every data size. It never reads lag windows directly: it requests aggregate
statistics, which the caller computes in a single task or in a distributed pass. Each tree is fitted to the
residuals of all previous trees and grows level-wise until it has ``max_leaves`` leaves or ``max_depth`` levels.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from functools import reduce

import numpy as np

from lagwise.models import binning
from lagwise.models.histograms import (
    MOMENT_UNITS,
    SplitCandidate,
    HistogramRequest,
    QuantizationScale,
    Split,
    BoostingStep,
    HistogramStats,
    LagWindows,
)
from lagwise.models.splitting import build_next_level, with_split_candidates
from lagwise.models.trees import Model
from lagwise.settings import BoostSettings


class Learner:
    """The training state of one model.

    ``question`` holds the pending histogram request. Pass its result to :meth:`hear` and repeat until
    ``question`` is None.
    """

    def __init__(self, settings: BoostSettings):
        self._settings = settings
        self._trees: list[BoostingStep] = []
        self._squares: list[np.ndarray] = []
        self._weights = np.zeros(2)
        self._base = self._mean = 0.0
        self._n_samples = self._best = 0
        self._training = self._train()
        self.question: HistogramRequest | None = next(self._training)

    def hear(self, stats: HistogramStats) -> None:
        try:
            self.question = self._training.send(stats)
        except StopIteration:
            self.question = self._training = None

    def model(self, cuts: Sequence[np.ndarray], window_size: int) -> Model:
        """Return the trained model, truncated at the lowest validation error but never to fewer than one tree."""
        n_trees = min(max(self._best, 1), len(self._trees))
        total_weight = self._weights.sum() or 1.0
        variance = (
            self._squares[0].sum() / total_weight - (self._mean - self._base) ** 2
        )
        return {
            "n_features": window_size * len(cuts),
            "n_samples": self._n_samples,
            "base": self._base,
            "train_rmse": math.sqrt(self._squares[n_trees].sum() / total_weight),
            "baseline_rmse": math.sqrt(max(variance, 0.0)),
            "fit_rmse": [
                self._rmse(iteration, 0) for iteration in range(len(self._squares))
            ],
            "validation_rmse": [
                self._rmse(iteration, 1) for iteration in range(len(self._squares))
            ],
            "trees": [_tree_to_record(tree, cuts) for tree in self._trees[:n_trees]],
        }

    def _train(self) -> Generator[HistogramRequest, HistogramStats, None]:
        max_target, min_target, max_weight, min_weight = (
            (yield HistogramRequest()).extremes * [1, -1, 1, -1]
        ).tolist()
        if not max_weight > 0:
            self._squares.append(np.zeros(2))
            return
        scale = QuantizationScale(
            max_target - min_target or 1.0, max_weight, min_weight < max_weight
        )
        self._start(
            min_target,
            _dequantize_moments(
                (yield HistogramRequest([_constant_step(min_target)], scale)), scale
            ),
        )
        base_steps = [
            _constant_step(min_target),
            _constant_step(self._base - min_target),
        ]

        while True:
            steps = [*base_steps, *self._trees]
            is_last = len(self._trees) == self._settings.max_iter
            root_stats = yield HistogramRequest(
                steps, scale, leaves=[] if is_last else [0]
            )
            if self._stops_at(_dequantize_moments(root_stats, scale)[3]):
                return
            tree = _GrowingTree(scale, self._settings)
            level_stats = root_stats
            while next_leaves := tree.deepen(level_stats.candidates):
                level_stats = yield HistogramRequest(
                    steps, scale, list(tree.splits), next_leaves
                )
            if not tree.splits:
                break
            self._trees.append(BoostingStep(tree.splits, tree.values()))
            scale = scale._replace(
                reach=float(
                    root_stats.extremes[:2].max() + np.abs(self._trees[-1].values).max()
                )
            )

        # No further splits are possible, so the remaining rounds add empty trees without a pass over the data.
        self._trees.append(_constant_step(0.0))
        while not self._stops_at(self._squares[-1]):
            self._trees.append(_constant_step(0.0))

    def _start(self, target_offset: float, moments: np.ndarray) -> None:
        """Set the base prediction to the mean training target, or to the overall mean if all samples are held out."""
        counts, self._weights, sums, _ = moments
        self._n_samples, self._mean = int(counts.sum()), target_offset + float(
            sums.sum() / self._weights.sum()
        )
        self._base = (
            target_offset + float(sums[0] / self._weights[0])
            if self._weights[0]
            else self._mean
        )

    def _stops_at(self, squared_errors: np.ndarray) -> bool:
        """Record the squared errors after the latest tree and return whether training should stop."""
        # Clamp the training error: adding a tree can only increase it through rounding.
        self._squares.append(
            np.minimum(squared_errors, [self._squares[-1][0], np.inf])
            if self._squares
            else squared_errors
        )
        if not self._weights[1] or self._rmse(-1, 1) < self._rmse(self._best, 1):
            self._best = len(self._trees)
        should_stop_early = (
            len(self._trees) - self._best >= self._settings.n_iter_no_change
        )
        return should_stop_early or len(self._trees) == self._settings.max_iter

    def _rmse(self, iteration: int, subset: int) -> float | None:
        return (
            math.sqrt(self._squares[iteration][subset] / self._weights[subset])
            if self._weights[subset]
            else None
        )


def boost(batches: Sequence[LagWindows], settings: BoostSettings) -> Learner:
    """Train on in-memory batches of lag windows within a single task."""
    learner, n_applied_steps, level = Learner(settings), 0, {}
    while request := learner.question:
        batches, n_applied_steps = [
            windows.less(request.steps[n_applied_steps:]) for windows in batches
        ], len(request.steps)
        stats = reduce(
            HistogramStats.plus,
            (windows.answer(request._replace(steps=())) for windows in batches),
        )
        level = build_next_level(level, request, stats.histograms)
        learner.hear(with_split_candidates(stats, level, request.scale, settings))
    return learner


class _GrowingTree:
    """A tree under construction that tracks each leaf's totals per histogram layer."""

    def __init__(self, scale: QuantizationScale, settings: BoostSettings):
        self.splits: list[Split] = []
        self._scale = scale
        self._settings = settings
        self._depth = 0
        self._totals: dict[int, np.ndarray] = {}

    def deepen(self, candidates: Sequence[SplitCandidate]) -> list[int]:
        """Grow the tree by one level and return the leaves whose histograms are needed next.

        Splits are applied in descending order of gain, up to ``max_leaves``. Only the smaller leaf of each sibling
        pair that can still be split is returned; the larger one is derived by histogram subtraction.
        """
        settings, next_leaves = self._settings, []
        remaining_splits = settings.max_leaves - 1 - len(self.splits)
        for split, left, right in sorted(
            candidates, key=lambda candidate: -candidate.split.gain
        )[:remaining_splits]:
            self.splits.append(split)
            self._totals |= {split.leaf: left, len(self.splits): right}
            smaller, larger = sorted(
                (split.leaf, len(self.splits)), key=lambda leaf: self._totals[leaf][0]
            )
            if self._totals[larger][0] >= 2 * settings.min_samples_leaf:
                next_leaves.append(smaller)
        self._depth += 1
        is_full = (
            self._depth == settings.max_depth
            or len(self._totals) == settings.max_leaves
        )
        return [] if is_full else next_leaves

    def values(self) -> np.ndarray:
        scale = self._scale
        totals = np.transpose(list(self._totals.values()))
        weights = (
            totals[scale.weight_layer] * scale.weight_unit
            + self._settings.l2_regularization
        )
        return self._settings.learning_rate * totals[1] * scale.sum_unit / weights


def _constant_step(value: float) -> BoostingStep:
    return BoostingStep((), np.array([value]))


def _dequantize_moments(stats: HistogramStats, scale: QuantizationScale) -> np.ndarray:
    unit = scale.heaviest / MOMENT_UNITS
    return stats.moments.astype(float) * [
        [1],
        [unit],
        [unit * scale.reach],
        [unit * scale.reach * scale.reach],
    ]


def _tree_to_record(tree: BoostingStep, cuts: Sequence[np.ndarray]) -> dict:
    return {
        "leaf": [split.leaf for split in tree.splits],
        "feature": [split.feature for split in tree.splits],
        "threshold": [
            binning.threshold(cuts, split.feature, split.code) for split in tree.splits
        ],
        "missing_right": [split.missing_right for split in tree.splits],
        "gain": [split.gain for split in tree.splits],
        "value": tree.values.tolist(),
    }
