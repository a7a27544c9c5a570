"""Batched forward-backward inference for linear-chain CRFs with two labels, bad (0) and good (1).

The score of a label sequence is the sum of ``emissions`` over its good positions, plus ``transitions[a, b]``
for each transition from label ``a`` to ``b``. Messages are passed as log odds of good versus bad.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lagwise.llm.arrays import offsets_to_row_indices, run_offsets
from lagwise.llm.fitting import sigmoid


class Posterior(NamedTuple):
    """Per-position marginals of the good label, plus expected transition counts and log partition summed over chains."""

    good: np.ndarray
    transitions: np.ndarray
    log_partition: float


class ChainBatch:
    """A batch of non-empty chains processed in lockstep. Chain ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, offsets: np.ndarray):
        timesteps = np.arange(offsets[-1]) - offsets[offsets_to_row_indices(offsets)]
        order = np.argsort(timesteps, kind="stable")
        self.lasts = offsets[1:] - 1
        self.followers = order[len(offsets) - 1 :]
        self._steps = run_offsets(timesteps[self.followers])

    def posterior(self, emissions: np.ndarray, transitions: np.ndarray) -> Posterior:
        (bad_bad, bad_good), (good_bad, good_good) = transitions
        forward = emissions.copy()
        backward = emissions.copy()
        for start, stop in zip(self._steps[:-1], self._steps[1:]):
            idx = self.followers[start:stop]
            log_odds = forward[idx - 1]
            forward[idx] += np.logaddexp(bad_good, log_odds + good_good) - np.logaddexp(
                bad_bad, log_odds + good_bad
            )
        for start, stop in zip(self._steps[-2::-1], self._steps[:0:-1]):
            idx = self.followers[start:stop]
            log_odds = backward[idx]
            backward[idx - 1] += np.logaddexp(
                good_bad, log_odds + good_good
            ) - np.logaddexp(bad_bad, log_odds + bad_good)

        left = forward[self.followers - 1]
        right = backward[self.followers]
        pair_scores = np.stack(
            [
                np.full(len(left), bad_bad),
                bad_good + right,
                good_bad + left,
                good_good + left + right,
            ]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
        )
        log_partition = (
            np.logaddexp(bad_bad, left + good_bad).sum()
            + np.logaddexp(0, forward[self.lasts]).sum()
        )
        return Posterior(
            sigmoid(forward + backward - emissions),
            expected_counts,
            float(log_partition),
        )
