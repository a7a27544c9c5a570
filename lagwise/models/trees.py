"""A trained boosted-tree model, represented as a plain record that can be stored in one struct value.

A tree starts as leaf 0. Split ``s`` moves the rows of one leaf whose feature exceeds a
threshold into the new leaf ``s + 1``. The prediction is ``base`` plus one leaf value per tree.
"""

from __future__ import annotations

from typing import Any

import numpy as np

Model = dict[str, Any]

# train_rmse is the retained trees' error on all training windows; baseline_rmse is the targets' standard deviation.
# Both learning curves start at the base prediction and have an entry for every tree trained, retained or not.
MODEL_TYPE = """struct<
    n_features: int, n_samples: bigint, base: double, train_rmse: double, baseline_rmse: double,
    fit_rmse: array<double>, validation_rmse: array<double>,
    trees: array<struct<
        leaf: array<smallint>, feature: array<int>, threshold: array<double>,
        missing_right: array<boolean>, gain: array<double>, value: array<double>>>>"""


def predict(model: Model, features: np.ndarray) -> np.ndarray:
    """Return predictions for a matrix with one row per feature, treating NaN as missing."""
    if len(features) != model["n_features"]:
        raise ValueError(
            f"The model takes {model['n_features']} features, not {len(features)}"
        )
    predictions = np.full(features.shape[1], model["base"])
    for tree in model["trees"]:
        leaf_ids = np.zeros(features.shape[1], np.uint8)
        splits = zip(
            tree["leaf"], tree["feature"], tree["threshold"], tree["missing_right"]
        )
        for new_leaf, (leaf, feature, threshold, missing_right) in enumerate(
            splits, start=1
        ):
            right_mask = (
                ~(features[feature] <= threshold)
                if missing_right
                else features[feature] > threshold
            )
            apply_split(leaf_ids, right_mask, leaf, new_leaf)
        predictions += take_unchecked(np.asarray(tree["value"]), leaf_ids)
    return predictions


def apply_split(
    leaf_ids: np.ndarray, right_mask: np.ndarray, leaf: int, new_leaf: int
) -> None:
    """Apply one split in place. Whole-array arithmetic is much faster here than boolean indexing."""
    right_mask &= leaf_ids == leaf
    leaf_ids += right_mask.view(np.uint8) * (new_leaf - leaf)


def take_unchecked(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` for indices known to be valid; skipping bounds checks is twice as fast."""
    return table.take(indices, mode="wrap")
