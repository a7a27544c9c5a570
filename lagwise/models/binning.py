"""Quantile binning of lag features into one-byte codes. All lags of a column share that column's cut points.

Code 0 marks a missing value. Code ``c`` covers values above cut ``c - 2``, up to and including cut ``c - 1``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwise.operators.kernels import Columns, Group, map_groups

# Values are rounded to this precision before counting. This bounds their cardinality and, unlike a quantile
# sketch, gives the same cut points regardless of partitioning.
_SIGNIFICANT_BITS = 11


class PoolCuts(NamedTuple):
    cuts: list[np.ndarray]
    n_rows: int


def compute_cut_points(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Return cut points that split sorted distinct ``values`` into at most ``bins`` roughly equal-frequency bins."""
    cut_indices = np.arange(len(values) - 1)
    if len(values) > bins:
        quantile_ranks = counts.sum() * np.arange(1, bins) / bins
        cut_indices = np.unique(
            np.minimum(
                np.searchsorted(np.cumsum(counts), quantile_ranks), len(values) - 2
            )
        )
    return values[cut_indices] / 2 + values[cut_indices + 1] / 2


def fit_column_cuts(matrix: np.ndarray, bins: int) -> list[np.ndarray]:
    """Compute the cut points of each column of an in-memory matrix. Single-task equivalent of :func:`fit_cuts`."""
    return [
        compute_cut_points(
            *np.unique(column[~np.isnan(column)], return_counts=True), bins
        )
        for column in _round_to_significant_bits(matrix).T
    ]


def count_values(matrix: np.ndarray) -> Columns:
    """Return the ``count`` of each rounded ``value`` per ``column``. Missing values are grouped under a single NaN."""
    values, counts = zip(
        *(
            np.unique(_round_to_significant_bits(column), return_counts=True)
            for column in matrix.T
        )
    )
    column_indices = np.repeat(np.arange(len(values)), list(map(len, values)))
    return {
        "column": column_indices,
        "value": np.concatenate(values),
        "count": np.concatenate(counts),
    }


def _round_to_significant_bits(values: np.ndarray) -> np.ndarray:
    mantissas, exponents = np.frexp(values)
    return np.ldexp(
        np.rint(np.ldexp(mantissas, _SIGNIFICANT_BITS + 1)),
        exponents - _SIGNIFICANT_BITS - 1,
    )


def n_codes(cuts: Sequence[np.ndarray]) -> int:
    """Return the number of bin codes needed by the column with the most cut points."""
    return max(map(len, cuts)) + 2


def encode(matrix: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Convert a matrix to bin codes, using one entry of ``cuts`` per column."""
    codes = np.column_stack(
        [
            np.searchsorted(cut_points, values) + 1
            for cut_points, values in zip(cuts, matrix.T)
        ]
    )
    return np.where(np.isnan(matrix), 0, codes).astype(np.uint8, order="F")


def threshold(cuts: Sequence[np.ndarray], feature: int, code: int) -> float:
    """Return the raw value that a feature exceeds if and only if its bin code exceeds ``code``."""
    cut_points = cuts[feature % len(cuts)]
    return (
        -np.inf
        if code == 0
        else np.inf if code > len(cut_points) else float(cut_points[code - 1])
    )


def fit_cuts(value_counts: DataFrame, bins: int) -> dict[int, PoolCuts]:
    """Compute per-column cut points for each ``pool`` from the :func:`count_values` output for all its rows.

    The result is collected to the driver, so the number of pools should be small.
    """
    total_counts = value_counts.groupBy("pool", "column", "value").agg(
        F.sum("count").alias("count")
    )

    def kernel(group: Group) -> Columns:
        values, counts = group.columns(["value", "count"])
        non_missing = ~np.isnan(values)
        return {
            "cuts": [
                compute_cut_points(values[non_missing], counts[non_missing], bins)
            ],
            "n_rows": [int(counts.sum())],
        }

    column_cuts = map_groups(
        total_counts,
        ["pool", "column"],
        kernel,
        "cuts array<double>, n_rows bigint",
        ["value"],
    )
    cuts_by_pool: dict[int, PoolCuts] = {}
    for row in sorted(column_cuts.collect()):
        cuts_by_pool.setdefault(row.pool, PoolCuts([], row.n_rows)).cuts.append(
            np.array(row.cuts)
        )
    return cuts_by_pool
