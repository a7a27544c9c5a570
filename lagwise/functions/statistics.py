"""Statistical aggregates that ignore nulls and return exact results for constant input.

Merging partial aggregates introduces floating-point error even when the true variance is zero, so
constant groups are detected by comparing min and max rather than by checking the variance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    kurtosis,
    skewness,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from lagwise.functions.columns import clip

Value = Column | str

# Two-sided z-scores for the 95% and 90% confidence levels.
Z_95 = 1.96
Z_90 = 1.645

OUTLIER_DEVIATIONS = 4.0


def is_constant(value: Value) -> Column:
    return F.min(value) == F.max(value)


def mean(value: Value) -> Column:
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def sample_std(value: Value) -> Column:
    return _guarded_dispersion(value, 2, stddev_samp(value))


def population_std(value: Value) -> Column:
    return _guarded_dispersion(value, 1, stddev_pop(value))


def adjusted_skewness(value: Value) -> Column:
    """Return the bias-adjusted skewness (G1)."""
    n = count(value).cast("double")
    return _guarded_dispersion(
        value, 3, try_divide(skewness(value) * sqrt(n * (n - 1)), n - 2)
    )


def adjusted_kurtosis(value: Value) -> Column:
    """Return the bias-adjusted excess kurtosis (G2)."""
    n = count(value).cast("double")
    return _guarded_dispersion(
        value,
        4,
        try_divide((n - 1) * ((n + 1) * kurtosis(value) + 6), (n - 2) * (n - 3)),
    )


def count_min_max_aggs(value: Value = "value") -> dict[str, Column]:
    """Return the ``n``, ``min_value`` and ``max_value`` aggregate expressions."""
    return {"n": count(value), "min_value": F.min(value), "max_value": F.max(value)}


def moments(value: Value = "value") -> dict[str, Column]:
    """Return :func:`count_min_max_aggs` plus ``mean`` and sample ``std``."""
    return {**count_min_max_aggs(value), "mean": mean(value), "std": sample_std(value)}


def mergeable_moments(value: Value = "value") -> dict[str, Column]:
    """Return mergeable aggregates: :func:`count_min_max_aggs`, ``mean`` and ``squares`` (sum of squared deviations)."""
    return {
        **count_min_max_aggs(value),
        "mean": mean(value),
        "squares": count(value) * _guarded_dispersion(value, 1, var_pop(value)),
    }


def shape(value: Value = "value") -> dict[str, Column]:
    """Return :func:`moments` plus bias-adjusted ``skewness`` and ``kurtosis``."""
    return {
        **moments(value),
        "skewness": adjusted_skewness(value),
        "kurtosis": adjusted_kurtosis(value),
    }


def pearson(x: Value, y: Value) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null in the same rows."""
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(~is_constant(x) & ~is_constant(y), clip(r, -1.0, 1.0))


def is_outlier(
    value: Column, centre: Column, std: Column, z_threshold: float = OUTLIER_DEVIATIONS
) -> Column:
    """Return whether ``value`` is strictly more than ``z_threshold`` standard deviations from ``centre``."""
    return (std > 0) & (F.abs(value - centre) > z_threshold * std)


def _guarded_dispersion(value: Value, min_count: int, estimate: Column) -> Column:
    return when(
        count(value) >= min_count, when(is_constant(value), 0.0).otherwise(estimate)
    )
