"""Error metrics over pairs of ``actual`` and ``predicted`` values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    hypot,
    isnotnull,
    lag,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from lagwise.functions import statistics
from lagwise.functions.columns import finite_or_null, alias_columns
from lagwise.functions.text import build_name_value_map
from lagwise.operators.series import SeriesFrame
from lagwise.operators.versions import deduplicate_rows
from lagwise.operators.windows import holdout_start, in_training_period
from lagwise.settings import TRAIN_SPLIT, WINDOW_SIZE

# Labels for an R-squared above each threshold, followed by the default label.
RATINGS = ((0.9, "Excellent"), (0.7, "Good"), (0.5, "Moderate")), "Poor"
R2_BANDS = ((0.8, "green"), (0.5, "orange")), "red"

# Added to the actual value to avoid division by zero in percentage errors.
PERCENTAGE_OFFSET = 1e-10
# Errors below this are rounding noise from scaling or averaging.
ZERO_TOLERANCE = 1e-9

COLUMN_METRICS = (
    "rmse",
    "mae",
    "r2",
    "mape",
    "std_error",
    "mean_error",
    "max_error",
    "min_error",
)
OVERALL_METRICS = (
    "mean_rmse",
    "mean_mae",
    "mean_r2",
    "total_rmse",
    "n_samples",
    "n_targets",
    "rating",
)


def filter_valid_pairs(
    pairs_df: DataFrame, dedup_keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Keep the pairs where both values are finite, deduplicated by ``dedup_keys``."""
    value_cols = alias_columns(
        actual=finite_or_null("actual"), predicted=finite_or_null("predicted")
    )
    valid_df = pairs_df.select(*dedup_keys, *extra_cols, *value_cols).filter(
        isnotnull("actual") & isnotnull("predicted")
    )
    return deduplicate_rows(valid_df, dedup_keys)


def error_aggregates(tolerance: float = 0.0) -> dict[str, Column]:
    """Return aggregate expressions for ``n`` and the ``COLUMN_METRICS``, with error = actual - predicted.

    R-squared is undefined when the actual values are constant; it is set to 1 if all errors are zero or the
    RMSE is below ``tolerance``, and to 0 otherwise.
    """
    error = col("actual") - col("predicted")
    is_perfect_fit = (F.max(F.abs(error)) == 0) | (rmse(error) < tolerance)
    r2 = 1 - try_divide(avg(error * error), var_pop("actual"))
    return {
        "n": count(error),
        "rmse": rmse(error),
        # The MAE never exceeds the RMSE, except through rounding when all errors have the same magnitude.
        "mae": least(avg(F.abs(error)), rmse(error)),
        "r2": when(
            statistics.is_constant("actual"), is_perfect_fit.cast("double")
        ).otherwise(r2),
        "mape": 100 * avg(F.abs(try_divide(error, col("actual") + PERCENTAGE_OFFSET))),
        "std_error": statistics.population_std(error),
        "mean_error": avg(error),
        "max_error": F.max(F.abs(error)),
        "min_error": F.min(F.abs(error)),
    }


def error_metrics(
    pairs_df: DataFrame,
    keys: Sequence[str],
    tolerance: float = 0.0,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the :func:`error_aggregates` and any ``extra_aggs`` per key, and add an ``r2_band``."""
    metrics_df = pairs_df.groupBy(*keys).agg(
        *alias_columns(**error_aggregates(tolerance), **extra_aggs)
    )
    return metrics_df.withColumn("r2_band", _label_r2(col("r2"), R2_BANDS))


def overall_metrics(
    metrics_df: DataFrame, pairs_df: DataFrame, keys: Sequence[str], step_col: str
) -> DataFrame:
    """Roll up per-target :func:`error_metrics` to ``keys``; ``n_samples`` counts distinct steps in ``pairs_df``."""
    rollup_df = metrics_df.groupBy(*keys).agg(
        *alias_columns(
            n_targets=count("*").cast("int"),
            mean_rmse=avg("rmse"),
            mean_mae=avg("mae"),
            mean_r2=avg("r2"),
            total_rmse=pooled_rmse("rmse", "n"),
            rating=_label_r2(avg("r2"), RATINGS),
        )
    )
    return (
        pairs_df.groupBy(*keys)
        .agg(count_distinct(step_col).alias("n_samples"))
        .join(rollup_df, list(keys))
    )


def metrics_report(
    metrics_df: DataFrame, overall_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build one nested record per key, with ``per_column`` metrics by ``column_name`` and ``overall`` metrics."""
    entry = struct("target_no", "column_name", struct(*COLUMN_METRICS).alias("metrics"))
    per_column_df = metrics_df.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("_columns")
    )
    return per_column_df.join(overall_df, list(keys)).select(
        *keys,
        build_name_value_map(
            col("_columns.column_name"), col("_columns.metrics")
        ).alias("per_column"),
        struct(*OVERALL_METRICS).alias("overall"),
    )


def rmse(error: Column) -> Column:
    return sqrt(avg(error * error))


def pooled_rmse(group_rmse: Column | str, count_col: str) -> Column:
    """Combine per-group RMSEs into an overall RMSE, weighted by ``count_col``. Null RMSEs are ignored."""
    group_mse = F.pow(group_rmse, 2)
    return sqrt(
        try_divide(
            F.sum(col(count_col) * group_mse),
            F.sum(when(group_mse.isNotNull(), col(count_col))),
        )
    )


def constant_baseline_rmse(
    prediction: Column, actual_mean: Column, actual_std: Column
) -> Column:
    """Compute the RMSE of a constant ``prediction`` from the actuals' mean and population standard deviation."""
    return hypot(actual_std, actual_mean - prediction)


def naive_forecast_metrics(
    series: SeriesFrame,
    window_size: int = WINDOW_SIZE,
    train_split: float = TRAIN_SPLIT,
) -> DataFrame:
    """Compute hold-out error metrics for each baseline ``method``: last value, window mean and training mean."""
    is_training = in_training_period(window_size, train_split)
    is_target = col("row_index") >= window_size
    train_means_df = series.with_rows(
        series.indexed.rows.filter(is_training & is_target)
    ).summarise(train_mean=statistics.mean("value"))

    def build_naive_forecasts(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-window_size, -1)
        return {
            slot: struct(
                *alias_columns(
                    actual=col(slot),
                    last_value=lag(slot).over(window),
                    window_mean=avg(slot).over(frame),
                )
            )
            for slot in series.slots
        }

    holdout = series.over_past(
        window_size, build_naive_forecasts, holdout_start(window_size, train_split)
    )
    pairs_df = (
        holdout.cells(train_means_df)
        .select(*series.column_keys, "value.*", "train_mean")
        .unpivot(
            [*series.column_keys, "actual"],
            ["last_value", "window_mean", "train_mean"],
            "method",
            "predicted",
        )
        .dropna(subset=["actual", "predicted"])
    )
    return error_metrics(pairs_df, [*series.column_keys, "method"], ZERO_TOLERANCE)


def _label_r2(r2: Column, bands: tuple) -> Column:
    thresholds, default_label = bands
    return coalesce(
        *(when(r2 > threshold, label) for threshold, label in thresholds),
        lit(default_label),
    )
