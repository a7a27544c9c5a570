"""Lag window features and the chronological train/test split.

Features are ordered by row, oldest first, and then by column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_multiply,
    when,
)

from lagwise.functions.columns import alias_columns
from lagwise.operators import scaling
from lagwise.operators.series import SeriesFrame
from lagwise.settings import TRAIN_SPLIT, WINDOW_SIZE


def feature_layout(
    columns: Sequence[str], window_size: int = WINDOW_SIZE
) -> list[tuple[str, str, int]]:
    """Return the name, source column and lag of each feature, in feature order."""
    return [
        (f"{column}_lag_{lag}", column, lag)
        for lag in range(window_size, 0, -1)
        for column in columns
    ]


def feature_names(columns: Sequence[str], window_size: int = WINDOW_SIZE) -> list[str]:
    return [name for name, _, _ in feature_layout(columns, window_size)]


def count_training_windows(
    n_rows: Column, window_size: Column | int, train_split: Column | float
) -> Column:
    """Return the number of training windows in a series; later windows form its hold-out set."""
    return floor(greatest(n_rows - window_size, lit(0)) * train_split)


def holdout_start(
    window_size: int = WINDOW_SIZE, train_split: float = TRAIN_SPLIT
) -> Column:
    """Return the row index of the series' first hold-out target. Requires indexed rows."""
    return window_size + count_training_windows(
        col("n_rows"), window_size, float(train_split)
    )


def in_training_period(
    window_size: int = WINDOW_SIZE, train_split: float = TRAIN_SPLIT
) -> Column:
    return col("row_index") < holdout_start(window_size, train_split)


def build_lag_windows(
    series: SeriesFrame,
    window_size: int = WINDOW_SIZE,
    horizons: Sequence[int] = (1,),
    values: Column | None = None,
    extras: Callable[[WindowSpec], dict[str, Column]] = lambda window: {},
    start: Column | None = None,
    stop: Column | None = None,
) -> DataFrame:
    """Build one row per target row and ``horizon``, with ``features`` and the row's values as ``targets``.

    The features are the ``window_size`` rows that end ``horizon`` rows before the target. Windows with
    missing values are kept, with nulls. ``values`` is an optional array to use instead of the value columns, and
    ``extras`` adds window expressions over the same rows. ``start`` (inclusive) and ``stop`` (exclusive) restrict
    the target positions.
    """
    if window_size < 1 or min(horizons) < 1:
        raise ValueError("The window size and the horizons must be at least 1")
    values = array(*series.slots) if values is None else values
    target_series = series.with_rows(
        series.anchored.rows.withColumn("targets", values).drop(*series.slots)
    )
    lookback = window_size + max(horizons) - 1

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "_past": collect_list("targets").over(window.rowsBetween(-lookback, -1)),
            **extras(window),
        }

    history_df = target_series.over_past(
        lookback, build_window_columns, start, stop
    ).rows
    horizon = col("horizon")
    return (
        history_df.withColumn(
            "horizon",
            explode(lit(list(horizons))) if len(horizons) > 1 else lit(horizons[0]),
        )
        .filter(col("row_index") >= window_size + horizon - 1)
        .withColumn(
            "features",
            flatten(F.slice("_past", 1 - window_size - horizon, window_size)),
        )
        .drop("_past", "_position", "_length")
    )


def split_windows(
    series: SeriesFrame,
    window_size: int = WINDOW_SIZE,
    train_split: float = TRAIN_SPLIT,
) -> DataFrame:
    """Run :func:`build_lag_windows` one step ahead and label ``split`` chronologically as 'train' or 'test'."""
    split = when(in_training_period(window_size, train_split), "train").otherwise(
        "test"
    )
    return (
        build_lag_windows(series, window_size)
        .drop("horizon")
        .withColumn("split", split)
    )


def series_lengths(series: SeriesFrame) -> DataFrame:
    return series.rows.groupBy(*series.keys).agg(count("*").alias("n_rows"))


def get_series_tails(
    series: SeriesFrame, tail_size: int, values: Column | None = None
) -> DataFrame:
    """Return each series' ``n_rows``, column min/max, and last ``tail_size`` rows of ``values`` as ``last_rows``.

    Spark applies the rank limit before the shuffle, so few rows are shuffled even for a long series.
    """
    newest_first = Window.partitionBy(*series.keys).orderBy(*map(desc, series.order))
    latest_df = series.rows.withColumn("_rank", row_number().over(newest_first)).filter(
        col("_rank") <= tail_size
    )
    row_struct = struct(
        *series.order,
        (array(*series.slots) if values is None else values).alias("values"),
    )
    tails_df = latest_df.groupBy(*series.keys).agg(
        sort_array(collect_list(row_struct)).alias("last_rows")
    )
    stats_df = series.rows.groupBy(*series.keys).agg(
        *alias_columns(n_rows=count("*"), **scaling.extremes(series.slots))
    )
    return stats_df.join(tails_df, list(series.keys))


def tail_features(scaled: bool) -> Column:
    """Flatten ``last_rows`` into features, scaling by the row's ``data_min`` and ``data_max`` if ``scaled``."""
    rows = col("last_rows.values")
    return flatten(
        transform(rows, lambda row: scaling.convert_all(row, scaling.scale))
        if scaled
        else rows
    )


def final_windows(
    tails_df: DataFrame, keys: Sequence[str], window_size: int, scaled: bool
) -> DataFrame:
    """Build the ``features`` for predicting the next row of each series with at least ``window_size`` rows.

    ``last`` holds the order columns of the last row. ``next_row_index`` is one-based.
    """
    last_order = element_at("last_rows", -1).dropFields("values")
    columns = alias_columns(
        next_row_index=col("n_rows") + 1,
        last=last_order,
        features=tail_features(scaled),
    )
    return tails_df.filter(col("n_rows") >= window_size).select(*keys, *columns)


def split_plan(
    series: SeriesFrame, configs: Sequence[tuple[int, int, float]]
) -> DataFrame:
    """Count each series' train and test windows for each ``(config_id, window_size, train_split)``.

    ``first_test`` holds the order columns of the first hold-out target, or null if there is none.
    """

    def is_representative_row(config: Column) -> Column:
        """Match one row per series: the first hold-out row, or row 0 if there is no hold-out."""
        first_test = config["_window"] + count_training_windows(
            col("n_rows"), config["_window"], config["_split"]
        )
        return col("row_index") == when(
            first_test < col("n_rows"), first_test
        ).otherwise(0)

    config_array = array(*(struct(*map(lit, config)) for config in configs))
    row_configs = F.filter(
        config_array.cast("array<struct<config_id:bigint,_window:int,_split:double>>"),
        is_representative_row,
    )
    df = series.indexed.rows.select(
        *series.keys, *series.order, "n_rows", inline(row_configs)
    )
    n_windows = greatest(col("n_rows") - col("_window"), lit(0))
    n_train = count_training_windows(col("n_rows"), col("_window"), col("_split"))
    has_test = n_train < n_windows
    return df.select(
        "config_id",
        *series.keys,
        *alias_columns(
            n_windows=n_windows,
            n_features=try_multiply("_window", lit(len(series.names))),
            n_train=n_train,
            n_test=n_windows - n_train,
            first_test=when(has_test, struct(*series.order)),
        ),
    )


def lagged_view(rows: np.ndarray, window_size: int) -> np.ndarray:
    """Return a zero-copy view of the features of every sliding window, for use inside a task.

    Entry ``i`` holds the features for row ``i + window_size``, so the last entry is for the next, unobserved row.
    """
    n_columns = rows.shape[1]
    if len(rows) < window_size:
        return np.empty((0, window_size * n_columns), rows.dtype)
    return np.lib.stride_tricks.sliding_window_view(
        rows.ravel(), window_size * n_columns
    )[::n_columns]
