"""Detect and trim outliers by their z-score within each column."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lagwise.functions import statistics
from lagwise.functions.columns import alias_columns
from lagwise.functions.statistics import OUTLIER_DEVIATIONS
from lagwise.operators.kernels import Columns, Group, rows_to_columns, map_groups
from lagwise.operators.running import SumBefore
from lagwise.operators.series import SeriesFrame
from lagwise.session import union_all
from lagwise.sources.storage import materialize

MIN_HISTORY = 15

# Number of values collected into one task from each tail of a long column, as a multiple of the group size limit.
_TAIL_SIZE_FACTOR = 4
_TRIM_STAT_COLUMNS = ("rounds", "n_kept", "mean", "std", "min_value", "max_value")
_TRIM_STATE_SCHEMA = (
    "_total bigint, _settled boolean, "
    "rounds int, n_kept bigint, mean double, std double, min_value double, max_value double"
)


def find_outliers(
    series: SeriesFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return cells more than ``z_threshold`` sample standard deviations from their column mean, with ``z_score``."""
    stats_df = series.summarise(
        mean=statistics.mean("value"), std=statistics.sample_std("value")
    )
    value = col("value")
    mean = col("mean")
    std = col("std")
    outliers_df = series.cells(stats_df).filter(
        statistics.is_outlier(value, mean, std, z_threshold)
    )
    return outliers_df.withColumn("z_score", (value - mean) / std)


def find_online_outliers(
    series: SeriesFrame,
    prior_state_df: DataFrame | None = None,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Return the cells that are outliers relative to the preceding values in their column.

    ``prior_state_df`` is the :func:`~lagwise.operators.incremental.summary_state` of the rows preceding ``series``.
    """
    value = col("value")
    # Sum offsets from a reference value in the history to preserve precision when the variance is low.
    first_values_df = series.folded(
        lambda slot: min_by(slot, when(isnotnull(slot), struct(*series.order)))
    ).cells()
    if prior_state_df is None:
        initial_state_df = first_values_df.select(
            *series.column_keys,
            *alias_columns(origin=value, n=lit(0), squares=lit(0.0)),
        )
    else:
        state_cols = alias_columns(
            origin=coalesce("mean", value),
            n=zeroifnull("n"),
            squares=zeroifnull("squares"),
        )
        initial_state_df = first_values_df.join(
            prior_state_df, series.column_keys, "left"
        ).select(*series.column_keys, *state_cols)

    running_sums, history_cols = {}, {}
    for slot in series.slots:
        state = col(f"{slot}_facts")
        offset = col(slot) - state["origin"]
        terms = {
            "n": isnotnull(slot).cast("int"),
            "sum": offset,
            "squares": offset * offset,
        }
        running_sums |= {
            f"{slot}_{name}": SumBefore(term) for name, term in terms.items()
        }
        totals = {
            name: state[name] + col(f"{slot}_{name}") for name in ("n", "squares")
        }
        history_cols[slot] = struct(
            *alias_columns(
                value=col(slot),
                origin=state["origin"],
                sum=col(f"{slot}_sum"),
                **totals,
            )
        )
    history_df = series.groups.scan(
        series.gathered().with_facts(initial_state_df).rows,
        series.order,
        **running_sums,
    ).withColumns(history_cols)
    cells_df = (
        series.with_rows(history_df)
        .cells()
        .select(*series.column_keys, *series.order, "value.*")
    )

    n, shift = col("n"), try_divide("sum", "n")
    variance = try_divide(col("squares") - shift * col("sum"), n - 1)
    mean = col("origin") + shift
    std = sqrt(greatest(variance, lit(0.0)))
    return cells_df.filter(
        (n >= min_history) & statistics.is_outlier(value, mean, std)
    ).select(
        *series.column_keys,
        *series.order,
        value,
        *alias_columns(n_history=n, history_mean=mean, history_std=std),
    )


def trim_outliers(
    series: SeriesFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Iteratively remove outliers until none remain (sigma clipping), and summarise each column's remaining values.

    A large outlier can inflate the standard deviation enough to mask smaller ones until it is removed.
    """
    trimmed_df = series.by_length(
        lambda short_series: _trim_in_tasks(short_series, z_threshold),
        lambda long_series: _trim_in_passes(long_series, z_threshold),
    )
    n_removed = (col("_total") - col("n_kept")).alias("n_removed")
    return trimmed_df.select(
        *series.column_keys, "rounds", n_removed, *_TRIM_STAT_COLUMNS[1:]
    )


def _trim_in_tasks(series: SeriesFrame, z_threshold: float) -> DataFrame:
    names, slots = series.names, series.slots

    def kernel(group: Group) -> Columns:
        columns = [
            (name, values[~np.isnan(values)])
            for name, values in zip(names, group.columns(slots))
        ]
        rows = [
            (
                name,
                len(valid),
                *_trim_buckets(_singleton_buckets(valid), 0, z_threshold),
            )
            for name, valid in columns
            if len(valid)
        ]
        return rows_to_columns(
            ["column_name", "_total", "_settled", *_TRIM_STAT_COLUMNS], rows
        )

    return map_groups(
        series.rows.select(*series.keys, *slots),
        series.keys,
        kernel,
        f"column_name string, {_TRIM_STATE_SCHEMA}",
    )


def _trim_in_passes(series: SeriesFrame, z_threshold: float) -> DataFrame:
    """Trim long series in passes, each collecting every chunk's tail values and one summary bucket for the rest.

    Another pass is needed only if an outlier threshold falls inside a bucket, which is rare. The retained
    values form an interval, which is the only state needed between passes.
    """
    keys = series.column_keys
    chunks = series.chunked().folded(collect_list, "_chunk", "_chunks")
    chunks = chunks.with_rows(materialize(chunks.rows))
    buckets_col = arrow_udf(_summarize_chunks, "binary")(
        "value", floor(_TAIL_SIZE_FACTOR * series.groups.limit / col("_chunks"))
    )

    def kernel(group: Group) -> Columns:
        buckets = np.frombuffer(b"".join(group["_lumps"])).reshape(-1, 5)
        total = group["_total"][0] or int(buckets[:, 0].sum())
        return rows_to_columns(
            ["_total", "_settled", *_TRIM_STAT_COLUMNS],
            [(total, *_trim_buckets(buckets, group["rounds"][0], z_threshold))],
        )

    def is_inlier(value: Column) -> Column:
        is_outlier = statistics.is_outlier(value, col("mean"), col("std"), z_threshold)
        return value.between(col("min_value"), col("max_value")) & ~is_outlier

    pending_df = chunks.cells().withColumns({"_total": lit(0), "rounds": lit(0)})
    state_dfs = []
    while True:
        buckets_df = pending_df.filter(size("value") > 0).select(
            *keys, "_total", "rounds", buckets_col.alias("_lumps")
        )
        state_dfs.append(
            materialize(map_groups(buckets_df, keys, kernel, _TRIM_STATE_SCHEMA))
        )
        unconverged_df = state_dfs[-1].filter("not _settled")
        if unconverged_df.isEmpty():
            return union_all(state_dfs).filter("_settled")
        next_round = {
            "value": F.filter("value", is_inlier),
            "rounds": col("rounds") + 1,
        }
        pending_df = (
            chunks.cells(unconverged_df).filter("not _settled").withColumns(next_round)
        )


def _singleton_buckets(values: np.ndarray) -> np.ndarray:
    """Build one bucket per value: a row of count, mean, sum of squared deviations, minimum and maximum."""
    return np.column_stack(
        (np.ones_like(values), values, np.zeros_like(values), values, values)
    )


def _summarize_chunks(chunks: pa.Array, ends: pa.Array) -> pa.Array:
    """Serialise each chunk as buckets: one per value for its ``ends`` lowest and highest, and one for the rest."""
    serialised = []
    for chunk, tail_size in zip(chunks, ends.to_pylist()):
        lower_tail, middle, upper_tail = np.split(
            np.sort(chunk.values.to_numpy()),
            [tail_size, max(len(chunk) - tail_size, tail_size)],
        )
        buckets = [_singleton_buckets(lower_tail), _singleton_buckets(upper_tail)]
        if len(middle):
            buckets.append(
                [
                    len(middle),
                    middle.mean(),
                    len(middle) * middle.var(),
                    middle[0],
                    middle[-1],
                ]
            )
        serialised.append(np.vstack(buckets).tobytes())
    return pa.array(serialised, pa.binary())


def _trim_buckets(buckets: np.ndarray, rounds: int, z_threshold: float) -> tuple:
    """Trim until convergence or until a threshold splits a bucket; return ``(converged, *_TRIM_STAT_COLUMNS)``."""
    while True:
        counts, means, squares, mins, maxes = np.ascontiguousarray(buckets.T)
        n = int(counts.sum())
        min_value = mins.min()
        max_value = maxes.max()
        if min_value == max_value:
            return (
                True,
                rounds,
                n,
                min_value,
                0.0 if n > 1 else math.nan,
                min_value,
                max_value,
            )
        mean = (counts * means).sum() / n
        std = math.sqrt((squares + counts * (means - mean) ** 2).sum() / (n - 1))
        max_deviation = z_threshold * std or math.inf
        has_outliers = (mean - mins > max_deviation) | (maxes - mean > max_deviation)
        all_outliers = (mean - maxes > max_deviation) | (mins - mean > max_deviation)
        if not has_outliers.any() or (has_outliers != all_outliers).any():
            return not has_outliers.any(), rounds, n, mean, std, min_value, max_value
        buckets = buckets[~all_outliers]
        rounds = rounds + 1
