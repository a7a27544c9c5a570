"""Clean raw readings into evenly spaced series that are ready for windowing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from lagwise.functions import statistics
from lagwise.functions.columns import alias_columns
from lagwise.functions.dates import to_epoch_micros
from lagwise.operators.groups import MAX_BROADCAST_VALUES
from lagwise.operators.profile import MAJOR_GAP_FACTOR
from lagwise.operators.quantiles import quantiles
from lagwise.operators.running import FirstAfter, LastBefore, SumBefore
from lagwise.operators.series import SeriesFrame
from lagwise.sources.storage import materialize


def find_superseded_rows(
    df: DataFrame, retained_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the rows that match a row of ``retained_df`` on ``keys`` but have a different ``id_col``.

    ``retained_df`` only needs the keys with multiple versions. If small enough, it is broadcast to avoid a shuffle.
    """
    lookup_df = retained_df.select(
        *alias_columns(_key=struct(*keys), _winner=col(id_col))
    )
    if lookup_df.count() * (len(keys) + 1) <= MAX_BROADCAST_VALUES:
        lookup_df = broadcast(lookup_df)
    key_conditions = [col(key).eqNullSafe(col("_key")[key]) for key in keys]
    return df.join(
        lookup_df, [*key_conditions, col(id_col) != col("_winner")], "left_semi"
    )


def nullify_outliers(series: SeriesFrame) -> SeriesFrame:
    """Replace outliers with null, recording their ``column_name`` and ``value`` in each row's ``outliers`` array."""
    stats_df = series.summarise(
        mean=statistics.mean("value"), std=statistics.sample_std("value")
    )
    entries, nullified_cols = [], {}
    for name, slot in zip(series.names, series.slots):
        value, stats = col(slot), col(f"{slot}_facts")
        is_outlier = statistics.is_outlier(value, stats["mean"], stats["std"])
        entries.append(
            when(is_outlier, struct(*alias_columns(column_name=lit(name), value=value)))
        )
        nullified_cols[slot] = when(is_outlier, None).otherwise(value)
    cleaned_df = series.with_facts(stats_df).rows.withColumns(
        {"outliers": array_compact(array(*entries)), **nullified_cols}
    )
    return series.with_rows(cleaned_df.select(*series.rows.columns, "outliers"))


def regularise(series: SeriesFrame) -> SeriesFrame:
    """Split at major gaps, insert missing rows in shorter gaps, and interpolate nulls by time within each segment.

    The first order column must hold distinct timestamps; a series' step is the lower median of the gaps between
    them. The result adds a 1-based ``segment_no`` and ``n_filled``; inserted rows are null in pass-through columns.
    """
    time_col = series.order[0]
    gap = col("_gap")
    step = col("_step")
    is_segment_start = coalesce(gap > MAJOR_GAP_FACTOR * step, lit(True))
    break_counts_df = series.groups.scan(
        _with_steps(series), [time_col], _breaks=SumBefore(is_segment_start.cast("int"))
    )
    segmented_df = break_counts_df.withColumn(
        "segment_no", col("_breaks") + is_segment_start.cast("int")
    )

    def point_or_null(slot: str) -> Column:
        return when(
            isnotnull(slot),
            struct(
                "segment_no",
                *alias_columns(at=to_epoch_micros(time_col), value=col(slot)),
            ),
        )

    neighbours = {
        f"{slot}_before": LastBefore(point_or_null(slot)) for slot in series.slots
    }
    neighbours |= {
        f"{slot}_after": FirstAfter(point_or_null(slot)) for slot in series.slots
    }
    # Each row explodes into itself and the rows inserted before it, of which there are fewer than ten.
    n_steps = when(is_segment_start, 1).otherwise(
        greatest(expr("_gap div _step"), lit(1))
    )
    offsets = transform(
        sequence(lit(1), n_steps),
        lambda n: when(n < n_steps, gap - n * step).otherwise(0),
    )
    exploded_df = series.groups.scan(segmented_df, [time_col], **neighbours).withColumn(
        "_earlier_by", explode(offsets)
    )
    is_original = col("_earlier_by") == 0
    row_micros = to_epoch_micros(time_col) - col("_earlier_by")

    def interpolate(slot: str) -> Column:
        left = col(f"{slot}_before")
        right = coalesce(point_or_null(slot), f"{slot}_after")
        value = left["value"] + (right["value"] - left["value"]) * (
            (row_micros - left["at"]) / (right["at"] - left["at"])
        )
        return when(
            (left["segment_no"] == right["segment_no"]) & (row_micros < right["at"]),
            value,
        )

    passthrough_cols = [
        when(is_original, col(name)).alias(name)
        for name in (*series.order[1:], *series.other_columns)
    ]
    value_cols = [
        coalesce(when(is_original, col(slot)), interpolate(slot)).alias(slot)
        for slot in series.slots
    ]
    n_filled = sum(
        interpolate(slot).isNotNull().cast("int") for slot in series.slots
    ).alias("n_filled")
    timestamp = (
        col(time_col) - expr("INTERVAL 1 MICROSECOND") * col("_earlier_by")
    ).alias(time_col)
    repaired_df = exploded_df.select(
        *series.keys, timestamp, "segment_no", *passthrough_cols, *value_cols, n_filled
    )
    return SeriesFrame(repaired_df, series.keys, (time_col,), series.names)


def _with_steps(series: SeriesFrame) -> DataFrame:
    """Add each row's ``_gap`` from the previous row and its series' ``_step``, both in microseconds."""
    row_micros = to_epoch_micros(series.order[0])
    with_gaps_df = series.over_past(
        1, lambda window: {"_gap": row_micros - lag(row_micros).over(window)}
    ).rows
    materialized_df = materialize(
        with_gaps_df.select(*series.rows.columns, "_gap"), compact=True
    )
    gap_series = SeriesFrame.of(
        materialized_df.drop(*series.slots),
        series.order,
        series.keys,
        ["_gap"],
        series.groups,
    )
    steps_df = quantiles(gap_series, {"_step": 0.5}, interpolate=False).select(
        *series.keys, col("_step").cast("bigint")
    )
    return series.with_rows(materialized_df).attach(steps_df).rows
