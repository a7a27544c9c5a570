"""Impute missing values from the nearest non-null values in time, regardless of gap length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from lagwise.functions.columns import alias_columns
from lagwise.operators.running import FirstAfter, LastBefore
from lagwise.operators.series import SeriesFrame


def forward_fill(series: SeriesFrame) -> SeriesFrame:
    """Fill nulls with each column's last non-null value; ``n_filled`` counts the values filled in each row."""
    last_valid = {f"{slot}_known": LastBefore(col(slot)) for slot in series.slots}
    df = series.groups.scan(series.rows, series.order, **last_valid)
    filled_cols = {
        slot: coalesce(slot, fill_col)
        for slot, fill_col in zip(series.slots, last_valid)
    }
    n_filled = sum(
        (isnull(slot) & isnotnull(fill_col)).cast("int")
        for slot, fill_col in zip(series.slots, last_valid)
    )
    return series.with_rows(
        df.withColumns({**filled_cols, "n_filled": n_filled}).drop(*last_valid)
    )


def interpolate_missing_values(series: SeriesFrame) -> DataFrame:
    """Return every missing cell with a ``filled_value`` linearly interpolated from its non-null neighbours.

    The value is null for leading and trailing gaps. ``gap_length`` is the number of consecutive nulls in the gap.
    """
    # Scan only the nulls and the first value after each gap; the value before a gap comes from its first cell's lag.
    index = col("row_index")
    current = col("value")
    previous = col("lag_1")
    cells_df = series.lagged_cells(1).filter(current.isNull() | previous.isNull())

    def point_or_null(position: Column, value: Column) -> Column:
        return when(
            value.isNotNull(), struct(*alias_columns(index=position, value=value))
        )

    left = point_or_null(index - 1, previous)
    right = point_or_null(index, current)
    scanned_df = series.scan_cells(cells_df, a=LastBefore(left), b=FirstAfter(right))
    bounded_df = scanned_df.withColumn("a", coalesce(left, "a"))
    value_delta = col("b.value") - col("a.value")
    index_delta = col("b.index") - col("a.index")
    filled_value = col("a.value") + value_delta * (index - col("a.index")) / index_delta
    gap_length = coalesce("b.index", "n_rows") - coalesce("a.index", lit(-1)) - 1
    return bounded_df.filter(current.isNull()).select(
        *series.column_keys,
        *series.order,
        "row_index",
        *alias_columns(filled_value=filled_value, gap_length=gap_length),
    )
