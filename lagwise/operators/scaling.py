"""Per-series min-max scaling."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, get, inline, lit, when

from lagwise.functions.columns import alias_columns
from lagwise.operators.groups import Groups
from lagwise.operators.series import SeriesFrame
from lagwise.sources.outputs import PendingSnapshot, Snapshot

Conversion = Callable[[Column, Column, Column], Column]


def scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1, without clipping."""
    return (value - low) / scale_range(low, high)


def unscale(value: Column, low: Column, high: Column) -> Column:
    """Invert :func:`scale`."""
    return value * scale_range(low, high) + low


def scale_range(low: Column, high: Column) -> Column:
    """Return the column's range, or 1 for a constant column so that it scales to 0."""
    return when(high == low, 1.0).otherwise(high - low)


def extremes(columns: Sequence[str]) -> dict[str, Column]:
    """Build the ``data_min`` and ``data_max`` aggregates, each an array with one entry per column."""
    return {
        "data_min": array(*map(F.min, columns)),
        "data_max": array(*map(F.max, columns)),
    }


def convert_all(values: Column, convert: Conversion) -> Column:
    """Scale or unscale an array using the row's ``data_min`` and ``data_max`` arrays."""
    return F.transform(values, lambda value, index: convert(value, *_min_max_at(index)))


@dataclass(frozen=True)
class Scaler:
    """A min-max scaler fitted per series and column.

    ``extremes`` has one row per series, with ``data_min`` and ``data_max`` listed in the order of
    ``names``. ``n_series`` is an upper bound on its row count. If ``enabled`` is false, values are not scaled.
    """

    extremes: DataFrame
    keys: tuple[str, ...]
    names: tuple[str, ...]
    n_series: int
    enabled: bool = True

    @classmethod
    def fit(cls, series: SeriesFrame, enabled: bool = True) -> Scaler:
        min_max_df = series.rows.groupBy(*series.keys).agg(
            *alias_columns(**extremes(series.slots))
        )
        return cls(min_max_df, series.keys, series.names, series.groups.count, enabled)

    @classmethod
    def load(cls, snapshot: Snapshot) -> Scaler:
        if "scaler" not in snapshot.notes:
            raise ValueError("The scaler must be fitted and saved before it is used")
        metadata = snapshot.notes["scaler"]
        return cls(
            snapshot.read("scaler"),
            tuple(metadata["keys"]),
            tuple(metadata["columns"]),
            metadata["n_series"],
            metadata["enabled"],
        )

    def save(self, snapshot: PendingSnapshot) -> Scaler:
        """Write the scaler to the snapshot and return the reloaded copy."""
        snapshot.notes["scaler"] = {
            "keys": self.keys,
            "columns": self.names,
            "n_series": self.n_series,
            "enabled": self.enabled,
        }
        snapshot.parquet("scaler", self.extremes)
        return Scaler.load(snapshot)

    def transform(self, series: SeriesFrame) -> SeriesFrame:
        """Min-max scale the fitted columns, matched by name. Series not seen during fitting get nulls."""
        return self._convert(series, scale)

    def inverse_transform(self, series: SeriesFrame) -> SeriesFrame:
        return self._convert(series, unscale)

    def by_column(self) -> DataFrame:
        """Return ``data_min`` and ``data_max`` with one row per series and ``column_name``."""
        named_df = self.extremes.withColumn("column_name", lit(list(self.names)))
        return named_df.select(
            *self.keys, inline(arrays_zip("column_name", "data_min", "data_max"))
        )

    def attach(
        self, df: DataFrame, groups: Groups, salt_by: Sequence[str]
    ) -> DataFrame:
        """Left join ``data_min`` and ``data_max`` onto ``df``, whose series sizes are given by ``groups``."""
        estimated_size = self.n_series * (len(self.keys) + 2 * len(self.names))
        return groups.attach(df, self.extremes, salt_by, "left", estimated_size)

    def attach_once(self, per_series_df: DataFrame) -> DataFrame:
        """Like :meth:`attach`, for a DataFrame with one row per series, which cannot be skewed."""
        return per_series_df.join(self.extremes, list(self.keys), "left")

    def restore(self, scaled: Column) -> Column:
        """Convert an array of scaled values back to original units, for rows from :meth:`attach`.

        Columns that had no values when the scaler was fitted yield null.
        """
        return convert_all(
            scaled,
            (
                unscale
                if self.enabled
                else lambda value, low, high: when(low.isNotNull(), value)
            ),
        )

    def _convert(self, series: SeriesFrame, convert: Conversion) -> SeriesFrame:
        series = series.select(self.names)
        if not self.enabled:
            return series
        converted = {
            slot: convert(col(slot), *_min_max_at(index))
            for index, slot in enumerate(series.slots)
        }
        joined_df = self.attach(series.rows, series.groups, series.order)
        return series.with_rows(
            joined_df.withColumns(converted).drop("data_min", "data_max")
        )


def _min_max_at(index: Column | int) -> tuple[Column, Column]:
    return get("data_min", index), get("data_max", index)
