"""The preprocessing phase: scale the series, build lag windows and split them chronologically."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from lagwise.operators import windows
from lagwise.operators.scaling import Scaler
from lagwise.operators.series import SeriesFrame
from lagwise.settings import Settings
from lagwise.sources.outputs import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class Preprocessed:
    """Series together with the settings and the fitted scaler that turn them into model input."""

    series: SeriesFrame
    settings: Settings
    scaler: Scaler

    @classmethod
    def fit(
        cls, series: SeriesFrame, settings: Settings = Settings(), fit_on: str = "all"
    ) -> Preprocessed:
        """Fit the scaler on ``'all'`` rows, or only on the ``'train'`` period to avoid leaking hold-out data."""
        if fit_on not in ("all", "train"):
            raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
        fit_series = series
        if fit_on == "train":
            is_training = windows.in_training_period(
                settings.window_size, settings.train_split
            )
            fit_series = series.with_rows(series.indexed.rows.filter(is_training))
        return cls(series, settings, Scaler.fit(fit_series, settings.use_scaling))

    @classmethod
    def load(cls, snapshot: Snapshot, series: SeriesFrame) -> Preprocessed:
        """Apply saved state to ``series``, which must have the fitted columns."""
        scaler = Scaler.load(snapshot)
        return cls(
            series.select(scaler.names),
            Settings.from_dict(snapshot.notes["settings"]),
            scaler,
        )

    def save(self, snapshot: PendingSnapshot) -> Preprocessed:
        """Save the settings, feature names and scaler, and return a copy backed by the saved scaler."""
        snapshot.notes["settings"] = self.settings.to_dict()
        snapshot.notes["feature_names"] = self.feature_names
        return replace(self, scaler=self.scaler.save(snapshot))

    def with_split(self, train_split: float) -> Preprocessed:
        """Return a copy with the same series and scaler but a different train/test split."""
        return replace(self, settings=replace(self.settings, train_split=train_split))

    def write_windows(self, snapshot: PendingSnapshot) -> DataFrame:
        """Write ``windows`` partitioned by split, ``final_windows`` and ``short_series``; return the windows."""
        columns = [
            *self.series.keys,
            *self.series.order,
            "row_index",
            "split",
            "features",
            "targets",
        ]
        snapshot.parquet("final_windows", self.final_windows)
        snapshot.parquet("short_series", self.too_short())
        train_df, test_df = (
            df.select(*dict.fromkeys(columns)) for df in (self.train, self.test)
        )
        snapshot.parquet_by_value(
            "windows", "split", {"train": train_df, "test": test_df}
        )
        return snapshot.read("windows")

    @property
    def is_training(self) -> Column:
        """Whether an indexed row precedes its series' hold-out period."""
        return windows.in_training_period(
            self.settings.window_size, self.settings.train_split
        )

    @property
    def feature_names(self) -> list[str]:
        return windows.feature_names(self.series.names, self.settings.window_size)

    @cached_property
    def scaled(self) -> SeriesFrame:
        """The scaled series. ``actuals`` keeps each row's values in original units."""
        df = self.series.anchored.rows.withColumn("actuals", array(*self.series.slots))
        return self.scaler.transform(self.series.with_rows(df))

    @cached_property
    def windows(self) -> DataFrame:
        """All windows: scaled ``features`` and ``targets``, unscaled ``actuals``, and their ``split``."""
        return windows.split_windows(
            self.scaled, self.settings.window_size, self.settings.train_split
        )

    @property
    def train(self) -> DataFrame:
        return self.windows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        start = windows.holdout_start(
            self.settings.window_size, self.settings.train_split
        )
        return self.windows_between(start).withColumn("split", lit("test"))

    def windows_between(self, start: Column, stop: Column | None = None) -> DataFrame:
        """Build only the windows whose target row index is in ``[start, stop)``."""
        return windows.build_lag_windows(
            self.scaled, self.settings.window_size, start=start, stop=stop
        ).drop("horizon")

    @property
    def final_windows(self) -> DataFrame:
        return self.windows_of(
            windows.get_series_tails(self.series, self.settings.window_size)
        )

    def windows_of(self, tails_df: DataFrame) -> DataFrame:
        """Build final windows from the given series tails, scaled by the fitted min and max instead of their own."""
        with_bounds_df = self.scaler.attach_once(tails_df.drop("data_min", "data_max"))
        return windows.final_windows(
            with_bounds_df,
            self.series.keys,
            self.settings.window_size,
            self.scaler.enabled,
        )

    def too_short(self, min_rows: int | None = None) -> DataFrame:
        """Return the series with fewer than ``min_rows`` rows; by default, those too short for one window."""
        min_rows = self.settings.window_size + 1 if min_rows is None else min_rows
        return windows.series_lengths(self.series).filter(col("n_rows") < min_rows)
