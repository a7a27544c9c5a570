"""Hold-out scoring and forecasting of preprocessed series with pooled per-column models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    when,
)

from lagwise.functions import statistics
from lagwise.functions.columns import alias_columns
from lagwise.models.pooled import ColumnModels
from lagwise.operators import metrics
from lagwise.operators.preprocess import Preprocessed
from lagwise.operators.series import SeriesFrame
from lagwise.operators.windows import series_lengths
from lagwise.settings import Settings
from lagwise.sources.outputs import PendingSnapshot, Snapshot


@dataclass(frozen=True)
class Forecaster:
    """Preprocessed series paired with the models used to forecast them."""

    data: Preprocessed
    models: ColumnModels

    @classmethod
    def train(
        cls,
        snapshot: PendingSnapshot,
        series: SeriesFrame,
        settings: Settings = Settings(),
    ) -> Forecaster:
        """Fit the scaler, train on the training windows, and save settings, scaler and models."""
        data = Preprocessed.fit(series, settings).save(snapshot)
        return cls(data, ColumnModels.train(data).save(snapshot))

    @classmethod
    def load(cls, snapshot: Snapshot, series: SeriesFrame) -> Forecaster:
        """Apply saved settings, scaler and models to ``series``. Models fitted on all windows have no hold-out set."""
        data = Preprocessed.load(snapshot, series)
        models = ColumnModels.load(snapshot)
        if len(data.feature_names) != models.record["n_features"]:
            raise ValueError(
                f"The model takes {models.record['n_features']} features, not {len(data.feature_names)}"
            )
        return cls(data.with_split(models.record["settings"]["train_split"]), models)

    def score(
        self, where: Column | None = None, source_windows: DataFrame | None = None
    ) -> DataFrame:
        """Score the windows matching ``where`` (default: the hold-out set); see :func:`unpivot_scored_windows`.

        Passing only ``where`` builds all windows before filtering. Pass ``source_windows`` to build just that subset.
        """
        if source_windows is None:
            source_windows = self.data.test if where is None else self.data.windows
        windows = source_windows if where is None else source_windows.filter(where)
        return unpivot_scored_windows(
            self.data, windows.withColumn("outputs", self.models.predict("features"))
        )

    def next_row(self) -> DataFrame:
        """Predict the next row of each series, in the format of :func:`unpivot_predictions`."""
        windows = self.data.final_windows
        return unpivot_predictions(
            self.data, windows.withColumn("outputs", self.models.predict("features"))
        )

    def next_row_with_status(self) -> DataFrame:
        """Extend :meth:`next_row` to every series and column, adding the fitted min/max and a ``status`` explaining nulls."""
        series = self.data.series
        column_index = col("_index")
        indexed_names = posexplode(lit(list(series.names))).alias(
            "_index", "column_name"
        )
        columns_df = series_lengths(series).select("*", indexed_names)
        predictions_df = self.next_row().select(
            *series.column_keys, "scaled_prediction", "prediction"
        )
        column_stats_df = columns_df.join(
            self.data.scaler.by_column(), series.column_keys, "left"
        )
        status = (
            when(col("n_rows") < self.data.settings.window_size, "too_short")
            .when(isnull("data_min") | ~self.models.has_model(column_index), "unfitted")
            .otherwise("ok")
        )
        return column_stats_df.join(predictions_df, series.column_keys, "left").select(
            *series.column_keys,
            *alias_columns(
                target_no=column_index + 1, status=status, row_index=col("n_rows") + 1
            ),
            "data_min",
            "data_max",
            *(
                when(status == "ok", col(name)).alias(name)
                for name in ("scaled_prediction", "prediction")
            ),
        )

    def rows_ahead(self, steps: int) -> DataFrame:
        """Return one row per series and ``step`` with the input window and its predictions in scaled and original units."""
        data = self.data
        n_columns = len(self.models.names)
        forecast_df = data.final_windows.withColumn(
            "_path", concat("features", self.models.predict("features", steps))
        )
        steps_df = data.scaler.attach_once(forecast_df).withColumn(
            "step", explode(sequence(lit(1), lit(steps)))
        )
        start = (col("step") - 1) * n_columns + 1
        n_features = len(data.feature_names)
        scaled = F.slice("_path", start + n_features, n_columns)
        return steps_df.select(
            *data.series.keys,
            "step",
            *alias_columns(
                row_index=col("next_row_index") + col("step") - 1,
                features=F.slice("_path", start, n_features),
                scaled_predictions=scaled,
                predictions=data.scaler.restore(scaled),
            ),
        )


def unpivot_scored_windows(data: Preprocessed, windows: DataFrame) -> DataFrame:
    """Unpivot windows with model ``outputs`` to one row per non-null target.

    ``actual`` and ``predicted`` are in original units; ``target`` and ``output`` are on the model's scale.
    """
    series = data.series
    with_scaler_df = data.scaler.attach(windows, series.groups, ["row_index"])
    unscaled_df = with_scaler_df.withColumn(
        "_restored", data.scaler.restore(col("outputs"))
    )
    index = col("_index")
    exploded_df = unscaled_df.select(
        "*", posexplode("actuals").alias("_index", "actual")
    ).filter(isnotnull("actual"))
    return exploded_df.select(
        *dict.fromkeys([*series.keys, *series.order, "row_index"]),
        *alias_columns(target_no=index + 1, column_name=series.name_at(index)),
        "actual",
        *alias_columns(
            predicted=col("_restored")[index],
            target=col("targets")[index],
            output=col("outputs")[index],
        ),
    )


def unpivot_predictions(data: Preprocessed, final_windows: DataFrame) -> DataFrame:
    """Unpivot final windows with model ``outputs`` to one row per series and column, skipping all-null columns."""
    unscaled_df = data.scaler.attach_once(final_windows).select(
        "*",
        posexplode(data.scaler.restore(col("outputs"))).alias("_index", "prediction"),
    )
    index = col("_index")
    return unscaled_df.filter(isnotnull("prediction")).select(
        *data.series.keys,
        *alias_columns(
            target_no=index + 1,
            column_name=data.series.name_at(index),
            row_index=col("next_row_index"),
        ),
        "last",
        col("outputs")[index].alias("scaled_prediction"),
        "prediction",
    )


def summarize_training_targets(data: Preprocessed) -> DataFrame:
    """Return the count (``n_train``) and mean (``train_mean``) of non-null training targets per series and column."""
    training_df = data.series.indexed.rows.filter(
        data.is_training & (col("row_index") >= data.settings.window_size)
    )
    return data.series.with_rows(training_df).summarise(
        n_train=count("value"), train_mean=statistics.mean("value")
    )


def holdout_metrics(data: Preprocessed, scored_df: DataFrame) -> DataFrame:
    """Compute model and baseline error metrics per series and column from :func:`unpivot_scored_windows` output.

    ``baseline_rmse`` is the RMSE of always predicting the mean of the series' training targets.
    """
    keys = data.series.column_keys
    actual_aggs = {
        "_mean": statistics.mean("actual"),
        "_std": statistics.population_std("actual"),
    }
    metrics_df = metrics.error_metrics(scored_df, [*keys, "target_no"], **actual_aggs)
    baseline_rmse = metrics.constant_baseline_rmse(
        col("train_mean"), col("_mean"), col("_std")
    )
    joined_df = metrics_df.join(summarize_training_targets(data), keys, "left")
    return joined_df.withColumns(
        {"n_test": col("n"), "baseline_rmse": baseline_rmse}
    ).drop(*actual_aggs)
