"""One model per column, shared by all series."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagwise.models import training, trees
from lagwise.operators.kernels import arrays_to_matrix, matrix_to_arrays
from lagwise.operators.preprocess import Preprocessed
from lagwise.sources.outputs import PendingSnapshot, Snapshot


def models_to_dataframe(spark: SparkSession, models: list[trees.Model]) -> DataFrame:
    """Return a DataFrame with one row per ``model`` and its 1-based ``target_no``."""
    schema = StructType.fromDDL(f"target_no int, model {trees.MODEL_TYPE}")
    rows = [
        {"target_no": target_no, "model": model}
        for target_no, model in enumerate(models, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class ColumnModels:
    """The ``models`` for the columns in ``names``, with their training metadata in ``record``.

    Model size depends only on the settings, so the models are held in memory and shipped in task closures.
    """

    names: tuple[str, ...]
    models: list[trees.Model]
    record: dict[str, Any]

    @classmethod
    def train(
        cls,
        data: Preprocessed,
        where: Column | None = None,
        weight: Column | None = None,
    ) -> ColumnModels:
        """Train on the windows whose indexed target row matches ``where`` (default: the training set)."""
        return cls.train_horizons(data, [1], where, weight)[1]

    @classmethod
    def train_horizons(
        cls,
        data: Preprocessed,
        horizons: Sequence[int],
        where: Column | None = None,
        weight: Column | None = None,
    ) -> dict[int, ColumnModels]:
        """Train as in :meth:`train` for each horizon, the number of rows from the end of a window to its target."""
        start_time, series = time.monotonic(), data.scaled
        weights = when(
            data.is_training if where is None else where,
            1.0 if weight is None else weight,
        )
        held_out = training.is_held_out(
            data.settings.boosting, *series.keys, "row_index"
        )
        trained_models = training.train_models(
            series, array(*series.slots), weights, held_out, data.settings, horizons
        )

        def build_horizon_models(horizon: int) -> ColumnModels:
            models = [
                model for key, model in trained_models.items() if key.horizon == horizon
            ]
            metadata = {
                "trained_at": datetime.now(timezone.utc).isoformat(),
                "training_duration_seconds": time.monotonic() - start_time,
                "n_features": len(data.feature_names),
                "n_targets": len(series.names),
                "n_samples": {
                    name: model["n_samples"]
                    for name, model in zip(series.names, models)
                },
                "rounds": {
                    name: len(model["trees"])
                    for name, model in zip(series.names, models)
                },
                "settings": data.settings.to_dict(),
            }
            return cls(series.names, models, metadata)

        return {horizon: build_horizon_models(horizon) for horizon in horizons}

    @classmethod
    def load(cls, snapshot: Snapshot) -> ColumnModels:
        if "models" not in snapshot.datasets:
            raise ValueError("The model must be trained and saved before it is used")
        rows = snapshot.read("models").toArrow().sort_by("target_no").to_pylist()
        return cls(
            tuple(row["column_name"] for row in rows),
            [row["model"] for row in rows],
            snapshot.notes["training"],
        )

    @property
    def is_trained(self) -> bool:
        return any(model["n_samples"] for model in self.models)

    def has_model(self, index: Column) -> Column:
        """Return whether the column at the 0-based ``index`` had any training targets."""
        return lit(
            [model["n_samples"] > 0 for model in self.models]
            or [False] * len(self.names)
        )[index]

    def save(self, snapshot: PendingSnapshot) -> ColumnModels:
        self._require_trained("saved")
        snapshot.notes["training"] = self.record
        snapshot.parquet("models", self.to_frame(snapshot.spark))
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the output of :func:`models_to_dataframe` with each model's ``column_name`` added."""
        column_name = lit(list(self.names))[col("target_no") - 1]
        return models_to_dataframe(spark, self.models).withColumn(
            "column_name", column_name
        )

    def predict(self, features: Column | str, steps: int = 1) -> Column:
        """Predict the row that follows ``features``, as an array on the same scale as the features.

        If ``steps`` is greater than 1, each predicted row is fed back into the window and the rows are concatenated.
        """
        self._require_trained("used to predict")
        models = self.models

        @arrow_udf("array<double>")
        def predict_next_rows(windows: pa.Array) -> pa.Array:
            history = np.ascontiguousarray(arrays_to_matrix(windows).T)
            n_features = len(history)
            for _ in range(steps):
                history = np.vstack(
                    [
                        history,
                        *(
                            trees.predict(model, history[-n_features:])
                            for model in models
                        ),
                    ]
                )
            return matrix_to_arrays(history[n_features:].T)

        # Mark the UDF as nondeterministic so the optimizer cannot copy it into a filter and evaluate it twice.
        return predict_next_rows.asNondeterministic()(features)

    def _require_trained(self, action: str) -> None:
        if not self.is_trained:
            raise ValueError(
                f"The model must be trained before it is {action}; no series had a training window"
            )
