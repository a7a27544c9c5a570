"""Settings for the forecasting job."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from pathlib import Path
from typing import Any

WINDOW_SIZE = 15
TRAIN_SPLIT = 0.9
HORIZONS = (1, 3, 7)
CORRELATION_METHODS = ("pearson", "spearman", "kendall")


def _validate_settings(settings: object, rules: Mapping[str, tuple[bool, str]]) -> None:
    errors = [
        f"{name} must be {expected}, not {getattr(settings, name)}"
        for name, (is_valid, expected) in rules.items()
        if not is_valid
    ]
    if errors:
        raise ValueError("; ".join(errors))


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for each column's gradient-boosted tree model.

    ``max_bins`` is the number of bins per feature used for split finding; missing values get one
    additional bin. ``min_samples_leaf`` counts windows regardless of their sample weights.
    """

    max_iter: int = 100
    max_depth: int = 10
    learning_rate: float = 0.1
    min_samples_leaf: int = 20
    l2_regularization: float = 0.1
    random_state: int = 42
    early_stopping: bool = True
    validation_fraction: float = 0.1
    n_iter_no_change: int = 10
    max_leaves: int = 31
    max_bins: int = 255

    def __post_init__(self) -> None:
        _validate_settings(
            self,
            {
                "max_iter": (self.max_iter >= 1, "at least 1"),
                "max_depth": (self.max_depth >= 1, "at least 1"),
                "learning_rate": (0 < self.learning_rate < math.inf, "positive"),
                "min_samples_leaf": (self.min_samples_leaf >= 1, "at least 1"),
                "l2_regularization": (
                    0 <= self.l2_regularization < math.inf,
                    "0 or more",
                ),
                "validation_fraction": (
                    0 <= self.validation_fraction < 1,
                    "from 0 to below 1",
                ),
                "n_iter_no_change": (self.n_iter_no_change >= 1, "at least 1"),
                "max_leaves": (2 <= self.max_leaves <= 256, "from 2 to 256"),
                "max_bins": (2 <= self.max_bins <= 255, "from 2 to 255"),
            },
        )


@dataclass(frozen=True)
class ExploreSettings:
    """EDA settings: correlation ``method``, strong-correlation ``threshold``, maximum lag and rolling window size."""

    method: str = "pearson"
    threshold: float = 0.5
    max_lag: int = 50
    rolling_rows: int = 50

    def __post_init__(self) -> None:
        _validate_settings(
            self,
            {
                "method": (
                    self.method in CORRELATION_METHODS,
                    f"one of {', '.join(CORRELATION_METHODS)}",
                ),
                "threshold": (0 <= self.threshold <= 1, "from 0 to 1"),
                "max_lag": (self.max_lag >= 0, "0 or more"),
                "rolling_rows": (self.rolling_rows >= 2, "at least 2"),
            },
        )


@dataclass(frozen=True)
class Settings:
    """Preprocessing and model training settings."""

    window_size: int = WINDOW_SIZE
    use_scaling: bool = True
    train_split: float = TRAIN_SPLIT
    boosting: BoostSettings = field(default_factory=BoostSettings)

    def __post_init__(self) -> None:
        _validate_settings(
            self,
            {
                "window_size": (self.window_size >= 1, "at least 1"),
                "train_split": (0 <= self.train_split <= 1, "from 0 to 1"),
            },
        )

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a flat mapping. Missing or null values use the defaults; unknown keys are ignored."""

        def extract_kwargs(settings_cls: type) -> dict[str, Any]:
            field_names = {item.name for item in fields(settings_cls)} - {"boosting"}
            return {
                name: values[name]
                for name in field_names
                if values.get(name) is not None
            }

        return cls(
            **extract_kwargs(cls),
            boosting=BoostSettings(**extract_kwargs(BoostSettings)),
        )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from the ``preprocessing`` and ``model`` sections of a JSON or YAML file."""
        text = Path(path).read_text(encoding="utf-8")
        sections = (
            json.loads(text) if path.endswith(".json") else _parse_yaml(text)
        ) or {}
        values = {
            **(sections.get("preprocessing") or {}),
            **(sections.get("model") or {}),
        }
        return cls.from_dict({"use_scaling": values.get("normalize"), **values})

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a flat dict accepted by :meth:`from_dict`."""
        values = asdict(self)
        boosting = values.pop("boosting")
        return {**values, **boosting}


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; install it or use a JSON file"
        ) from error
    return yaml.safe_load(text)
