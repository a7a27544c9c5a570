"""Check statistical tests and detectors on synthetic data with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from lagwise import SeriesFrame
from lagwise.draws import audit
from lagwise.functions.columns import round_half_even
from lagwise.operators import autocorrelation


def as_series(spark, **columns: np.ndarray) -> SeriesFrame:
    """Build a SeriesFrame from one matrix per value column, where each matrix row is a series."""
    key, step = np.indices(next(iter(columns.values())).shape)
    pdf = pd.DataFrame(
        {
            name: values.ravel()
            for name, values in {"key": key, "step": step, **columns}.items()
        }
    )
    return SeriesFrame.of(spark.createDataFrame(pdf), ["step"], ["key"])


def test_detects_seasonality_in_periodic_series_but_not_in_noise(spark):
    noise = np.random.default_rng(1).normal(size=(6, 100, 1000))
    step = np.arange(1000)
    cycle = np.sin(2 * np.pi * step / 12)
    smoothed = pd.DataFrame(noise[2].T).ewm(alpha=0.2, adjust=False).mean().to_numpy().T
    aperiodic = {"noise": noise[0], "walk": noise[1].cumsum(axis=1), "smooth": smoothed}
    weekly = 2 * (step % 7 == 0) + noise[5]
    periodic = {
        "cycle": cycle + noise[3],
        "rising": cycle + step / 200 + noise[4] / 2,
        "weekly": weekly,
    }
    result = (
        autocorrelation.seasonal_profiles(as_series(spark, **aperiodic, **periodic))
        .where("phase = 0")
        .toPandas()
    )
    for name in aperiodic:
        assert sum(result["column_name"] == name) <= 5, name
    for name, period in zip(periodic, (12, 12, 7)):
        assert (
            sum((result["column_name"] == name) & (result["period"] == period)) >= 95
        ), name


def test_uniformity_check_detects_undrawn_numbers_and_ignores_stale_pages(spark):
    rng = np.random.default_rng(4)

    def sample(numbers, size, count):
        return [
            [f"{ball:02d}" for ball in rng.choice(numbers, size, replace=False)]
            for _ in range(count)
        ]

    games = {f"fair {i}": sample(range(1, 41), 20, 40) for i in range(300)}
    games["gap"], games["low"] = sample(
        [*range(1, 10), *range(20, 41)], 6, 1000
    ), sample(range(1, 36), 6, 300)
    games["stale"] = games["fair 0"] + games["fair 0"][-1:] * 50
    days = [date(2020, 1, 1) + timedelta(n) for n in range(1000)]
    rows = [
        (game, *draw)
        for game, game_draws in games.items()
        for draw in zip(days, game_draws)
    ]
    draws = spark.createDataFrame(
        rows, "game string, draw_date date, winning_numbers array<string>"
    )
    result = audit.chi_square_uniformity(draws).toPandas().set_index("game")
    assert list(result.loc["gap", ["n_numbers", "n_never_drawn", "looks_fair"]]) == [
        40,
        10,
        False,
    ]
    assert result.loc["stale"].equals(result.loc["fair 0"])
    assert 0.91 < result.filter(like="fair", axis=0)["looks_fair"].mean() < 0.98
    assert (
        not audit.chi_square_uniformity(draws.where("game = 'low'"), ball_range=(1, 40))
        .first()
        .looks_fair
    )


def test_ties_round_to_even(spark):
    cases = {0.00125: 0.0012, 0.00175: 0.0018, -0.00125: -0.0012, 1e305: 1e305}
    cases |= {0.0012500005: 0.0012, 0.001250002: 0.0013}
    df = spark.createDataFrame([(value,) for value in cases], "x double")
    assert dict(df.select("x", round_half_even(col("x"), 4)).collect()) == cases
