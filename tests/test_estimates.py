"""Test rank correlations against a brute-force pairwise reference, and approximations against their error bounds."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lagwise import SeriesFrame
from lagwise.operators import outliers
from lagwise.plans import explore
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def awkward() -> pd.DataFrame:
    """Return one series with a heavy tail, a dominant value, low cardinality and non-random missing values."""
    rng = np.random.default_rng(3)
    gaussian = rng.normal(size=3000)
    return pd.DataFrame(
        {
            "smooth": gaussian,
            "spiky": np.append(gaussian[1:] + rng.normal(size=2999), 1e4),
            "stuck": np.where(rng.random(3000) < 0.97, 5.0, gaussian),
            "levels": np.where(gaussian > -1, (gaussian * 2).round(), np.nan),
        }
    )


@pytest.fixture
def awkward_series(spark, awkward, set_group_limit) -> SeriesFrame:
    set_group_limit(200)
    return SeriesFrame.of(spark.createDataFrame(awkward.reset_index()), ["index"])


def exact_rank_correlations(frames: dict) -> list[tuple]:
    return [
        (key, a, b, *brute_force.rank_correlations(pdf[a], pdf[b]))
        for key, pdf in frames.items()
        for a, b in combinations(pdf.columns, 2)
    ]


def test_kendall_matches_brute_force(spark, any_tables, both_paths):
    expected = exact_rank_correlations(brute_force.read_series_frames(any_tables))
    assert_same_rows(
        explore.kendall_matrix(spark, any_tables),
        [(*row[:4], row[5]) for row in expected],
    )


def test_approx_rank_correlations_are_within_tolerance(spark, any_tables, both_paths):
    expected = exact_rank_correlations(brute_force.read_series_frames(any_tables))
    assert_same_rows(
        explore.approx_rank_correlation(spark, any_tables), expected, tolerance=0.02
    )


def assert_curves_agree(estimated, exact):
    keys = ["series_id", "column_name", "point_no"]
    estimated, exact = (
        df.toPandas().set_index(keys).sort_index() for df in (estimated, exact)
    )
    assert estimated.index.equals(exact.index)
    np.testing.assert_allclose(estimated[["x", "bandwidth"]], exact[["x", "bandwidth"]])
    peaks = exact["density"].groupby(keys[:2]).transform("max")
    assert (estimated["density"] >= 0).all()
    assert ((estimated["density"] - exact["density"]).abs() <= 0.01 * peaks).all()


def test_approx_density_curves_are_within_tolerance(spark, any_tables):
    assert_curves_agree(
        explore.approx_density_curves(spark, any_tables),
        explore.density_curves(spark, any_tables),
    )


def test_outlier_trimming_handles_heavy_tails_in_multiple_passes(
    spark, set_group_limit
):
    values = inliers = np.random.default_rng(4).standard_cauchy(2000) ** 3
    n_rounds = 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 4 * inliers.std(ddof=1)
    ).any():
        inliers = inliers[~is_outlier]
        n_rounds = n_rounds + 1
    set_group_limit(20)
    series = SeriesFrame.of(
        spark.createDataFrame(pd.DataFrame({"x": values}).reset_index()), ["index"]
    )
    expected = (
        0,
        "x",
        n_rounds,
        len(values) - len(inliers),
        len(inliers),
        inliers.mean(),
        inliers.std(ddof=1),
        min(inliers),
        max(inliers),
    )
    assert len(values) - len(inliers) > 160
    assert_same_rows(outliers.trim_outliers(series), [expected])
