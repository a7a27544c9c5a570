"""Compare the tree learner with an exhaustive split search, and distributed training with local training."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit

from lagwise import BoostSettings, SeriesFrame, Settings
from lagwise.models import binning, training, trees
from lagwise.models.boosting import boost
from lagwise.models.histograms import HISTOGRAM_UNITS, QuantizationScale, LagWindows
from lagwise.models.passes import boost_in_passes
from lagwise.operators.windows import lagged_view
from lagwise.session import shipped_once
from tests.job_costs import job_costs

WINDOW = 2


@pytest.fixture(scope="module")
def rows() -> np.ndarray:
    """Return integer-valued data so binning is lossless. The first column depends on lags of the second."""
    rng = np.random.default_rng(1)
    predictor = rng.integers(0, 20, 900).astype(float)
    predictor[rng.random(900) < 0.1] = np.nan
    target = (
        np.nan_to_num(np.roll(predictor, 1), nan=25) // 2
        + 9 * (np.roll(predictor, 2) > 12)
        + rng.integers(0, 4, 900)
    )
    return np.column_stack([target, predictor])


def make_batches(
    rows, cuts, weights=None, held_out=None, size=10_000
) -> list[LagWindows]:
    weights = np.ones(len(rows)) if weights is None else weights
    held_out = np.zeros(len(rows), bool) if held_out is None else held_out
    codes = binning.encode(rows, cuts)
    spans = [slice(start, start + size) for start in range(WINDOW, len(rows), size)]
    return [
        LagWindows(
            codes[span.start - WINDOW : span.stop],
            rows[span, 0],
            weights[span],
            held_out[span],
            binning.n_codes(cuts),
        )
        for span in spans
    ]


def train_locally(rows, settings, **options) -> trees.Model:
    cuts = binning.fit_column_cuts(rows, settings.max_bins)
    return boost(make_batches(rows, cuts, **options), settings).model(cuts, WINDOW)


def outputs(model, rows) -> np.ndarray:
    return trees.predict(model, lagged_view(rows, WINDOW)[:-1].T)


def fit_exhaustive_tree(features, residuals, depth, settings) -> np.ndarray:
    def score(node_residuals):
        return node_residuals.sum() ** 2 / (
            len(node_residuals) + settings.l2_regularization
        )

    split_masks = [
        (column <= threshold) | (np.isnan(column) & missing_left)
        for column in features.T
        for threshold in np.unique(column)
        for missing_left in (True, False)
    ]
    split_masks = [
        left
        for left in split_masks
        if depth and min(left.sum(), (~left).sum()) >= settings.min_samples_leaf
    ]
    left = max(
        split_masks,
        key=lambda left: score(residuals[left]) + score(residuals[~left]),
        default=None,
    )
    fitted = np.full(
        len(residuals), residuals.sum() / (len(residuals) + settings.l2_regularization)
    )
    if left is not None and score(residuals[left]) + score(residuals[~left]) > score(
        residuals
    ):
        for mask in (left, ~left):
            fitted[mask] = fit_exhaustive_tree(
                features[mask], residuals[mask], depth - 1, settings
            )
    return fitted


@pytest.mark.parametrize("width, bins", [(1, 5), (3, 5), (2, 5), (3, 256)])
@pytest.mark.parametrize("weighted", [False, True])
@pytest.mark.parametrize("count", [0, 20, 9000])
def test_histograms_match_bincount(width, bins, weighted, count):
    rng = np.random.default_rng(count)
    codes = rng.integers(0, bins, (9100, width), np.uint8)
    residuals = rng.uniform(-1, 4, 9097)
    weights = rng.random(9097) if weighted else np.ones(9097)
    indices = np.sort(rng.choice(9097, count, replace=False))
    actual = LagWindows(
        codes, residuals, weights, np.zeros(9097, bool), bins
    ).histogram(indices, QuantizationScale(4.0, 1.0, weighted))
    sample_stats = [
        np.ones(9097),
        np.rint(weights * residuals / 4 * HISTOGRAM_UNITS),
        np.ceil(weights * HISTOGRAM_UNITS),
    ]
    expected = [
        [
            np.bincount(feature, stat[indices], bins)
            for feature in lagged_view(codes, 3)[indices].T
        ]
        for stat in sample_stats
    ]
    np.testing.assert_array_equal(actual, expected[: 2 + weighted])


@pytest.mark.parametrize("window", [3, 4])
@pytest.mark.parametrize("bins, extreme", [(256, None), (7, None), (1, 4.0), (1, -4.0)])
def test_large_leaf_histogram_is_exact_with_bounded_memory(window, bins, extreme):
    rng, count = np.random.default_rng(bins), 500_000
    codes = np.asfortranarray(rng.integers(0, bins, (count + window, 2), np.uint8))
    residuals = np.full(count, extreme or rng.uniform(-4, 4, count))
    indices = np.arange(count)
    windows = LagWindows(codes, residuals, 1.0, np.zeros(count, bool), bins)
    tracemalloc.start()
    actual, (_, peak_bytes) = (
        windows.histogram(indices, QuantizationScale(4.0, 1.0, False)),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    sample_stats = [np.ones(count), np.rint(residuals / 4 * HISTOGRAM_UNITS)]
    expected = [
        [
            np.bincount(feature, stat, bins)
            for feature in lagged_view(codes, window)[:-1].T
        ]
        for stat in sample_stats
    ]
    np.testing.assert_array_equal(actual, expected)
    assert peak_bytes < 2 * residuals.nbytes


@pytest.mark.parametrize("copies", [1, 2])
def test_boosting_matches_exhaustive_search(rows, copies):
    rows = np.tile(rows, (copies, 1))
    settings = BoostSettings(
        max_iter=4, max_depth=3, learning_rate=0.3, l2_regularization=2.0
    )
    features = lagged_view(rows, WINDOW)[:-1]
    targets = rows[WINDOW:, 0]
    expected = np.full(len(targets), targets.mean())
    quantization_step = np.ptp(targets) / HISTOGRAM_UNITS
    for _ in range(settings.max_iter):
        expected += settings.learning_rate * fit_exhaustive_tree(
            features, targets - expected, settings.max_depth, settings
        )
    np.testing.assert_allclose(
        outputs(train_locally(rows, settings), rows), expected, atol=quantization_step
    )


def test_learning_curves_match_actual_rmse_and_trigger_early_stopping(rows):
    held_out = np.arange(len(rows)) % 5 == 0
    model = train_locally(rows, BoostSettings(learning_rate=0.3), held_out=held_out)
    n_trees = len(model["trees"])
    errors = rows[WINDOW:, 0] - outputs(model, rows)
    assert model["fit_rmse"][n_trees] == pytest.approx(
        np.sqrt(np.mean(errors[~held_out[WINDOW:]] ** 2))
    )
    assert model["validation_rmse"][n_trees] == pytest.approx(
        np.sqrt(np.mean(errors[held_out[WINDOW:]] ** 2))
    )
    assert model["train_rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert model["baseline_rmse"] == pytest.approx(np.std(rows[WINDOW:, 0]))
    assert (
        n_trees
        == np.argmin(model["validation_rmse"])
        == len(model["validation_rmse"]) - 11
    )
    assert (np.diff(model["fit_rmse"]) <= 0).all()


def test_model_is_bitwise_identical_across_batch_sizes(rows):
    noisy_rows = rows + np.random.default_rng(2).normal(size=rows.shape)
    options = {
        "weights": np.linspace(0.1, 1, len(rows)),
        "held_out": np.arange(len(rows)) % 9 == 0,
    }
    assert train_locally(noisy_rows, BoostSettings(), **options) == train_locally(
        noisy_rows, BoostSettings(), size=37, **options
    )


def test_model_generalizes_to_future_rows(rows):
    model = train_locally(rows[:700], BoostSettings(max_iter=40))
    assert (
        np.std(rows[700 + WINDOW :, 0] - outputs(model, rows[700:]))
        < np.std(rows[:, 0]) / 3
    )


def test_min_samples_leaf_ignores_sample_weights():
    predictor = np.append(
        [0, *np.random.default_rng(3).permutation([0, 1] * 25)], 0
    ).astype(float)
    balanced_rows = np.column_stack([np.roll(predictor, 1), predictor])
    (tree,) = train_locally(
        balanced_rows, BoostSettings(max_iter=1), weights=np.linspace(0.06, 0.5, 52)
    )["trees"]
    assert (tree["feature"], tree["threshold"]) == ([3], [0.5])


def test_trees_respect_depth_leaf_count_and_leaf_size(rows):
    settings = BoostSettings(max_iter=6, max_depth=4, max_leaves=9, min_samples_leaf=30)
    model = train_locally(rows, settings)
    for tree in model["trees"]:
        depths = [0]
        for leaf in tree["leaf"]:
            depths[leaf] += 1
            depths.append(depths[leaf])
        leaf_index_model = {
            **model,
            "base": 0.0,
            "trees": [{**tree, "value": range(len(depths))}],
        }
        assert max(depths) <= 4 and len(depths) <= 9
        assert (
            np.bincount(
                outputs(leaf_index_model, rows).astype(int), minlength=len(depths)
            ).min()
            >= 30
        )


def test_base_prediction_is_weighted_target_mean(rows):
    weights = np.linspace(0.1, 1, len(rows))
    model = train_locally(rows, BoostSettings(max_iter=1), weights=weights)
    assert model["base"] == pytest.approx(
        np.average(rows[WINDOW:, 0], weights=weights[WINDOW:])
    )


def test_predict_rejects_wrong_feature_count(rows):
    with pytest.raises(ValueError, match="takes 4 features, not 3"):
        trees.predict(train_locally(rows, BoostSettings(max_iter=1)), np.zeros((3, 5)))


@pytest.mark.parametrize("limit, n_tasks", [(100, 5), (10_000, 2)])
def test_distributed_training_matches_local_training(
    spark, rows, set_group_limit, monkeypatch, limit, n_tasks
):
    set_group_limit(limit)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", n_tasks)
    noisy_rows = rows + np.random.default_rng(2).normal(size=rows.shape)
    boost_settings = BoostSettings(learning_rate=0.6)
    series = SeriesFrame.of(
        spark.createDataFrame(
            pd.DataFrame(noisy_rows, columns=["y", "x"]).reset_index()
        ),
        ["index"],
    )
    inputs = array(*series.slots), lit(1.0), col("row_index") % 9 == 0
    model = training.train_models(
        series, *inputs, Settings(window_size=WINDOW, boosting=boost_settings)
    )[0, 1, 0]
    assert model["n_samples"] == len(rows) - WINDOW and 1 < len(model["trees"]) < 50
    assert model == train_locally(
        noisy_rows, boost_settings, held_out=np.arange(len(rows)) % 9 == 0
    )


def test_cache_loss_does_not_change_model(spark, rows, monkeypatch):
    # Disable caching so every pass recomputes its residuals, as it would after losing an executor.
    monkeypatch.setattr("pyspark.RDD.persist", lambda rdd, level: rdd)
    settings = BoostSettings(max_iter=12, max_depth=2)
    cuts = binning.fit_column_cuts(rows, settings.max_bins)
    batches = spark.sparkContext.parallelize(
        [(0, windows) for windows in make_batches(rows, cuts, size=300)], 2
    )
    assert boost_in_passes(batches, 1, settings)[0].model(
        cuts, WINDOW
    ) == train_locally(rows, settings)


def test_executor_side_aggregation_does_not_change_model(spark, rows, monkeypatch):
    monkeypatch.setattr("lagwise.models.passes._PARTITIONS_PER_REDUCER", 3)
    settings = BoostSettings(max_iter=3, max_depth=2)
    cuts = binning.fit_column_cuts(rows, settings.max_bins)
    batches = spark.sparkContext.parallelize(
        [(0, windows) for windows in make_batches(rows, cuts, size=150)], 8
    )
    booster, empty_booster = boost_in_passes(batches, 2, settings)
    assert booster.model(cuts, WINDOW) == train_locally(rows, settings)
    assert empty_booster.model(cuts, WINDOW)["n_samples"] == 0


def test_driver_collects_splits_instead_of_histograms(spark):
    wide_rows = np.random.default_rng(5).random((3000, 30))
    settings = BoostSettings(max_iter=2, max_depth=3)
    cuts = binning.fit_column_cuts(wide_rows, settings.max_bins)
    batches = spark.sparkContext.parallelize(
        [(0, windows) for windows in make_batches(wide_rows, cuts, size=1500)], 2
    )
    with job_costs(spark) as metrics:
        (booster,) = boost_in_passes(batches, 1, settings)
    histogram_bytes = 2 * WINDOW * len(cuts) * binning.n_codes(cuts) * 4
    assert 0 < metrics["collected"] < histogram_bytes
    assert booster.model(cuts, WINDOW) == train_locally(wide_rows, settings)


def test_shipped_function_runs_without_import_and_is_sent_once(spark):
    def triple(number):
        return 3 * number

    proxy = shipped_once(spark.sparkContext, triple)
    assert (
        spark.sparkContext.parallelize([1, 2], 2).map(proxy).collect()
        == [proxy(1), 6]
        == [3, 6]
    )
    assert shipped_once(spark.sparkContext, triple) is proxy


@pytest.mark.parametrize(
    "change", [{"max_iter": 0}, {"learning_rate": float("nan")}, {"max_bins": 300}]
)
def test_validation_error_names_invalid_setting(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(BoostSettings(), **change)
