"""Exploratory analysis of the readings: trends, correlations, seasonality and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lagwise.operators import autocorrelation as lagged
from lagwise.operators import (
    correlation,
    density,
    distribution,
    rank_correlation,
    trend,
)
from lagwise.operators.exploration import correlations, write_exploration
from lagwise.settings import ExploreSettings
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import read_series


def eda_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExploreSettings = ExploreSettings(),
) -> DataFrame:
    """Write the EDA chart data for every series and return the report's statistics."""
    with OutputFolder(spark, output_dir).publish() as pending:
        return write_exploration(pending, read_series(spark, data_dir), options)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each series column against row index."""
    return trend.trend_lines(read_series(spark, data_dir))


def detrended_series(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each value in ``columns`` (default: all) with its trend and residual."""
    detrended_df = trend.detrend(read_series(spark, data_dir, columns))
    return detrended_df.select(
        "row_id", "column_name", "series_id", "row_index", "value", "trend", "residual"
    )


def rolling_bands(
    spark: SparkSession, data_dir: str, options: ExploreSettings = ExploreSettings()
) -> DataFrame:
    """Compute the rolling mean and volatility band for each reading and column (default: the last 50 rows)."""
    return trend.rolling_bands(
        read_series(spark, data_dir), options.rolling_rows
    ).select(
        "row_id",
        "column_name",
        "series_id",
        "row_index",
        "rolling_mean",
        "rolling_std",
        "band_low",
        "band_high",
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's drift between the training and holdout periods."""
    return trend.drift(read_series(spark, data_dir))


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series column for stationarity, since tree models cannot extrapolate."""
    return trend.stationarity(read_series(spark, data_dir))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of each series."""
    return correlation.pearson_matrix(read_series(spark, data_dir))


def correlation_insights(
    spark: SparkSession, data_dir: str, options: ExploreSettings = ExploreSettings()
) -> DataFrame:
    """Return each series' strongly correlated column pairs, or report its columns as independent."""
    series = read_series(spark, data_dir)
    return correlation.strong_pairs(
        series, correlations(series, options.method), options.threshold
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rank correlation for every column pair in each series."""
    return rank_correlation.spearman(read_series(spark, data_dir))


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall's tau-b for every column pair in each series."""
    return rank_correlation.kendall(read_series(spark, data_dir))


def approx_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman and Kendall correlations to within 0.02 without sorting long series."""
    return rank_correlation.approximate_rank_correlations(read_series(spark, data_dir))


def autocorrelation(
    spark: SparkSession, data_dir: str, options: ExploreSettings = ExploreSettings()
) -> DataFrame:
    """Compute each series column's autocorrelation function and 95% confidence limit (default: up to lag 50)."""
    acf_df = lagged.autocorrelation(read_series(spark, data_dir), options.max_lag)
    return acf_df.select("series_id", "column_name", "lag", "acf", "conf_limit")


def significant_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seasonality by finding the lags, up to 100, with significant autocorrelation."""
    return lagged.find_seasonal_lags(read_series(spark, data_dir))


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period and mean seasonal profile of each seasonal series column."""
    return lagged.seasonal_profiles(read_series(spark, data_dir))


def lag_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lag features with the strongest linear correlation to each target column."""
    return lagged.select_top_lag_features(read_series(spark, data_dir))


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series column for normality."""
    return distribution.run_normality_test(read_series(spark, data_dir))


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram, mean and median for each series column."""
    return distribution.histograms(read_series(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series column's exact kernel density estimate, plus a version scaled to overlay its histogram."""
    return density.density_curves(read_series(spark, data_dir))


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate density curves to within 1% of their peak density. Scales to very long series."""
    return density.density_curves(read_series(spark, data_dir), approximate=True).drop(
        "scaled_count"
    )


def box_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute notched box plot statistics for each series column, scaled to [0, 1]. Write outliers to ``fliers``."""
    series = read_series(spark, data_dir)
    with OutputFolder(spark, output_dir).publish() as pending:
        box_stats_df = pending.keep("quartiles", distribution.compute_box_stats(series))
        pending.parquet("fliers", distribution.find_box_outliers(series, box_stats_df))
        return distribution.box_statistics(series, box_stats_df)
