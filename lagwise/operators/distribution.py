"""Per-column distribution analysis: histograms, box plots and normality tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lagwise.functions import statistics
from lagwise.functions.columns import alias_columns
from lagwise.operators.quantiles import QUARTILES, quantiles
from lagwise.operators.series import SeriesFrame
from lagwise.sources.storage import materialize

HISTOGRAM_BINS = 50
NORMALITY_ALPHA = 0.05

# Box plots: whisker and notch sizes as multiples of the IQR, and the tolerance on the outlier fences.
WHISKER_IQR_FACTOR = 1.5
NOTCH_IQR_FACTOR = 1.57
FENCE_TOLERANCE = 1e-9

_BOX_STAT_COLUMNS = ("n", "min_value", "max_value", *QUARTILES)


def bin_index(
    value: Column, low: Column, high: Column, bins: int = HISTOGRAM_BINS
) -> Column:
    """Return the value's index among equal-width bins from ``low`` to ``high``, or null if the bounds are equal."""
    return when(
        high > low,
        least(floor(bins * (value - low) / (high - low)), lit(bins - 1)).cast("int"),
    )


def count_bins(
    series: SeriesFrame, column_stats: DataFrame, bin_number: Column, bins: int
) -> DataFrame:
    """Count ``n_values`` per ``bin``, including empty bins, joined with ``column_stats``, which is read twice."""
    keys = series.column_keys
    counts = (
        series.cells(column_stats)
        .filter(isnotnull("value"))
        .groupBy(*keys, bin_number.alias("bin"))
        .count()
    )
    counts_by_bin = map_from_entries(collect_list(struct("bin", "count"))).alias(
        "_counts"
    )
    column_counts = counts.groupBy(*keys).agg(counts_by_bin).join(column_stats, keys)
    all_bins = column_counts.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.withColumn("n_values", zeroifnull(col("_counts")[col("bin")])).drop(
        "_counts"
    )


def histograms(
    series: SeriesFrame, bins: int = HISTOGRAM_BINS, summary: DataFrame | None = None
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, along with its mean and median.

    A constant column is centred in a range of width 1. Pass a ``summary`` with the columns' moments
    and ``q50`` to avoid recomputing them.
    """
    if summary is None:
        summary = materialize(quantiles(series, {"q50": 0.5}, **statistics.moments()))
    min_value = col("min_value")
    max_value = col("max_value")
    column_stats = summary.select(
        *series.column_keys, min_value, max_value, "mean", col("q50").alias("median")
    )
    bin_number = coalesce(
        bin_index(col("value"), min_value, max_value, bins), lit(bins // 2)
    )
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    low = min_value - padding
    high = max_value + padding

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * (high - low) / bins)

    edges = alias_columns(
        bin_start=bin_edge(col("bin")), bin_end=bin_edge(col("bin") + 1)
    )
    bin_counts = count_bins(series, column_stats, bin_number, bins)
    return bin_counts.select(
        *series.column_keys, "bin", *edges, "n_values", "mean", "median"
    )


def compute_box_stats(series: SeriesFrame) -> DataFrame:
    """Compute each column's quartiles, count, min and max for :func:`box_statistics` and :func:`find_box_outliers`."""
    return quantiles(series, QUARTILES, **statistics.count_min_max_aggs())


def box_statistics(series: SeriesFrame, box_stats: DataFrame) -> DataFrame:
    """Return min-max scaled quartiles, whiskers and notches, and the outlier count, for each non-constant column."""
    inlier = when(~_is_box_outlier(), col("value"))
    whisker_aggs = alias_columns(
        _lowest=F.min(inlier),
        _highest=F.max(inlier),
        n_fliers=count_if(_is_box_outlier()),
    )
    passthrough_aggs = [first(name).alias(name) for name in _BOX_STAT_COLUMNS]
    summary = (
        _join_box_stats(series, box_stats)
        .groupBy(*series.column_keys)
        .agg(*whisker_aggs, *passthrough_aggs)
    )
    notch = NOTCH_IQR_FACTOR * (col("q75") - col("q25")) / sqrt("n")
    unscaled = {
        **{name: col(name) for name in QUARTILES},
        "whisker_low": least("_lowest", "q25"),
        "whisker_high": greatest("_highest", "q75"),
        "notch_low": col("q50") - notch,
        "notch_high": col("q50") + notch,
    }
    scaled = [_min_max_scale(value).alias(name) for name, value in unscaled.items()]
    return summary.select(*series.column_keys, "n", *scaled, "n_fliers")


def find_box_outliers(series: SeriesFrame, box_stats: DataFrame) -> DataFrame:
    """Return the values outside the box plot fences, with their ``scaled_value``."""
    scaled = _min_max_scale(col("value")).alias("scaled_value")
    outliers = _join_box_stats(series, box_stats).filter(_is_box_outlier())
    return outliers.select(*series.column_keys, *series.order, "value", scaled)


def normality_moments() -> dict[str, Column]:
    """Return the aggregate expressions over ``value`` that :func:`run_normality_test` requires."""
    is_testable = (count("value") >= 8) & ~statistics.is_constant("value")
    n = count("value")
    kurtosis = F.kurtosis("value") + 3
    return {
        "n": n,
        "_n": when(is_testable, n.cast("double")),
        "_skewness": F.skewness("value"),
        "_kurtosis": kurtosis,
    }


def run_normality_test(
    series: SeriesFrame, moments: DataFrame | None = None
) -> DataFrame:
    """Run the D'Agostino-Pearson omnibus test on each non-constant column with at least eight values.

    Pass the columns' :func:`normality_moments` to avoid recomputing them.
    """
    summary = series.summarise(**normality_moments()) if moments is None else moments
    n = col("_n")
    k2 = (
        _skewness_score(col("_skewness"), n) ** 2
        + _kurtosis_score(col("_kurtosis"), n) ** 2
    )
    p_value = exp(-col("k2") / 2)
    verdict = when(p_value > NORMALITY_ALPHA, "Normal").when(
        p_value <= NORMALITY_ALPHA, "Non-Normal"
    )
    return summary.select(*series.column_keys, "n", k2.alias("k2")).withColumns(
        {"p_value": p_value, "verdict": verdict}
    )


def _join_box_stats(series: SeriesFrame, box_stats: DataFrame) -> DataFrame:
    cells = series.cells(box_stats.select(*series.column_keys, *_BOX_STAT_COLUMNS))
    return cells.filter(isnotnull("value") & (col("min_value") < col("max_value")))


def _is_box_outlier() -> Column:
    margin = WHISKER_IQR_FACTOR * (col("q75") - col("q25"))
    return ~col("value").between(
        col("q25") - margin - FENCE_TOLERANCE, col("q75") + margin + FENCE_TOLERANCE
    )


def _min_max_scale(value: Column) -> Column:
    return (value - col("min_value")) / (col("max_value") - col("min_value"))


def _skewness_score(skewness: Column, n: Column) -> Column:
    """Return the z-score of the sample skewness (D'Agostino, 1970)."""
    y = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (beta - 1)) - 1
    scaled = y * sqrt((w_squared - 1) / 2)
    return signum(scaled) * asinh(F.abs(scaled)) / sqrt(log(w_squared) / 2)


def _kurtosis_score(kurtosis: Column, n: Column) -> Column:
    """Return the z-score of the sample kurtosis (Anscombe and Glynn, 1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / sqrt(variance)
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + sqrt(1 + 4 / (sqrt_beta1 * sqrt_beta1)))
    root = cbrt(try_divide(1 - 2 / a, 1 + standardised * sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - root) / sqrt(2 / (9 * a))
