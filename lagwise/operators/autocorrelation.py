"""Autocorrelation, seasonality detection and lag feature selection."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from lagwise.functions import statistics
from lagwise.functions.columns import clip, alias_columns
from lagwise.operators.correlation import RANKING_DECIMALS
from lagwise.operators.kernels import Columns, Group
from lagwise.operators.series import SeriesFrame
from lagwise.operators.windows import feature_names, lagged_view
from lagwise.settings import WINDOW_SIZE

MAX_LAG = 50
MAX_SEASONAL_LAG = 100
SEASONALITY_ALPHA = 0.01

_CO_MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)
# Below this ratio of centred to raw sum of squares, cancellation loses too much precision.
_MIN_VARIANCE_RATIO = 0.01


def autocorrelation(
    series: SeriesFrame, max_lag: int = MAX_LAG, min_range: float = 0.0
) -> DataFrame:
    """Compute ``acf`` per column and ``lag`` from 0 to ``min(max_lag, n / 4)``, with its 95% ``conf_limit``.

    ``n`` is the series length; missing values keep their position and contribute zero. Columns that are
    constant, or whose range is below ``min_range``, produce no rows. Only the requested lags are computed.
    """
    slots = series.slots

    def sum_lag_products(block: Group) -> Columns:
        values = block.columns(slots)
        n = int(block["n_rows"][0])
        n_lags = min(max_lag, n // 4)
        padded = np.zeros((len(slots), n_lags + len(block)))
        np.copyto(padded[:, n_lags:], values, where=~np.isnan(values))
        sums = [
            np.correlate(column, column[n_lags:])[::-1]
            for column in padded[:, block["_overlap"].sum() :]
        ]
        return {"_column": range(len(slots)), "n": [n] * len(slots), "_sums": sums}

    blocks = _centred_blocks(series, max_lag, min_range)
    sums = series.map_blocks(
        blocks, sum_lag_products, "_column int, n bigint, _sums array<double>"
    ).select(
        *series.keys,
        series.name_at(col("_column")).alias("column_name"),
        "n",
        col("_sums")[0].alias("_squares"),
        posexplode("_sums").alias("lag", "_products"),
    )
    if series.groups.has_large:
        sums = sums.groupBy(*series.column_keys, "n", "lag").agg(
            *alias_columns(_squares=F.sum("_squares"), _products=F.sum("_products"))
        )
    ratio = clip(try_divide("_products", "_squares"), -1.0, 1.0)
    acf = when(col("lag") == 0, 1.0).otherwise(ratio)
    limit = statistics.Z_95 / sqrt("n")
    return sums.filter(col("_squares") > 0).select(
        *series.column_keys,
        "lag",
        "n",
        *alias_columns(acf=acf, conf_limit=limit, significant=F.abs(acf) > limit),
    )


def find_seasonal_lags(
    series: SeriesFrame, max_lag: int = MAX_SEASONAL_LAG
) -> DataFrame:
    """Return the lags with significant autocorrelation and their ``strength_rank`` within each column."""
    rank_window = Window.partitionBy(*series.column_keys).orderBy(
        F.round(F.abs("acf"), RANKING_DECIMALS).desc(), "lag"
    )
    significant = autocorrelation(series, max_lag).filter(
        (col("lag") > 0) & col("significant")
    )
    return significant.select(
        *series.column_keys,
        "lag",
        "acf",
        row_number().over(rank_window).alias("strength_rank"),
    )


def seasonal_profiles(
    series: SeriesFrame, max_lag: int = MAX_SEASONAL_LAG
) -> DataFrame:
    """Detect each seasonal column's ``period`` and return the ``mean`` and count ``n`` for every ``phase``.

    A period's score is the mean autocorrelation at its multiples minus the mean over all lags up to the last
    multiple, in standard errors. The fundamental period has the most multiples, so it outscores any of them; a
    trend or random walk, whose autocorrelation only decreases, scores below zero. The best period must be
    significant at ``SEASONALITY_ALPHA`` after Bonferroni correction.
    """
    acf_by_lag = sort_array(collect_list(struct("lag", "acf")))["acf"].alias("_curve")
    curves = (
        autocorrelation(series.anchored, max_lag)
        .filter("lag > 0")
        .groupBy(*series.column_keys, "n")
        .agg(acf_by_lag)
    )
    curve, period = col("_curve"), col("period")
    candidates = curves.filter(size(curve) >= 2).select(
        "*",
        *alias_columns(
            _inflation=_variance_inflation(curve),
            period=explode(sequence(lit(2), size(curve))),
        ),
    )
    acf_at_multiples = transform(
        sequence(period, size(curve), period), lambda lag: curve[lag - 1]
    )
    contrast = _array_mean(acf_at_multiples) - _array_mean(
        F.slice(curve, 1, size(acf_at_multiples) * period)
    )
    variance = (
        col("_inflation") * (1 - 1 / period) / (size(acf_at_multiples) * col("n"))
    )
    periods = (
        candidates.withColumn(
            "_score", F.round(contrast / sqrt(variance), RANKING_DECIMALS)
        )
        .filter(col("_score") > NormalDist().inv_cdf(1 - SEASONALITY_ALPHA / max_lag))
        .groupBy(*series.column_keys)
        .agg(max_by(period, struct("_score", -period)).alias("period"))
    )
    cells = series.indexed.cells(periods).filter(
        isnotnull("period") & isnotnull("value")
    )
    phase = (col("row_index") % col("period")).cast("int").alias("phase")
    return cells.groupBy(*series.column_keys, "period", phase).agg(
        *alias_columns(n=count("*"), mean=avg("value"))
    )


def select_top_lag_features(
    series: SeriesFrame, window_size: int = WINDOW_SIZE, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` lag features for each target column, ranked by absolute Pearson correlation ``r``."""
    slots, n_columns = series.slots, len(series.names)

    def compute_co_moments(block: Group) -> Columns:
        rows = block.columns(slots).T
        moments = _co_moments(lagged_view(rows, window_size)[:-1], rows[window_size:])
        feature, target = moments[0].nonzero()
        return {
            "_target": target,
            "_feature": feature,
            **dict(zip(_CO_MOMENTS, moments[:, feature, target])),
        }

    def aggregate_blocks(subset: SeriesFrame) -> DataFrame:
        schema = "_target int, _feature int, " + ", ".join(
            f"{name} double" for name in _CO_MOMENTS
        )
        return subset.map_blocks(
            _centred_blocks(subset, window_size), compute_co_moments, schema
        )

    pair_keys = [*series.keys, "_target", "_feature"]
    pair_moments = series.by_length(
        lambda short: aggregate_blocks(short).drop("mean_x", "mean_y"),
        lambda long: _merge_co_moments(aggregate_blocks(long), pair_keys),
    )
    is_defined = (
        (col("n") >= 3) & (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    )
    r = F.round(try_divide("xy", sqrt("xx") * sqrt("yy")), RANKING_DECIMALS)
    shortest_lag_first = floor(col("_feature") / n_columns).desc()
    column_order = col("_feature")
    rank_window = Window.partitionBy(*series.keys, "_target").orderBy(
        F.abs("r").desc(), shortest_lag_first, column_order
    )
    return (
        pair_moments.filter(is_defined)
        .select(
            *series.keys, "_target", "_feature", col("n").cast("bigint"), r.alias("r")
        )
        .withColumn("feature_rank", row_number().over(rank_window))
        .filter(col("feature_rank") <= top_k)
        .select(
            *series.keys,
            series.name_at(col("_target")).alias("target_column"),
            "feature_rank",
            lit(feature_names(series.names, window_size))[col("_feature")].alias(
                "feature_name"
            ),
            "n",
            "r",
        )
    )


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def _variance_inflation(curve: Column) -> Column:
    """Compute Bartlett's short-memory factor from the lags before the autocorrelation first drops to its mean."""
    deviations = zip_with(
        curve,
        array_repeat(_array_mean(curve), size(curve)),
        lambda acf, mean: acf - mean,
    )
    n_above = (
        array_position(
            array_append(transform(deviations, lambda x: x > 0), False), False
        )
        - 1
    )
    leading_deviations = F.slice(deviations, 1, n_above.cast("int"))
    return aggregate(leading_deviations, lit(1.0), lambda acc, x: acc + 2 * x**2)


def _centred_blocks(
    series: SeriesFrame, lookback: int, min_range: float = 0.0
) -> DataFrame:
    """Return blocks of mean-centred values. Columns that are constant or span less than ``min_range`` are all null."""

    def mean_if_varying(slot: str) -> Column:
        value_range = F.max(slot) - F.min(slot)
        return when((value_range > 0) & (value_range >= min_range), avg(slot)).alias(
            f"{slot}_mean"
        )

    means = (
        series.without_overlap()
        .rows.groupBy(*series.keys)
        .agg(*map(mean_if_varying, series.slots))
    )
    deviations = {slot: col(slot) - col(f"{slot}_mean") for slot in series.slots}
    centred = series.with_rows(
        series.attach(means).rows.withColumns(deviations)
    ).narrowed()
    return centred.blocks(lookback)


def _co_moments(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the ``_CO_MOMENTS`` of each feature-target pair over the rows where both are present.

    Uses a few matrix products. Pairs whose variance is lost to cancellation are recomputed with a numerically
    stable method; the rest are clearly non-constant, so their min and max are set to -inf and inf.
    """
    has_x = 1.0 - np.isnan(features.T)
    has_y = 1.0 - np.isnan(targets)
    x = np.nan_to_num(features.T)
    y = np.nan_to_num(targets)
    n = has_x @ has_y
    raw_xx = (x * x) @ has_y
    raw_yy = has_x @ (y * y)
    mean_x = x @ has_y / np.maximum(n, 1)
    mean_y = has_x @ y / np.maximum(n, 1)
    xx = raw_xx - n * mean_x**2
    yy = raw_yy - n * mean_y**2
    xy = x @ y - n * mean_x * mean_y
    inf = np.full(n.shape, np.inf)
    moments = np.array([n, mean_x, mean_y, xx, yy, xy, -inf, inf, -inf, inf])
    is_unstable = (n > 0) & (
        (xx <= _MIN_VARIANCE_RATIO * raw_xx) | (yy <= _MIN_VARIANCE_RATIO * raw_yy)
    )
    for target in is_unstable.any(axis=0).nonzero()[0]:
        recompute_mask = is_unstable[:, target]
        moments[:, recompute_mask, target] = _stable_co_moments(
            features[:, recompute_mask], targets[:, target]
        )
    return moments


def _stable_co_moments(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    valid = ~np.isnan(features) & ~np.isnan(target)[:, None]
    n = valid.sum(axis=0)
    means, deviations, extrema = [], [], []
    for values in (features, np.broadcast_to(target[:, None], features.shape)):
        means.append(values.sum(axis=0, where=valid) / np.maximum(n, 1))
        deviations.append(np.where(valid, values - means[-1], 0.0))
        extrema += [
            values.min(axis=0, where=valid, initial=np.inf),
            values.max(axis=0, where=valid, initial=-np.inf),
        ]
    x, y = deviations
    products = [np.einsum("ij,ij->j", *factors) for factors in ((x, x), (y, y), (x, y))]
    return np.array([n, *means, *products, *extrema])


def _merge_co_moments(block_moments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge per-block co-moments into series totals by adding the within-block and between-block terms."""
    n = col("n")

    def merge_moment(a: str, b: str) -> Column:
        mean_a = col(f"mean_{a}")
        mean_b = col(f"mean_{b}")
        between_blocks = F.sum(n * mean_a * mean_b) - F.sum(n * mean_a) * F.sum(
            n * mean_b
        ) / F.sum(n)
        return (F.sum(a + b) + between_blocks).alias(a + b)

    extrema = alias_columns(
        min_x=F.min("min_x"),
        max_x=F.max("max_x"),
        min_y=F.min("min_y"),
        max_y=F.max("max_y"),
    )
    return block_moments.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        merge_moment("x", "x"),
        merge_moment("y", "y"),
        merge_moment("x", "y"),
        *extrema,
    )
