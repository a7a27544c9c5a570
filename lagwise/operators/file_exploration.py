"""Exploratory analysis of the numeric columns in each uploaded CSV file.

Column counts vary between files, so each column and each column pair is analysed as a separate series.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
)

from lagwise.functions.columns import alias_columns
from lagwise.operators import exploration, uploads
from lagwise.operators.correlation import RANKING_DECIMALS
from lagwise.operators.density import CURVE_POINTS
from lagwise.operators.series import SeriesFrame
from lagwise.settings import ExploreSettings
from lagwise.sources import csv_text
from lagwise.sources.outputs import PendingSnapshot
from lagwise.sources.storage import materialize

_COLUMN_KEYS = ["file_id", "column_no"]


def explore_files(
    snapshot: PendingSnapshot, parsed: DataFrame, options: ExploreSettings
) -> DataFrame:
    """Write all analyses and a report for each file, replacing its previous results, and record ``skipped_files``.

    Returns each column's ``acf``, strongly correlated columns (``strong_with``), and maximum rolling mean and std.
    """
    files = csv_text.files_of(parsed)
    usable = uploads.typed_columns(parsed).filter(isnotnull("feature_no"))
    columns = materialize(usable.select(*_COLUMN_KEYS, "column_name"))
    numeric_columns = uploads.per_file(columns).select(
        "file_id", col("columns.column_no").alias("column_nos")
    )
    records = csv_text.records(uploads.join_files(parsed, numeric_columns))
    record_columns = alias_columns(
        record_no=col("row_index"), values=col("fields.value")
    )
    materialized_records = materialize(
        records.select("file_id", "column_nos", *record_columns)
    )
    cells = materialized_records.withColumn("column_no", explode("column_nos"))

    def write(name: str, df: DataFrame, file_format: str = "parquet") -> None:
        output = materialize(df) if snapshot.previous else df
        snapshot.replace_records(
            name,
            output,
            ["file_id"],
            replaced=files,
            form=file_format,
            is_dealt=name == "density_curves",
        )

    def read(name: str) -> DataFrame:
        return (
            snapshot.read(name).join(files, "file_id", "left_semi")
            if snapshot.previous
            else snapshot.read(name)
        )

    skipped_files = files.join(numeric_columns, "file_id", "left_anti")
    reason = coalesce("problem", lit("no numeric column")).alias("reason")
    write(
        "skipped_files",
        skipped_files.select("file_id", reason, col("header").alias("columns_found")),
        "json",
    )
    write("correlation_matrix", _correlation_matrix(cells, options.method))

    series = SeriesFrame.of(
        cells.select(*_COLUMN_KEYS, "record_no", _value_at("column_no")),
        ["record_no"],
        _COLUMN_KEYS,
    )
    with exploration.cached_blocks(series, options) as cached_series:
        partition_curves = partial(
            snapshot.deal,
            keys=["file_id"],
            n_written=series.groups.count * CURVE_POINTS,
        )
        analyses = exploration.column_analyses(
            cached_series, options, place_curves=partition_curves
        )
        for name, analysis in analyses.items():
            write(name, analysis.drop("column_name"))
        tables = {name: read(name) for name in ("correlation_matrix", *analyses)}

    strong_pairs = tables["correlation_matrix"].filter(
        F.abs(F.round("r", RANKING_DECIMALS)) >= options.threshold
    )
    write(
        "strong_correlations", strong_pairs.filter(col("column_no") < col("other_no"))
    )
    column_stats = tables["statistics"].join(columns, _COLUMN_KEYS)
    write(
        "exploration_report",
        exploration.report(column_stats, ["file_id"], [*tables, "strong_correlations"]),
        "json",
    )
    return _summarize_analyses(tables, strong_pairs)


def _value_at(index_col: str) -> Column:
    return get("values", col(index_col) - 1).alias(f"value_in_{index_col}")


def _correlation_matrix(cells: DataFrame, method: str) -> DataFrame:
    """Return ``n`` and ``r`` for each ``column_no`` and ``other_no`` in a file. Each pair is computed only once."""
    other_no = explode(F.filter("column_nos", lambda other: other > col("column_no")))
    pair_keys = [*_COLUMN_KEYS, "other_no"]
    values = [_value_at("column_no"), _value_at("other_no")]
    rows = cells.withColumn("other_no", other_no).select(
        *pair_keys, "record_no", *values
    )
    upper = exploration.correlations(
        SeriesFrame.of(rows, ["record_no"], pair_keys), method
    ).filter("column_a < column_b")
    transposed = struct(
        *alias_columns(column_no=col("other_no"), other_no=col("column_no"))
    )
    return upper.select(
        "file_id", inline(array(struct("column_no", "other_no"), transposed)), "n", "r"
    )


def _summarize_analyses(
    tables: dict[str, DataFrame], strong_pairs: DataFrame
) -> DataFrame:
    correlated = strong_pairs.groupBy(*_COLUMN_KEYS).agg(
        sort_array(collect_list("other_no")).alias("strong_with")
    )
    acf_by_lag = sort_array(collect_list(struct("lag", "acf")))["acf"].alias("acf")
    max_aggs = alias_columns(
        max_rolling_mean=F.max("rolling_mean"), max_rolling_std=F.max("rolling_std")
    )
    return (
        tables["statistics"]
        .select(*_COLUMN_KEYS, "n_rows")
        .join(correlated, _COLUMN_KEYS, "left")
        .join(
            tables["autocorrelation"].groupBy(*_COLUMN_KEYS).agg(acf_by_lag),
            _COLUMN_KEYS,
            "left",
        )
        .join(
            tables["rolling_statistics"].groupBy(*_COLUMN_KEYS).agg(*max_aggs),
            _COLUMN_KEYS,
            "left",
        )
        .withColumn("strong_with", coalesce("strong_with", array()))
    )
