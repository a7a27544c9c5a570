"""Streaming jobs that monitor data quality and model error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from lagwise.functions.columns import alias_columns
from lagwise.functions.dates import is_late, week_start
from lagwise.operators import incremental, metrics, outliers
from lagwise.operators.series import SeriesFrame
from lagwise.operators.versions import deduplicate_rows
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import READING_COLUMNS, as_series, stream_table
from lagwise.streaming.runner import run_stream, runs_continuously, read_stored_rows


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain counts of missing, resent and late readings in ``days``. Late rows count toward their event date."""
    series = as_series(stream_table(spark, data_dir, "readings", files_per_batch))
    null_count = sum(isnull(column).cast("int") for column in series.slots)
    quality_df = series.rows.select(
        "series_id", "ts", *alias_columns(missing=null_count, late=is_late())
    )
    # Streaming does not support distinct counts, so add one marker row per distinct key and count those.
    distinct_keys = deduplicate_rows(
        quality_df.select("series_id", "ts"), ["series_id", "ts"]
    )
    n_rows = count("missing")
    daily_df = (
        quality_df.unionByName(distinct_keys, allowMissingColumns=True)
        .groupBy("series_id", col("ts").cast("date").alias("reading_date"))
        .agg(
            *alias_columns(
                n_rows=n_rows,
                missing_cells=F.sum("missing"),
                missing_pct=100 * F.sum("missing") / (len(series.slots) * n_rows),
                n_resent=n_rows - count_if(isnull("missing")),
                n_late=count_if("late"),
            )
        )
    )
    return _upsert_aggregates(
        daily_df, OutputFolder(spark, output_dir), "days", ["series_id", "reading_date"]
    )


def stream_error_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain error metrics per run and target in ``weeks``. Duplicates are dropped however late they arrive."""
    holdout_pairs = stream_table(spark, data_dir, "holdout_pairs", files_per_batch)
    valid_pairs = metrics.filter_valid_pairs(
        holdout_pairs, ["run_id", "target_no", "step_no"], "scored_at"
    )
    error_aggs = metrics.error_aggregates()
    weekly = valid_pairs.groupBy(
        "run_id", "target_no", week_start("scored_at").alias("week_start")
    ).agg(
        *(
            error_aggs[name].alias(name)
            for name in ("n", "rmse", "mae", "mean_error", "max_error")
        )
    )
    return _upsert_aggregates(
        weekly,
        OutputFolder(spark, output_dir),
        "weeks",
        ["run_id", "target_no", "week_start"],
    )


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append to ``alerts`` each value that is an outlier relative to earlier arrivals in its series and column.

    Pending files are written to ``staged``, in any order and batching, then evaluated together in arrival order.
    ``history`` holds running statistics per column and ``arrivals`` holds each series' last processed reading.
    Alerts are never retracted, so a reading received after a later one was processed cannot be backfilled.
    It is evaluated as if it arrived next and recorded in the ``out_of_order`` log of ``alerts``.
    """
    folder = OutputFolder(spark, output_dir)
    order_by = ["arrived_at", "row_id"]
    staged = KeyedTable(folder.child("staged"), ["row_id"], compacts=False)
    alerts = KeyedTable(
        folder.child("alerts"), ["row_id", "column_name"], combine=lambda df: df
    )
    arrivals = KeyedTable(
        folder.child("arrivals"), ["series_id"], combine=_last_arrivals
    )
    history = incremental.SummaryTable(
        folder.child("history"), ["series_id", "column_name"]
    )

    def detect_outliers(end_batch_id: int | None) -> None:
        if end_batch_id == history.last_batch():
            return
        readings = staged.changes_of_batches(history.last_batch(), end_batch_id)
        series = SeriesFrame.of(readings, order_by, ["series_id"], READING_COLUMNS)
        new_arrivals = series.rows.select("series_id", struct(*order_by).alias("last"))
        joined_df = series.groups.join(
            series.rows, arrivals.read() or new_arrivals.limit(0), order_by
        )
        out_of_order = joined_df.filter(struct(*order_by) < col("last")).select(
            "series_id", *order_by, "last"
        )
        # Commit history last: until it includes these batches, a restart reprocesses them.
        alerts.upsert(
            outliers.find_online_outliers(series, history.read()),
            end_batch_id,
            out_of_order=out_of_order,
        )
        arrivals.upsert(_last_arrivals(new_arrivals), end_batch_id)
        history.merge(series.summarise(**incremental.summary_state()), end_batch_id)

    def process_staged_batches() -> None:
        detect_outliers(alerts.last_batch())
        detect_outliers(staged.last_batch())

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        staged.upsert(readings, batch_id)
        if is_continuous:
            process_staged_batches()

    # A continuously running stream reads and evaluates all pending files on each trigger.
    is_continuous = runs_continuously(spark)
    stream = stream_table(
        spark, data_dir, "readings", None if is_continuous else files_per_batch
    )
    run_stream(stream.drop("ts", "remark"), folder, write_batch)
    process_staged_batches()
    return read_stored_rows(
        alerts,
        "row_id bigint, column_name string, series_id bigint, value double, "
        "n_history bigint, history_mean double, history_std double",
    )


def _last_arrivals(moments: DataFrame) -> DataFrame:
    return moments.groupBy("series_id").agg(F.max("last").alias("last"))


def _upsert_aggregates(
    aggregates: DataFrame, folder: OutputFolder, name: str, keys: list[str]
) -> DataFrame:
    table = KeyedTable(folder.child(name), keys)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only when the batch is evaluated, so replayed batches must not be skipped.
        # The rows hold complete totals, which makes the upsert idempotent.
        table.upsert(updates)

    run_stream(aggregates, folder, write_batch, mode="update")
    return read_stored_rows(table, aggregates.schema.toDDL())
