"""Incrementally update stored summaries and windows as new readings arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    isnull,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from lagwise.functions import statistics
from lagwise.functions.columns import alias_columns
from lagwise.operators.series import SeriesFrame
from lagwise.operators.versions import get_latest_versions
from lagwise.operators.windows import build_lag_windows
from lagwise.settings import WINDOW_SIZE
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.storage import materialize


def summary_state() -> dict[str, Column]:
    """Return the partial aggregates of ``value`` that :func:`running_summaries` can merge."""
    return {**statistics.mergeable_moments(), "n_missing": count_if(isnull("value"))}


def running_summaries(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's cumulative :func:`summary_state` as of every ``batch`` (Chan, Golub and LeVeque, 1979)."""
    cumulative_window = Window.partitionBy(*keys).orderBy("batch")
    # Centre the batch means on the first one to preserve precision for large values with low variance.
    with_base_df = partials_df.withColumn(
        "_base", first("mean", ignorenulls=True).over(cumulative_window)
    )
    n = col("n")
    offset = col("mean") - col("_base")

    def running_sum(term: Column | str) -> Column:
        return F.sum(term).over(cumulative_window)

    shift = try_divide(running_sum(n * offset), running_sum(n))
    merged_cols = alias_columns(
        n=running_sum(n),
        min_value=F.min("min_value").over(cumulative_window),
        max_value=F.max("max_value").over(cumulative_window),
        n_missing=running_sum("n_missing"),
        mean=col("_base") + shift,
        squares=running_sum("squares")
        + running_sum(n * offset * offset)
        - running_sum(n) * shift * shift,
    )
    return with_base_df.select(*keys, "batch", *merged_cols)


def state_std() -> Column:
    """Return the sample standard deviation of a :func:`summary_state`."""
    return when(col("n") >= 2, sqrt(col("squares") / (col("n") - 1)))


class SummaryTable(KeyedTable):
    """A table holding the current :func:`summary_state` of each key."""

    def merge(self, incoming_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's summary states into the table, unless that batch has already been merged."""
        partials_df = incoming_df.withColumn("batch", lit(batch_id))
        stored_df = self.read(wanted=incoming_df)
        states_df = running_summaries(
            partials_df if stored_df is None else partials_df.unionByName(stored_df),
            self.keys,
        )
        self.upsert(states_df.filter(col("batch") == batch_id), batch_id)


def find_unmerged_batches(
    folder: OutputFolder, row_counts: Mapping[int, int]
) -> list[int]:
    """Return the IDs of the first batch that is new or has a changed row count, and of all later batches."""
    merged_counts = snapshot.notes["batches"] if (snapshot := folder.latest()) else {}
    return list(
        dropwhile(
            lambda batch_id: merged_counts.get(str(batch_id)) == row_counts[batch_id],
            sorted(row_counts),
        )
    )


def merge_batches(
    folder: OutputFolder,
    partials_df: DataFrame,
    keys: Sequence[str],
    row_counts: Mapping[int, int],
) -> None:
    """Merge the states of complete, consecutive batches into the stored states of earlier batches.

    ``states`` holds each key's state as of every batch in which it has rows; ``summaries`` holds its latest state.
    Existing states for these batches are overwritten, and later batches are marked as unmerged again.
    """
    first_batch_id = min(row_counts)
    batch_col = col("batch")
    with folder.publish() as snapshot:
        merged_counts = {}
        if snapshot.previous:
            merged_counts = {
                batch_id: count
                for batch_id, count in snapshot.previous.notes["batches"].items()
                if int(batch_id) < first_batch_id
            }
            previous_df = snapshot.previous.read(
                "states", set(map(int, merged_counts))
            ).join(partials_df, list(keys), "left_semi")
            partials_df = partials_df.unionByName(
                get_latest_versions(previous_df, keys, ["batch"])
            )
        states_df = materialize(
            running_summaries(partials_df, keys).filter(batch_col >= first_batch_id)
        )
        snapshot.write_parts(
            "states", states_df, batch_col, snapshot.previous, row_counts.keys()
        )
        snapshot.replace_records(
            "summaries",
            get_latest_versions(states_df, keys, ["batch"]),
            keys,
            replaced=states_df,
        )
        snapshot.notes["batches"] = merged_counts | {
            str(batch_id): count for batch_id, count in row_counts.items()
        }


def refresh_windows(
    table: KeyedTable, series: SeriesFrame, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Upsert the windows added or changed by unmerged rows, and return them with their ``change`` type.

    The table's key must be among the order columns of ``series``; its ``merged`` log lists the rows already
    processed. Only series with new rows are windowed. Rows are append-only, so a window changes if and only if
    it contains a new row. Rows are flagged with ``_had_window`` before they are expanded into windows.
    """
    stored_df = table.read()
    flagged = series.rows.withColumns({"_new": lit(True), "_had_window": lit(False)})
    if stored_df is not None:
        processed_df = table.history("merged").withColumn("_had_window", lit(False))
        window_keys_df = stored_df.select(*table.keys, lit(True).alias("_had_window"))
        existing_keys_df = (
            processed_df.unionByName(window_keys_df)
            .groupBy(*table.keys)
            .agg(F.max("_had_window").alias("_had_window"))
        )
        flagged = series.rows.join(existing_keys_df, table.keys, "left").withColumn(
            "_new", isnull("_had_window")
        )
    flagged = series.with_rows(flagged)
    new_keys_df = materialize(
        flagged.rows.filter("_new").select(*series.keys, *table.keys)
    )
    affected_series = flagged.attach(new_keys_df.select(*series.keys).distinct())

    def build_tracking_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_row": lag(struct(*series.order), window_size).over(window),
            "_touched": F.max("_new").over(window.rowsBetween(-window_size, 0)),
        }

    windows_df = build_lag_windows(
        affected_series, window_size, extras=build_tracking_columns
    ).filter("_touched")
    change_type = (
        when(col("_had_window"), "updated").otherwise("inserted").alias("change")
    )
    changes_df = windows_df.select(
        *series.keys, *series.order, "first_row", "features", "targets", change_type
    )
    table.upsert(changes_df, merged=new_keys_df.select(*table.keys))
    return table.last_changes()
