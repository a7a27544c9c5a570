"""The input type of all series operators: keyed, ordered rows of numeric columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from lagwise.functions.columns import (
    finite_or_null,
    alias_columns,
    numeric_columns,
    verbatim,
)
from lagwise.operators.groups import Groups
from lagwise.operators.kernels import Columns, Group, map_cogroups, map_groups
from lagwise.operators.running import RunningAggregate
from lagwise.session import computed_once, shuffle_partition_count
from lagwise.sources.storage import materialize

SeriesOperator = Callable[["SeriesFrame"], DataFrame]


@dataclass(frozen=True)
class SeriesFrame:
    """A collection of time series, each identified by ``keys`` and sorted by ``order``.

    A series' time axis is the row position in that order. In ``rows``, value columns use the internal
    aliases in :attr:`slots` and hold finite doubles or null; ``names`` holds their original names.
    Create an instance with :meth:`of`.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    names: tuple[str, ...]
    known_groups: Groups | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        columns: Sequence[str] | None = None,
        groups: Groups | None = None,
    ) -> SeriesFrame:
        """Create a SeriesFrame from ``df``.

        ``order_by`` should be unique within a series. Without ``keys``, ``df`` is a single series
        with ``series_id`` 0. ``columns`` defaults to all other numeric columns. Pass precomputed
        ``groups`` to avoid counting the series again.
        """
        if not keys:
            df, keys = df.withColumn("series_id", lit(0).cast("bigint")), ["series_id"]
        if columns is None:
            columns = [
                name for name in numeric_columns(df) if name not in (*keys, *order_by)
            ]
        missing_columns = [
            name for name in (*keys, *order_by, *columns) if name not in df.columns
        ]
        if missing_columns:
            raise ValueError(
                f"The input lacks the columns {missing_columns}; it has {df.columns}"
            )
        if not columns:
            raise ValueError(
                f"The input has no numeric value column among {df.columns}"
            )
        passthrough_columns = [
            name
            for name in df.columns
            if name not in columns or name in (*keys, *order_by)
        ]
        values = [
            finite_or_null(verbatim(name)).alias(_slot_name(index))
            for index, name in enumerate(columns)
        ]
        series_df = df.select(*map(verbatim, passthrough_columns), *values)
        return cls(series_df, tuple(keys), tuple(order_by), tuple(columns), groups)

    @property
    def slots(self) -> list[str]:
        return [_slot_name(index) for index in range(len(self.names))]

    @property
    def other_columns(self) -> list[str]:
        """The passthrough columns: all but the key, order, value and internal columns."""
        reserved = {*self.keys, *self.order, *self.slots, "_position", "_length"}
        reserved |= (
            {"row_index", "n_rows", "_block", "_overlap"} if self.is_blocked else set()
        )
        return [name for name in self.rows.columns if name not in reserved]

    @property
    def is_blocked(self) -> bool:
        """Whether :meth:`blocks` has already partitioned the rows into groups of bounded size."""
        return "_overlap" in self.rows.columns

    @property
    def column_keys(self) -> list[str]:
        """The key columns of a result that has one row per series and column."""
        return [*self.keys, "column_name"]

    @computed_once
    def groups(self) -> Groups:
        """The series size statistics, computed on first access."""
        return self.known_groups or Groups.measure(self.rows, self.keys)

    def with_rows(self, df: DataFrame) -> SeriesFrame:
        """Return a copy backed by ``df``, a transformed or filtered version of the same rows."""
        return replace(self, rows=df, known_groups=self.groups)

    def select(self, columns: Sequence[str]) -> SeriesFrame:
        """Select the value columns, in the given order."""
        if tuple(columns) == self.names:
            return self
        return SeriesFrame.of(
            self.to_frame(), self.order, self.keys, columns, self.known_groups
        )

    def narrowed(self) -> SeriesFrame:
        """Drop the :attr:`other_columns`."""
        return replace(self, rows=self.rows.drop(*self.other_columns))

    def to_frame(self) -> DataFrame:
        """Return a DataFrame with the original value column names restored."""
        return self.rows.withColumnsRenamed(dict(zip(self.slots, self.names)))

    def name_at(self, index: Column) -> Column:
        """Return the name of the value column at the zero-based ``index``."""
        return lit(list(self.names))[index]

    def by_length(
        self, short_operator: SeriesOperator, long_operator: SeriesOperator
    ) -> DataFrame:
        """Apply one operator to series that fit in a task and another to the rest, then union the results."""

        def wrap_operator(operator: SeriesOperator):
            return lambda df, groups: operator(
                replace(self, rows=df, known_groups=groups)
            )

        return self.groups.by_size(
            self.rows, wrap_operator(short_operator), wrap_operator(long_operator)
        )

    def gathered(self) -> SeriesFrame:
        """Repartition by key if all series are short, so that later keyed steps avoid a shuffle."""
        return self.with_rows(self.groups.gather(self.rows))

    def attach(
        self, stats_df: DataFrame, how: str = "inner", estimated_size: int | None = None
    ) -> SeriesFrame:
        """Join ``stats_df``, which has one row per series, onto every row."""
        if "_block" in self.rows.columns and not self.groups.may_broadcast(
            stats_df, estimated_size
        ):
            join_keys = [*self.keys, "_block"]
            block_stats_df = (
                self.rows.select(*join_keys).distinct().join(stats_df, list(self.keys))
            )
            return self.with_rows(self.rows.join(block_stats_df, join_keys, how))
        return self.with_rows(
            self.groups.attach(self.rows, stats_df, self.order, how, estimated_size)
        )

    def with_facts(self, stats_df: DataFrame) -> SeriesFrame:
        """Add a ``<slot>_facts`` struct per column from ``stats_df``, which has one row per series and column."""
        stats = struct(
            *(name for name in stats_df.columns if name not in self.column_keys)
        )
        pivot_columns = [
            first(when(col("column_name") == name, stats), ignorenulls=True).alias(
                f"{slot}_facts"
            )
            for name, slot in zip(self.names, self.slots)
        ]
        estimated_size = self.groups.count * len(self.names) * len(stats_df.columns)
        return self.attach(
            stats_df.groupBy(*self.keys).agg(*pivot_columns), "left", estimated_size
        )

    def cells(self, stats_df: DataFrame | None = None) -> DataFrame:
        """Unpivot the value columns into ``column_name`` and ``value``, giving one row per cell.

        ``stats_df`` has one row per series and column. Its non-key columns are added to each cell, as null
        where there is no match. The join runs before the unpivot increases the row count.
        """
        df, fields = self.rows, []
        if stats_df is not None:
            df, fields = (
                self.with_facts(stats_df).rows,
                stats_df.drop(*self.column_keys).columns,
            )
        stack_args = []
        for name, slot in zip(self.names, self.slots):
            stack_args += [
                lit(name),
                slot,
                *(f"{slot}_facts.{field}" for field in fields),
            ]
        unpivoted = stack(lit(len(self.names)), *stack_args).alias(
            "column_name", "value", *fields
        )
        return df.select("*", unpivoted).drop(
            *self.slots, *(f"{slot}_facts" for slot in self.slots)
        )

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` of ``value``, returning one row per series and column."""
        cells_df = self.rows.select(
            "*", posexplode(array(*self.slots)).alias("_column", "value")
        )
        stats_df = cells_df.groupBy(*self.keys, "_column").agg(
            *alias_columns(**aggregates)
        )
        return stats_df.select(
            *self.keys, self.name_at(col("_column")).alias("column_name"), *aggregates
        )

    def folded(
        self, aggregate: Callable[[str], Column], *extra_keys: str
    ) -> SeriesFrame:
        """Apply ``aggregate`` to each value column, grouping by series and any ``extra_keys``.

        For lists and sketches, which Spark keeps as objects, this is much faster than :meth:`summarise`.
        """
        aggregates = [aggregate(slot).alias(slot) for slot in self.slots]
        return replace(
            self,
            rows=self.rows.groupBy(*self.keys, *extra_keys).agg(*aggregates),
            order=extra_keys,
        )

    def chunked(self) -> SeriesFrame:
        """Split each series into chunks by hash, adding the chunk ID ``_chunk`` and chunk count ``_chunks``.

        The chunk size is roughly the group limit. For very long series it grows with the square root of
        the length, so the chunk count always stays far below the chunk size.
        """
        if not self.groups.has_large:
            return self.with_rows(
                self.gathered().rows.withColumns({"_chunk": lit(0), "_chunks": lit(1)})
            )
        n_rows = count("*")
        n_chunks = ceil(n_rows / greatest(lit(self.groups.limit), 4 * sqrt(n_rows)))
        df = self.attach(
            self.rows.groupBy(*self.keys).agg(n_chunks.alias("_chunks"))
        ).rows
        return self.with_rows(
            df.withColumn("_chunk", pmod(xxhash64(*self.order), "_chunks"))
        )

    def packed(self) -> SeriesFrame:
        """Collect each value column's non-null values into an array per block, or per chunk if there are no blocks."""
        if "_block" in self.rows.columns:
            return self.folded(collect_list, "_block")
        return self.chunked().folded(collect_list, "_chunk")

    def map_chunks(
        self,
        stats_df: DataFrame,
        kernel: Callable[[Group, list[dict]], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply a NumPy ``kernel`` to each chunk of a :meth:`chunked` frame, cogrouped with its series' statistics.

        ``stats_df`` must contain ``_chunks``; it is replicated once per chunk rather than once per row.
        """
        keys = [*self.keys, "_chunk"]
        n_partitions = shuffle_partition_count(stats_df.sparkSession)
        last_chunk = col("_chunks") - 1
        # Replicate in two stages so that no single task generates all the copies for a very long series.
        seed_df = stats_df.withColumn(
            "_chunk",
            explode(sequence(lit(0), least(last_chunk, lit(n_partitions - 1)))),
        )
        chunk_ids = explode(sequence("_chunk", last_chunk, lit(n_partitions)))
        replicated_df = seed_df.repartition(n_partitions, *keys).withColumn(
            "_chunk", chunk_ids
        )
        return map_cogroups(
            self.rows.select(*keys, *self.slots), replicated_df, keys, kernel, schema
        )

    @computed_once
    def anchored(self) -> SeriesFrame:
        """This frame with the rows of long series numbered and materialized.

        Adds ``_position`` and ``_length``, which are -1 for short series. Every order-dependent
        operator starts from this, so a job that runs several of them sorts its long series only once.
        """
        if "_position" in self.rows.columns or not self.groups.has_large:
            return self

        def add_placeholders(series: SeriesFrame) -> DataFrame:
            return series.rows.withColumns(
                dict.fromkeys(["_position", "_length"], lit(-1).cast("bigint"))
            )

        def add_row_numbers(series: SeriesFrame) -> DataFrame:
            return series.groups.number(series.rows, self.order, "_position", "_length")

        return self.with_rows(self.by_length(add_placeholders, add_row_numbers))

    @computed_once
    def indexed(self) -> SeriesFrame:
        """This frame with a zero-based ``row_index`` and the series length ``n_rows``."""
        if {"row_index", "n_rows"} <= set(self.rows.columns):
            return self
        return self.with_rows(self.blocks(0).drop("_block", "_overlap"))

    @property
    def block_keys(self) -> list[str]:
        """The columns that identify a block of :meth:`blocks`."""
        return [*self.keys, "_block"] if self.groups.has_large else list(self.keys)

    def blocks(self, lookback: int) -> DataFrame:
        """Index the rows and partition them into blocks of bounded size.

        A short series is one block. A long one is split by position, and each block also gets copies of the
        preceding ``lookback`` rows, flagged as ``_overlap``. Rows already in blocks are returned unchanged.
        """
        if self.is_blocked:
            return self.rows
        df, is_overlap = self.anchored.rows, lit(False)
        window = Window.partitionBy(*self.block_keys).orderBy(*self._block_order)
        row_index = row_number().over(window).cast("bigint") - 1
        n_rows = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        if self.groups.has_large:
            block_size = max(self.groups.limit, lookback)
            is_long = col("_length") > 0
            primary_block = expr(f"greatest(_position, 0) div {block_size}")
            last_block = expr(
                f"greatest(least(_position + {lookback}, _length - 1), 0) div {block_size}"
            )
            df = df.withColumn("_block", explode(sequence(primary_block, last_block)))
            is_overlap = col("_block") != primary_block
            row_index = when(is_long, col("_position")).otherwise(row_index)
            n_rows = when(is_long, col("_length")).otherwise(n_rows)
        # An explicit not-null filter on the keys lets both sides of a self-join reuse this shuffle.
        partitioned_df = df.filter(reduce(and_, map(isnotnull, self.keys))).repartition(
            shuffle_partition_count(df.sparkSession), *self.block_keys
        )
        return partitioned_df.withColumns(
            {"row_index": row_index, "n_rows": n_rows, "_overlap": is_overlap}
        )

    def without_overlap(self) -> SeriesFrame:
        """Drop any overlap rows duplicated by :meth:`blocks`."""
        return (
            self.with_rows(self.rows.filter(~col("_overlap")))
            if self.is_blocked
            else self
        )

    def over_past(
        self,
        lookback: int,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        start: Column | None = None,
        stop: Column | None = None,
    ) -> SeriesFrame:
        """Index the series and add window expressions that read at most ``lookback`` preceding rows.

        ``start`` (inclusive) and ``stop`` (exclusive) restrict which row positions are computed.
        """
        df = self.blocks(lookback)
        output_filter = ~col("_overlap")
        if stop is not None:
            df = df.filter(col("row_index") < stop)
        if start is not None:
            df = df.filter(col("row_index") >= start - lookback)
            output_filter = output_filter & (col("row_index") >= start)
        window = Window.partitionBy(*self.block_keys).orderBy(*self._block_order)
        return self.with_rows(
            df.withColumns(dict(columns(window)))
            .filter(output_filter)
            .drop("_block", "_overlap")
        )

    def lagged_cells(self, max_lag: int) -> DataFrame:
        """Return the indexed :meth:`cells` with lag columns ``lag_1`` to ``lag_<max_lag>``."""
        names = ["value", *(f"lag_{lag}" for lag in range(1, max_lag + 1))]

        def build_lags(slot: str, window: WindowSpec) -> Column:
            values = [
                col(slot),
                *(F.lag(slot, lag).over(window) for lag in range(1, max_lag + 1)),
            ]
            return struct(*(value.alias(name) for value, name in zip(values, names)))

        cells_df = self.over_past(
            max_lag,
            lambda window: {slot: build_lags(slot, window) for slot in self.slots},
        ).cells()
        return cells_df.withColumns({name: col("value")[name] for name in names})

    def scan_cells(
        self, cells_df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Compute running aggregates per series and column over a subset of the indexed cells.

        The subset is often small even for a long series, so it is materialized and counted before any splitting.
        """
        if not self.groups.has_large:
            return self.groups.scan(
                cells_df, ["row_index"], ["column_name"], **aggregates
            )
        materialized_df = materialize(cells_df)
        return Groups.measure(materialized_df, self.column_keys).scan(
            materialized_df, ["row_index"], **aggregates
        )

    def map_blocks(
        self, blocks_df: DataFrame, kernel: Callable[[Group], Columns], schema: str
    ) -> DataFrame:
        """Apply a NumPy ``kernel`` to each time-ordered block from :meth:`blocks`; return the keys and its output."""
        return map_groups(
            blocks_df, self.block_keys, kernel, schema, self._block_order
        ).drop("_block")

    @property
    def _block_order(self) -> list[str]:
        return [*self.order, "_position"] if self.groups.has_large else list(self.order)


def _slot_name(index: int) -> str:
    return f"_v{index}"
