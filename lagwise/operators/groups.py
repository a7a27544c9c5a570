"""Skew-aware joins and ordered scans by key.

:meth:`Groups.measure` counts the rows per key once. Groups within the session's limit are
*small* and use regular Spark joins and windows. The rest are *large*: joins are salted, and ordered
operations range-partition them into segments, which handles any distribution of the sort key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lagwise.functions.columns import alias_columns
from lagwise.operators.running import RunningAggregate
from lagwise.session import group_limit, shuffle_partition_count
from lagwise.sources.storage import materialize

# The largest groups are tracked by key. Any other group holds less than 1/MAX_LISTED of the rows.
MAX_LISTED = 10_000
# Up to this many simple keys are selected with a filter that is pushed down to the scan; more require a join.
MAX_FILTERED = 100
# Maximum number of scalar values, at about eight bytes each, to broadcast.
MAX_BROADCAST_VALUES = 4_000_000

GroupOperator = Callable[[DataFrame, "Groups"], DataFrame]


@dataclass(frozen=True, eq=False)
class Groups:
    """Upper bounds on a DataFrame's group count and sizes. They remain valid after filtering."""

    keys: tuple[str, ...]
    limit: int
    count: int
    small_rows: int
    large_rows: int = 0
    largest: DataFrame | None = None
    """Keys and ``_size`` of at most ``MAX_LISTED`` large groups."""
    is_large: Column | None = None
    """A predicate matching the rows of large groups, if there are few such groups."""
    all_large: DataFrame | None = None
    """The materialized keys of all large groups, if they do not fit in ``largest``."""

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Groups:
        """Count the groups and find the large ones, reading only the key columns."""
        spark = rows.sparkSession
        limit = group_limit(spark)
        over_limit = col("_size") > limit
        sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
        has_null_key = array_contains(array(*(isnull(key) for key in keys)), True)
        # All small groups are aggregated into one entry; each large group gets its own.
        summary = (
            sizes.groupBy(
                over_limit.alias("_large"),
                *(when(over_limit, col(key)).alias(key) for key in keys),
            )
            .agg(
                *alias_columns(
                    _size=F.sum("_size"),
                    _count=F.count("*"),
                    _null_key=F.max(has_null_key),
                )
            )
            .orderBy("_large", desc("_null_key"), desc("_size"))
            .limit(MAX_LISTED)
        )
        table = summary.toArrow()
        entries = table.to_pylist()
        if any(entry["_null_key"] for entry in entries):
            raise ValueError(f"Key columns must not be null: {', '.join(keys)}")

        large_entries = [entry for entry in entries if entry["_large"]]
        large_rows = sum(entry["_size"] for entry in large_entries)
        small_rows = sum(entry["_size"] for entry in entries) - large_rows
        groups = cls(
            tuple(keys),
            limit,
            sum(entry["_count"] for entry in entries),
            small_rows,
            large_rows,
        )
        if not large_entries:
            return groups
        largest = (
            spark.createDataFrame(table, summary.schema)
            .filter("_large")
            .select(*keys, "_size")
        )
        if len(entries) == MAX_LISTED:
            sizes = materialize(sizes)
            count, total = sizes.agg(F.count("*"), F.sum("_size")).first()
            all_large = sizes.filter(over_limit).select(*keys)
            return replace(
                groups,
                count=count,
                large_rows=total - small_rows,
                largest=largest,
                all_large=all_large,
            )
        return replace(
            groups, largest=largest, is_large=_key_filter(keys, large_entries)
        )

    @property
    def has_large(self) -> bool:
        return self.large_rows > 0

    @property
    def total_rows(self) -> int:
        return self.small_rows + self.large_rows

    def by_size(
        self, rows: DataFrame, small_op: GroupOperator, large_op: GroupOperator
    ) -> DataFrame:
        """Apply ``small_op`` to small groups and ``large_op`` to large groups, then union the results."""
        if not self.has_large:
            return small_op(rows, self)
        if not self.small_rows:
            return large_op(rows, self)
        small_df, large_df = self._divide(rows)
        small_groups = Groups(self.keys, self.limit, self.count, self.small_rows)
        large_groups = replace(
            self, small_rows=0, count=min(self.count, self.large_rows // self.limit)
        )
        return small_op(small_df, small_groups).unionByName(
            large_op(large_df, large_groups)
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by key if all groups are small, so that downstream steps share one shuffle."""
        return (
            rows
            if self.has_large
            else rows.repartition(
                shuffle_partition_count(rows.sparkSession), *self.keys
            )
        )

    def may_broadcast(self, lookup: DataFrame, size: int | None = None) -> bool:
        """Return whether one ``lookup`` row per group, or ``size`` values if given, is within the broadcast limit."""
        return (
            self.count * len(lookup.columns) if size is None else size
        ) <= MAX_BROADCAST_VALUES

    def attach(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
        size: int | None = None,
    ) -> DataFrame:
        """Join ``lookup``, which has one row per group, onto ``rows``.

        Uses a broadcast join if the group count guarantees that ``lookup`` is small, and a salted join otherwise.
        If ``lookup`` contains arrays or structs, or covers other groups too, pass its number of values as ``size``.
        """
        if self.may_broadcast(lookup, size):
            return rows.join(broadcast(lookup), list(self.keys), how)
        return self.join(rows, lookup, salt_by, how)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform an inner or left join by key, salting large groups with a hash of ``salt_by``."""
        keys = list(self.keys)
        if not self.has_large:
            return rows.join(other, [*keys, *also_on], how)
        salts_per_group = least(
            ceil(col("_size") / self.limit),
            lit(4 * shuffle_partition_count(rows.sparkSession)),
        )
        salt_counts = broadcast(
            self.largest.select(*keys, salts_per_group.alias("_salts"))
        )
        n_salts = coalesce("_salts", lit(1))
        left = rows.join(salt_counts, keys, "left").withColumn(
            "_salt", pmod(xxhash64(*salt_by), n_salts)
        )
        right = other.join(salt_counts, keys, "left").withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return (
            left.drop("_salts")
            .join(right.drop("_salts"), [*keys, *also_on, "_salt"], how)
            .drop("_salt")
        )

    def number(
        self, rows: DataFrame, order: Sequence[str], index_col: str, size_col: str
    ) -> DataFrame:
        """Add each row's zero-based index in its group (``index_col``) and the group's size (``size_col``).

        Uses one distributed sort. ``order`` should be unique within each group.
        """
        keys = list(self.keys)
        sorted_rows = _sort_and_materialize(rows, [*keys, *order])
        window = Window.partitionBy(*keys)
        rows_before = F.sum("_rows").over(window.orderBy("_range")) - col("_rows")
        offsets = (
            sorted_rows.groupBy(*keys, "_range")
            .agg(*alias_columns(_rows=F.count("*"), _first=F.min("_serial")))
            .withColumns(
                {
                    "_shift": rows_before - col("_first"),
                    size_col: F.sum("_rows").over(window),
                }
            )
            .drop("_rows", "_first")
        )
        # Each range partition boundary splits at most one group.
        if (self.count + shuffle_partition_count(rows.sparkSession)) * len(
            offsets.columns
        ) <= MAX_BROADCAST_VALUES:
            offsets = broadcast(offsets)
        joined = sorted_rows.join(offsets, [*keys, "_range"])
        return joined.withColumn(index_col, col("_serial") + col("_shift")).drop(
            "_range", "_serial", "_shift"
        )

    def scan(
        self,
        rows: DataFrame,
        order: Sequence[str],
        within: Sequence[str] = (),
        **aggs: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates over each group.

        ``within`` lists additional grouping columns. ``order`` should be unique within each group.
        """
        group_keys = [*self.keys, *within]

        def scan_with_window(df: DataFrame, _: Groups) -> DataFrame:
            window = Window.partitionBy(*group_keys)
            return df.withColumns(
                {name: agg.over(agg.value, window, order) for name, agg in aggs.items()}
            )

        def scan_in_segments(df: DataFrame, _: Groups) -> DataFrame:
            segmented = _sort_and_materialize(df, [*group_keys, *order]).withColumn(
                "_segment", expr(f"_serial div {self.limit}")
            )
            segment_keys = ["_segment", *group_keys]
            group_window = Window.partitionBy(*group_keys)
            segment_window = Window.partitionBy(*segment_keys)
            carry_aggs = {f"_carried_{name}": agg for name, agg in aggs.items()}
            carries = (
                segmented.groupBy(*segment_keys)
                .agg(
                    *(
                        agg.summary(col("_serial")).alias(name)
                        for name, agg in carry_aggs.items()
                    )
                )
                .withColumns(
                    {
                        name: agg.over(col(name), group_window, ["_segment"])
                        for name, agg in carry_aggs.items()
                    }
                )
            )
            merged = {
                name: agg.merge(
                    agg.over(agg.value, segment_window, ["_serial"]), col(carry_col)
                )
                for (name, agg), carry_col in zip(aggs.items(), carry_aggs)
            }
            joined = segmented.repartition(
                shuffle_partition_count(segmented.sparkSession), *segment_keys
            ).join(carries, segment_keys)
            return joined.withColumns(merged).drop(
                "_range", "_serial", "_segment", *carry_aggs
            )

        return self.by_size(rows, scan_with_window, scan_in_segments)

    def _divide(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those in small groups and those in large groups."""
        if self.is_large is not None:
            return rows.filter(~self.is_large), rows.filter(self.is_large)
        if self.all_large is None:
            large_keys = broadcast(self.largest.select(*self.keys))
            return rows.join(large_keys, list(self.keys), "left_anti"), rows.join(
                large_keys, list(self.keys), "left_semi"
            )
        flagged = self.attach(
            rows, self.all_large.withColumn("_large", lit(True)), rows.columns, "left"
        )
        return flagged.filter(isnull("_large")).drop("_large"), flagged.filter(
            "_large"
        ).drop("_large")


def _key_filter(keys: Sequence[str], entries: Sequence[dict]) -> Column | None:
    values = [entry[keys[0]] for entry in entries]
    if (
        len(keys) == 1
        and len(values) <= MAX_FILTERED
        and isinstance(values[0], int | str)
    ):
        return col(keys[0]).isin(values)
    return None


def _sort_and_materialize(rows: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort rows and add an increasing partition ID (``_range``) and row ID (``_serial``, consecutive per partition).

    Range boundaries can change when a stage is recomputed, so the result is materialized before use.
    """
    return materialize(
        rows.repartitionByRange(shuffle_partition_count(rows.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
