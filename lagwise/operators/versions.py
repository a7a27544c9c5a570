"""Record deduplication and latest-version selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from lagwise.functions.columns import alias_columns


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with ``aggregates`` over all its versions.

    This uses an aggregation, so a key with many versions is reduced before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(_winner=latest, **aggregates))
        .select(*keys, "_winner.*", *aggregates)
    )


def deduplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, assuming rows with the same key are identical. Streaming state never expires."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    # Spark deduplicates before the shuffle only in batch jobs; in a stream, a hot key would overload one task.
    reduced_df = (
        df.mapInArrow(deduplicate_batches, df.schema.toNullable())
        if df.isStreaming
        else df
    )
    return reduced_df.dropDuplicates(list(keys))
