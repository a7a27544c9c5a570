"""Run file streams, either once over the available files or continuously."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagwise.session import shuffle_partition_count
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.storage import scratch_scope

TRIGGER_SETTING = "spark.lagwise.triggerInterval"

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(
    stream: DataFrame,
    folder: OutputFolder,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all new files with ``write_batch``, tracking progress in the ``checkpoint`` subfolder.

    The query then stops, unless the session's ``TRIGGER_SETTING`` specifies a trigger interval.
    After a failure Spark replays the last micro-batch with the same batch ID, which a
    :class:`KeyedTable` detects, giving exactly-once semantics. Each batch's scratch
    tables are deleted once it is written.
    """
    spark = stream.sparkSession

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            write_batch(batch_df, batch_id)

    # With no watermark, state grows without bound and must be kept on disk. Session settings take precedence.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    interval = spark.conf.get(TRIGGER_SETTING, None)
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch_with_cleanup)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        query = writer.option("checkpointLocation", f"{folder.path}/checkpoint").start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()


def runs_continuously(spark: SparkSession) -> bool:
    return bool(spark.conf.get(TRIGGER_SETTING, None))


def read_stored_rows(table: KeyedTable, schema_ddl: str) -> DataFrame:
    """Read the columns in ``schema_ddl``, or return an empty DataFrame if no batch has been written yet."""
    stored_df = table.read()
    if stored_df is None:
        return table.folder.spark.createDataFrame([], schema_ddl)
    return stored_df.select(*StructType.fromDDL(schema_ddl).names)
