"""Shared helpers for starting streaming queries and deduplicating their input."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keepline.sources import storage

# These jobs have no watermark, so their state grows without bound. RocksDB keeps it on disk instead of on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a hot key would be shuffled to
    one task. To limit this skew, rows are first deduplicated within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "at", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                list(key_columns), use_threads=False
            ).aggregate([("at", "min")])
            yield batch.take(first_indices["at_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def start_append_stream(
    stream_df: DataFrame, output_dir: str, table_name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table. The file sink's metadata log ensures exactly-once output across restarts."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", storage.join(output_dir, table_name)
    )
    return _start_query(
        stream_df.sparkSession, writer, output_dir, table_name, trigger_interval
    )


def start_merge_stream(
    stream_df: DataFrame,
    upsert_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    table_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `upsert_fn`, which must be idempotent as batches can be replayed."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_fn)
    return _start_query(
        stream_df.sparkSession, writer, output_dir, table_name, trigger_interval
    )


def read_append_table(
    spark: SparkSession, output_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read the committed rows of a table written by an append stream."""
    return spark.read.schema(schema).parquet(
        storage.require_path(
            spark, storage.join(output_dir, table_name), f"the {table_name} table"
        )
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    table_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that triggers every `trigger_interval`. Without one, it processes the available data and stops."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    try:
        # A query copies the session config on start, so the config can be restored immediately afterwards.
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        return writer.option(
            "checkpointLocation", storage.join(output_dir, f"{table_name}_checkpoint")
        ).start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
