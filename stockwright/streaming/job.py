"""Write streams to stored tables. Each job's folder contains its output table and checkpoint."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockwright.session import session_settings
from stockwright.streaming.stored_table import StoredTable, keep_latest_by

# Use RocksDB because deduplication state retains every ID, which is too much for executor heaps.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_launch_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job that resumes from its checkpoint. ``result()`` reads its output table at any time."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval``."""
        return self._launch(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._launch(availableNow=True).awaitTermination()
        return self.result()

    def _launch(self, **trigger: str | bool) -> StreamingQuery:
        # A query copies the session config at startup, so the overrides are only needed until then.
        with _launch_lock:
            overrides = {
                k: v
                for k, v in _ROCKSDB_STATE_CONF.items()
                if not self.spark.conf.get(k, None)
            }
            with session_settings(self.spark, overrides):
                return self.writer.trigger(**trigger).start()


def _create_stream_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def build_append_job(stream: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends each row exactly once using Spark's transactional file sink."""
    table_path = f"{folder}/table"
    return StreamJob(
        stream.sparkSession,
        _create_stream_writer(stream, folder)
        .format("parquet")
        .option("path", table_path),
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(table_path),
    )


def build_foreach_batch_job(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
    result_reader: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``process_batch`` with each micro-batch and its ID.

    The callback must be idempotent, because the last batch may be retried.
    """
    writer = (
        _create_stream_writer(stream, folder)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return StreamJob(stream.sparkSession, writer, result_reader)


def build_upsert_job(
    aggregate: DataFrame, keys: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that upserts the updated groups of a streaming aggregate by ``keys``."""
    table = StoredTable(
        aggregate.sparkSession,
        f"{folder}/table",
        aggregate.schema,
        keep_latest_by(*keys),
    )
    return build_foreach_batch_job(aggregate, folder, table.commit, table.read)
