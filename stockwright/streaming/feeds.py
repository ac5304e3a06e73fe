"""Streaming sources that read files arriving in a folder or replay a stored table."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.schemas import SCHEMAS, to_ddl, get_event_time_column
from stockwright.sources.storage import list_data_files, read_json, write_json

REPLAY_BATCHES = 3


def read_input_stream(
    spark: SparkSession, input_path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_path``, using the schema of ``table``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(to_ddl(SCHEMAS[table])).parquet(
        input_path, recursiveFileLookup=True
    )


def _write_files_by_period(
    df: DataFrame, time_column: str, folder: str, num_periods: int
) -> int:
    """Write ``df`` partitioned by equal time periods, without a shuffle; return the file count."""
    epoch_seconds = f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {time_column})"
    start, end = df.selectExpr(f"min({epoch_seconds})", f"max({epoch_seconds})").first()
    period_sql = f"width_bucket({epoch_seconds}, {start or 0}, {(end or 0) + 1}, {num_periods}) AS period"
    df.selectExpr("*", period_sql).write.parquet(folder, partitionBy="period")
    return list_data_files(df.sparkSession, folder).count()


def replay_as_stream(
    df: DataFrame, table: str, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay ``df`` in roughly ``num_batches`` micro-batches, then stream from ``folder/inbox``.

    The backlog is written to ``folder`` only once, so a restarted job sees the same files.
    """
    spark = df.sparkSession
    marker_path = f"{folder}/_replay.json"
    backlog = read_json(spark, marker_path)
    if backlog is None:
        name = f"backlog-{uuid.uuid4().hex[:8]}"
        file_count = _write_files_by_period(
            df, get_event_time_column(table), f"{folder}/{name}", num_batches
        )
        backlog = {
            "name": name,
            "files_per_batch": max(1, math.ceil(file_count / num_batches)),
        }
        write_json(spark, marker_path, backlog)
    input_glob = f"{folder}/{{{backlog['name']},inbox}}"
    return read_input_stream(spark, input_glob, table, backlog["files_per_batch"])
