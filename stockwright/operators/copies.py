"""Deduplication for batch and streaming DataFrames.

A heavily duplicated row could overload a single task, so ``deduplicate_by_id`` drops duplicates
both before and after the shuffle. Rows with the same ID must be identical.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockwright.session import get_shuffle_partitions

_ROWS_PER_TASK = 500_000


def repartition_for_dedup(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition to co-locate duplicates while limiting the distinct rows per task.

    Aggregating directly after a scan holds every distinct row of a file split in memory, and a
    compressed split can contain millions. Instead, the partition count scales with ``rows``, an
    upper bound on the row count. All duplicates of a row stream through one task, where they take
    a single hash table entry. Partitions by ``keys`` if given, otherwise by all columns.
    """
    partition_count = math.ceil(rows / _ROWS_PER_TASK)
    if partition_count <= 1:
        return df
    return df.repartition(
        max(partition_count, get_shuffle_partitions(df.sparkSession)),
        *(keys or df.columns),
    )


def deduplicate_within_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID within each Arrow batch, which needs neither a shuffle nor state."""

    def keep_first_per_id(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return df.mapInArrow(keep_first_per_id, df.schema)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID.

    Spark deduplicates map-side for batch queries, but streams need an explicit pre-shuffle step.
    """
    if df.isStreaming:
        return deduplicate_within_batches(df, id_column).dropDuplicates([id_column])
    return df.distinct()
