"""Exact prefix sums over a table of any size, computed from range partition totals.

Partition boundaries and totals come from a checkpointed projection of just the keys and values.
The full rows are shuffled once and never persisted. Boundaries are literals in the query plan, so
partitioning is deterministic across task retries. The sums do not depend on the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    sort_array,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from stockwright.llm.frames import passthrough_columns, checkpoint_and_cleanup
from stockwright.operators.skew import detect_hot_keys
from stockwright.session import get_shuffle_partitions

_SAMPLES_PER_PARTITION = 100
_MAX_SAMPLES = 1_000_000


def split_working_columns(packed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows and a checkpointed projection of their working columns.

    If a hot ``key`` would skew a partition, a serial number is added to make keys unique. Only in
    that case are the full rows checkpointed, so that their serial numbers stay stable.
    """
    projection = checkpoint_and_cleanup(packed.drop(*passthrough_columns(packed)))
    if detect_hot_keys(projection, "key") is None:
        return packed, projection
    row_id = monotonically_increasing_id()
    with_unique_keys = checkpoint_and_cleanup(
        packed.withColumn("key", col("key").withField("serial", row_id))
    )
    return with_unique_keys, checkpoint_and_cleanup(
        with_unique_keys.drop(*passthrough_columns(with_unique_keys))
    )


def _build_range_partitioner(
    projection: DataFrame, row_weight: Column
) -> tuple[Column, int]:
    """Return a partition id expression and the number of partitions.

    The expression does a binary search for ``key`` among sampled range boundaries.
    """
    num_partitions = get_shuffle_partitions(projection.sparkSession)
    sample_size = min(_SAMPLES_PER_PARTITION * num_partitions, _MAX_SAMPLES)
    weight_per_sample = (
        projection.agg(F.sum(row_weight)).first()[0] or 0
    ) / sample_size
    sample = projection.filter(rand(0) * weight_per_sample < row_weight).select("key")
    keys = (
        sample.repartition(1)
        .sortWithinPartitions("key")
        .select(to_json("key"))
        .collect()
    )
    ranks = sorted(
        {len(keys) * i // num_partitions for i in range(num_partitions)} - {0}
    )
    boundaries_json = lit(f"[{','.join(keys[rank][0] for rank in ranks)}]")
    boundaries = sort_array(
        from_json(boundaries_json, ArrayType(projection.schema["key"].dataType))
    )

    def advance_search(partition_id: Column, step: Column) -> Column:
        should_advance = get(boundaries, partition_id + step - 1) <= col("key")
        return when(should_advance, partition_id + step).otherwise(partition_id)

    steps = [1 << bit for bit in range(len(ranks).bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance_search), len(ranks) + 1


class PrefixSums:
    """Running sums of non-null ``amounts``, ordered by the struct column ``key``.

    Partitions are balanced by total ``row_weight``, which should track a full row's size in bytes.
    Sums restart for each group in ``group_cols``, which must also be the key's leading fields.
    """

    def __init__(
        self,
        projection: DataFrame,
        amounts: Sequence[str],
        row_weight: Column,
        group_cols: Sequence[str] = (),
    ):
        self._amounts = amounts
        self._cell = ["partition", *group_cols]
        self._partition, self._partitions = _build_range_partitioner(
            projection, row_weight
        )
        totals = projection.groupBy(
            self._partition.alias("partition"), *group_cols
        ).agg(*(F.sum(amount).alias(amount) for amount in amounts))
        window = _preceding_rows(Window.partitionBy(*group_cols).orderBy("partition"))
        offsets = (
            F.sum(amount)
            .over(window)
            .cast(totals.schema[amount].dataType)
            .alias(f"{amount}_in")
            for amount in amounts
        )
        # At most one row per partition, since only its first group can start in an earlier one.
        self._offsets = checkpoint_and_cleanup(
            totals.select(*self._cell, *offsets).dropna()
        )

    def over(self, df: DataFrame) -> DataFrame:
        """Add ``<amount>_before`` columns to the projection or full rows, returned in key order."""
        partitioned = df.withColumn("partition", self._partition)
        partitioned = partitioned.repartitionById(self._partitions, "partition")
        window = _preceding_rows(Window.partitionBy(*self._cell).orderBy("key"))
        local_sums = {
            f"{amount}_before": F.sum(amount).over(window) for amount in self._amounts
        }
        global_sums = {
            f"{amount}_before": zeroifnull(f"{amount}_in")
            + zeroifnull(f"{amount}_before")
            for amount in self._amounts
        }
        with_offsets = partitioned.withColumns(local_sums).join(
            broadcast(self._offsets), self._cell, "left"
        )
        return with_offsets.withColumns(global_sums).drop(
            "partition", *(f"{a}_in" for a in self._amounts)
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
