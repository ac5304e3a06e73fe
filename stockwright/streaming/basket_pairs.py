"""Streaming co-purchase counts, where a basket's lines may arrive many micro-batches apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stockwright.operators.baskets import MIN_SHARED_BASKETS
from stockwright.operators.cooccurrence import (
    BULK_SIZE,
    IS_ORDINARY,
    PAIR,
    combine_counts,
    listed_members,
    listed_tallies,
    ordinary_tallies,
    split_by_size,
    sum_by_pair,
)
from stockwright.operators.copies import repartition_for_dedup
from stockwright.operators.skew import split_hot_keys, join_lookup
from stockwright.sources.storage import materialize
from stockwright.streaming.job import StreamJob, build_foreach_batch_job
from stockwright.streaming.stored_table import StoredTable, keep_latest_by

_MEMBERS_SCHEMA = "txn_id string, item string"
_PAIR_COUNTS_SCHEMA = "item_a string, item_b string, baskets bigint"
# Up to this many stored members per batch line, a full scan is cheaper than key lookups.
_MEMBERS_PER_BROAD_LINE = 8


def _get_affected_baskets(
    existing: DataFrame, incoming: DataFrame, row_count: int
) -> DataFrame:
    """Return ``item_lists``-style rows for baskets that may have grown, plus ``known`` items."""
    lines = existing.withColumn("fresh", lit(False)).union(
        incoming.withColumn("fresh", lit(True))
    )
    salted, partition_keys = split_hot_keys(lines, "txn_id", "item")
    return (
        repartition_for_dedup(salted, row_count, *partition_keys)
        .groupBy("txn_id", "_piece", "item")
        .agg(expr("every(fresh) AS fresh"))
        .groupBy("txn_id", "_piece")
        .agg(
            expr("sort_array(collect_list(item)) AS items"),
            expr("sort_array(collect_list(IF(fresh, NULL, item))) AS known"),
        )
        .filter("size(items) > size(known) OR _piece IS NOT NULL")
    )


def _get_large_basket_members(affected_baskets: DataFrame) -> DataFrame:
    """Return members of large or salted baskets, flagged ``fresh``, ``is_bulk``, ``was_bulk``."""
    unpivot_sql = (
        "stack(2, true, array_except(items, known), false, known) AS (fresh, side)"
    )
    large_baskets = affected_baskets.filter(f"NOT {IS_ORDINARY}").selectExpr(
        "txn_id", unpivot_sql
    )
    members = materialize(
        large_baskets.selectExpr("txn_id", "explode(side) AS item", "fresh")
    )
    bulk_flags = members.groupBy("txn_id").agg(
        expr(f"count(*) > {BULK_SIZE} AS is_bulk"),
        expr(f"count_if(NOT fresh) > {BULK_SIZE} AS was_bulk"),
    )
    return join_lookup(
        members, bulk_flags.filter("is_bulk"), "txn_id", "item", "left"
    ).fillna(False)


def _compute_count_deltas(
    ordinary_baskets: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Return the affected baskets' current pair counts minus their previous pair counts."""
    current = listed_tallies(ordinary_baskets).union(
        ordinary_tallies(large_members.filter("NOT is_bulk"))
    )
    previous = listed_tallies(ordinary_baskets.selectExpr("known AS items")).union(
        ordinary_tallies(large_members.filter("NOT fresh AND NOT was_bulk"))
    )
    return sum_by_pair(current.union(previous.selectExpr(*PAIR, "-baskets"))).filter(
        "baskets != 0"
    )


def build_basket_pairs_job(
    basket_lines: DataFrame, folder: str, min_baskets: int = MIN_SHARED_BASKETS
) -> StreamJob:
    """Build a job that maintains counts of item pairs found in at least ``min_baskets`` baskets.

    Ordinary baskets are counted incrementally: each batch adds the affected baskets' current pair
    counts and subtracts their previous ones. Bulk baskets are never pre-aggregated. Their members
    are stored separately and combined with the counts for the affected items. A batch normally
    reads only the stored rows for its own baskets and their items. A batch with at least one eighth
    as many lines as there are stored members affects most items, so it uses full table scans.
    """
    spark = basket_lines.sparkSession
    members_table = StoredTable(
        spark, f"{folder}/members", _MEMBERS_SCHEMA, key="txn_id"
    )
    bulk_table = StoredTable(spark, f"{folder}/bulk", _MEMBERS_SCHEMA, key="item")
    counts_table = StoredTable(
        spark, f"{folder}/tallies", _PAIR_COUNTS_SCHEMA, sum_by_pair, key="item_a"
    )
    pairs_table = StoredTable(
        spark, f"{folder}/table", _PAIR_COUNTS_SCHEMA, keep_latest_by(*PAIR)
    )

    def count_pairs_for_items(items: DataFrame) -> DataFrame:
        counts = counts_table.matching(items.toDF("item_a"))
        counts = join_lookup(counts, items.toDF("item_b"), "item_b", "item_a")
        # Many bulk baskets shrink to ordinary size once filtered to the affected items.
        ordinary, bulk = split_by_size(materialize(bulk_table.matching(items)))
        return combine_counts(
            counts.unionByName(ordinary_tallies(ordinary)), bulk, min_baskets
        )

    def commit_batch(
        affected_baskets: DataFrame, use_full_scan: bool, batch_id: int
    ) -> None:
        large_members = _get_large_basket_members(affected_baskets)
        counts_table.commit(
            _compute_count_deltas(affected_baskets.filter(IS_ORDINARY), large_members),
            batch_id,
        )
        bulk_table.commit(
            large_members.filter("is_bulk AND (fresh OR NOT was_bulk)"), batch_id
        )
        if use_full_scan:
            _, bulk = split_by_size(bulk_table.read())
            counts = combine_counts(
                counts_table.unmerged(), bulk, min_baskets, counts_table.committed_rows
            )
        else:
            counts = count_pairs_for_items(
                materialize(listed_members(affected_baskets).select("item").distinct())
            )
        pairs_table.commit(counts, batch_id)
        # Commit members last, so that a retried batch identifies the same lines as new.
        new_items = affected_baskets.selectExpr(
            "txn_id", "array_except(items, known) AS items"
        )
        members_table.commit(listed_members(new_items), batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter("item IS NOT NULL").select("txn_id", "item")
        row_count = batch.count()
        use_full_scan = (
            row_count * _MEMBERS_PER_BROAD_LINE >= members_table.committed_rows
        )
        existing = (
            members_table.read()
            if use_full_scan
            else materialize(members_table.matching(incoming[["txn_id"]]))
        )
        affected_baskets = _get_affected_baskets(
            existing, incoming, row_count + existing.count()
        ).persist()
        try:
            commit_batch(affected_baskets, use_full_scan, batch_id)
        finally:
            affected_baskets.unpersist()

    return build_foreach_batch_job(
        basket_lines, folder, process_batch, pairs_table.read
    )
