"""Streaming jobs that upsert loads and change records into history and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwright.operators.demand import latest_loads, build_next_week_features
from stockwright.operators.master_data import (
    to_change_records,
    get_active_skus,
    newest_versions,
)
from stockwright.operators.quality import clean_inspections, compute_vendor_defect_rates
from stockwright.sources.storage import materialize
from stockwright.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    build_upsert_job,
)
from stockwright.streaming.stored_table import StoredTable, keep_latest_by


def build_demand_history_job(demand_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that keeps the latest load per series and week, regardless of arrival order."""
    history_table = StoredTable(
        demand_df.sparkSession, f"{folder}/table", demand_df.schema, latest_loads
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.commit(latest_loads(batch_df), batch_id)

    return build_foreach_batch_job(demand_df, folder, process_batch, history_table.read)


def build_sku_master_job(
    skus_df: DataFrame, changes_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that seeds the SKU master, then applies inserts, updates and retirements."""
    master_table = StoredTable(
        skus_df.sparkSession, f"{folder}/table", changes_df.schema, newest_versions
    )
    if master_table.is_new:
        master_table.commit(to_change_records(skus_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        master_table.commit(newest_versions(batch_df), batch_id)

    return build_foreach_batch_job(
        changes_df, folder, process_batch, lambda: get_active_skus(master_table.read())
    )


def build_vendor_totals_job(inspections_df: DataFrame, folder: str) -> StreamJob:
    """Build a job for weekly vendor defect totals. Lots count once, in their own week, even if late."""
    totals_df = compute_vendor_defect_rates(clean_inspections(inspections_df), "week")
    return build_upsert_job(totals_df, ["vendor", "week"], folder)


def build_forecast_features_job(demand_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that recomputes next-week lag and mean features for each updated series."""
    spark = demand_df.sparkSession
    loads_df = demand_df.select("series_id", "week_no", "demand_cartons", "loaded_at")
    history_table = StoredTable(
        spark, f"{folder}/history", loads_df.schema, latest_loads, "series_id"
    )
    schema = build_next_week_features(history_table.read()).schema
    features_table = StoredTable(
        spark, f"{folder}/table", schema, keep_latest_by("series_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_df = history_table.commit(latest_loads(batch_df), batch_id)
        updated_series_df = materialize(committed_df.select("series_id").distinct())
        history_df = history_table.matching(updated_series_df)
        features_df = build_next_week_features(
            history_df.filter("demand_cartons IS NOT NULL")
        )
        # A series whose demand is now null in every week gets a tombstone that hides its old row.
        features_table.commit(
            updated_series_df.join(features_df, "series_id", "left"), batch_id
        )

    return build_foreach_batch_job(
        loads_df,
        folder,
        process_batch,
        lambda: features_table.read().filter("week_no IS NOT NULL"),
    )
