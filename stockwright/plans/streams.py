"""Backfills that replay a stored input through a streaming job and return its output table.

Rerunning with the same output directory resumes the backfill with the model, control limits or
policy saved by the first run, and also processes new files in ``<output_dir>/inbox``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.linear import LinearModel
from stockwright.operators import delays, freight, inventory, quality
from stockwright.sources.storage import exists, new_work_folder_path
from stockwright.sources.tables import read_input
from stockwright.streaming import monitors, scoring, upserts
from stockwright.streaming.basket_pairs import build_basket_pairs_job
from stockwright.streaming.feeds import replay_as_stream
from stockwright.streaming.stored_table import StoredTable

# Control limits are computed once from the baseline weeks; later weeks are monitored against them.
BASELINE_WEEKS = 52


def _prepare_replay_stream(
    spark: SparkSession, input_dir: str, table: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame, str]:
    """Return the batch input, a stream that replays it, and the job directory."""
    job_dir = output_dir or new_work_folder_path(spark, "stream")
    input_df = read_input(spark, input_dir, table)
    return input_df, replay_as_stream(input_df, table, job_dir), job_dir


def _persist_model(
    spark: SparkSession, job_dir: str, fit_model: Callable[[], LinearModel]
) -> str:
    path = f"{job_dir}/model.json"
    if not exists(spark, path):
        fit_model().save(spark, path)
    return path


def _get_or_create_snapshot(df: DataFrame, snapshot_dir: str) -> DataFrame:
    """Return the existing snapshot, or create it from ``df`` on the first run."""
    snapshot = StoredTable(df.sparkSession, snapshot_dir, df.schema)
    return snapshot.commit(df) if snapshot.is_new else snapshot.read()


def _get_or_create_control_limits(inspections: DataFrame, job_dir: str) -> DataFrame:
    baseline = quality.clean_inspections(
        inspections.filter(f"week <= {BASELINE_WEEKS}")
    )
    return _get_or_create_snapshot(
        quality.compute_p_chart_limits(baseline), f"{job_dir}/limits"
    )


def demand_history_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated weeks into the demand history and return the table."""
    _, demand, job_dir = _prepare_replay_stream(spark, input_dir, "demand", output_dir)
    return upserts.build_demand_history_job(demand, job_dir).catch_up()


def sku_master_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge changes into the SKU master, handling late, duplicate and out-of-order records."""
    _, changes, job_dir = _prepare_replay_stream(
        spark, input_dir, "sku_changes", output_dir
    )
    return upserts.build_sku_master_job(
        read_input(spark, input_dir, "skus"), changes, job_dir
    ).catch_up()


def vendor_totals_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert weekly defect totals per vendor and return the table."""
    _, inspections, job_dir = _prepare_replay_stream(
        spark, input_dir, "inspections", output_dir
    )
    return upserts.build_vendor_totals_job(inspections, job_dir).catch_up()


def stream_demand_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute next week's forecast features for each series."""
    _, demand, job_dir = _prepare_replay_stream(spark, input_dir, "demand", output_dir)
    return upserts.build_forecast_features_job(demand, job_dir).catch_up()


def stream_delay_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each shipment's delay probability with the saved logistic regression model."""
    input_df, shipments, job_dir = _prepare_replay_stream(
        spark, input_dir, "shipments", output_dir
    )
    train_df = delays.filter_labelled_shipments(delays.prepare_shipments(input_df))
    model_path = _persist_model(
        spark, job_dir, lambda: delays.fit_delay_logistic(train_df)
    )
    return scoring.build_delay_scoring_job(shipments, model_path, job_dir).catch_up()


def stream_lane_quotes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price each quote request with the saved freight regression model."""
    _, lanes, job_dir = _prepare_replay_stream(spark, input_dir, "lanes", output_dir)
    train_df = freight.clean_invoices(read_input(spark, input_dir, "freight"))
    model_path = _persist_model(
        spark, job_dir, lambda: freight.fit_freight_regression(train_df).model
    )
    return scoring.build_quote_job(lanes, model_path, job_dir).catch_up()


def stream_control_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lots outside their vendor's first-year control limits."""
    input_df, inspections, job_dir = _prepare_replay_stream(
        spark, input_dir, "inspections", output_dir
    )
    monitored = inspections.filter(f"week > {BASELINE_WEEKS}")
    return monitors.build_control_alerts_job(
        monitored, _get_or_create_control_limits(input_df, job_dir), job_dir, input_df
    ).catch_up()


def stream_run_rule(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track runs above each vendor's first-year defect rate; alarm at eight consecutive lots."""
    input_df, inspections, job_dir = _prepare_replay_stream(
        spark, input_dir, "inspections", output_dir
    )
    monitored = inspections.filter(f"week > {BASELINE_WEEKS}")
    return monitors.build_run_alarms_job(
        monitored, _get_or_create_control_limits(input_df, job_dir), job_dir, input_df
    ).catch_up()


def stream_weekly_lead_times(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate delivery performance against the promised lead time by vendor and week."""
    _, deliveries, job_dir = _prepare_replay_stream(
        spark, input_dir, "lead_times", output_dir
    )
    return monitors.build_weekly_lead_times_job(deliveries, job_dir).catch_up()


def stream_stockouts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the four-week windows in which a SKU's service level was below target."""
    input_df, cycles, job_dir = _prepare_replay_stream(
        spark, input_dir, "stock_cycles", output_dir
    )
    current_policy = inventory.build_stock_policy(read_input(spark, input_dir, "skus"))
    policy = _get_or_create_snapshot(
        current_policy["sku_id", "reorder_point", "service_level_target"],
        f"{job_dir}/policy",
    )
    return monitors.build_service_shortfalls_job(
        cycles, policy, job_dir, input_df
    ).catch_up()


def stream_basket_pairs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the item pairs that co-occur in at least five baskets."""
    _, basket_lines, job_dir = _prepare_replay_stream(
        spark, input_dir, "basket_lines", output_dir
    )
    return build_basket_pairs_job(basket_lines, job_dir).catch_up()
