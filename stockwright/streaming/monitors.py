"""Streaming monitors for vendor quality, deliveries and inventory service levels.

Late or duplicate rows can arrive at any time and must still count exactly once, so there is no
watermark. State is keyed by row ID or holds a few aggregates per group; entries are fixed in size.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwright.functions.numbers import double
from stockwright.operators.copies import deduplicate_by_id
from stockwright.operators.inventory import (
    ACHIEVED_SERVICE_LEVEL_EXPR,
    count_stockouts,
    clean_cycles,
)
from stockwright.operators.quality import (
    PROMISED_DAYS,
    compute_p_chart_points,
    compute_run_status,
    clean_deliveries,
    clean_inspections,
    filter_valid_inspections,
    summarize_weekly_runs,
)
from stockwright.operators.skew import join_lookup
from stockwright.streaming.job import (
    StreamJob,
    build_append_job,
    build_foreach_batch_job,
    build_upsert_job,
)
from stockwright.streaming.stored_table import StoredTable, keep_latest_by

_RUN_STATUS_SCHEMA = "vendor string, points bigint, longest_run bigint, current_run bigint, alarm boolean"
_WEEKLY_RUNS_SCHEMA = (
    "vendor string, week long, points long, opening long, longest long, closing long"
)


def _build_week_start_sql(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'week')"


def build_control_alerts_job(
    inspections: DataFrame,
    limits: DataFrame,
    folder: str,
    history: DataFrame | None = None,
) -> StreamJob:
    """Build a job that logs lots outside their vendor's fixed control limits.

    Only alerts are kept in state.
    """
    points = compute_p_chart_points(
        filter_valid_inspections(inspections), limits, history
    )
    alerts = points.filter("beyond_limits").selectExpr(
        "inspection_id",
        "vendor",
        "week",
        "p_hat",
        "IF(p_hat > UCL, 'high', 'low') AS side",
        "IF(p_hat > UCL, UCL, LCL) AS crossed_limit",
    )
    return build_append_job(deduplicate_by_id(alerts, "inspection_id"), folder)


def build_run_alarms_job(
    inspections: DataFrame,
    limits: DataFrame,
    folder: str,
    history: DataFrame | None = None,
) -> StreamJob:
    """Build a job that tracks each vendor's longest and current run above its fixed centre line.

    A late lot can break any earlier run, so all points are retained in a table rather than in one
    state entry per vendor. Each batch reads points only for the affected vendor-weeks and uses
    stored weekly summaries for the rest of those vendors' history.
    """
    spark = inspections.sparkSession
    points = compute_p_chart_points(
        clean_inspections(inspections), limits, history
    ).select("vendor", "week", "inspection_id", "p_hat", "p_bar")
    points_table = StoredTable(spark, f"{folder}/points", points.schema, key="vendor")
    merge_by_week = keep_latest_by("vendor", "week")
    summary_table = StoredTable(
        spark, f"{folder}/weeks", _WEEKLY_RUNS_SCHEMA, merge_by_week, key="vendor"
    )
    status_table = StoredTable(
        spark, f"{folder}/table", _RUN_STATUS_SCHEMA, keep_latest_by("vendor")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_weeks = points_table.commit(batch, batch_id).select("vendor", "week")
        summary_table.commit(
            summarize_weekly_runs(points_table.matching(affected_weeks)), batch_id
        )
        status_table.commit(
            compute_run_status(summary_table.matching(affected_weeks.select("vendor"))),
            batch_id,
        )

    return build_foreach_batch_job(points, folder, process_batch, status_table.read)


def build_weekly_lead_times_job(
    lead_times: DataFrame, folder: str, promised_days: float = PROMISED_DAYS
) -> StreamJob:
    """Build a job that aggregates lead times and late deliveries by vendor and week.

    Weeks start on Monday.
    """
    weekly_stats = (
        clean_deliveries(
            lead_times, f"{_build_week_start_sql('received_at')} AS week_start"
        )
        .groupBy("vendor", "week_start")
        .agg(
            expr("count(*) AS deliveries"),
            expr(f"count_if(lead_time_days > {double(promised_days)}) AS over_promise"),
            expr("avg(lead_time_days) AS mean_lead_time"),
            expr("max(lead_time_days) AS max_lead_time"),
        )
    )
    return build_upsert_job(weekly_stats, ["vendor", "week_start"], folder)


def build_service_shortfalls_job(
    stock_cycles: DataFrame,
    policy: DataFrame,
    folder: str,
    history: DataFrame | None = None,
    window_weeks: int = 4,
) -> StreamJob:
    """Build a job that reports SKUs whose service level is below target in a sliding window.

    A window starts every Monday. All windows are stored, since a late cycle can move one above or
    below the target.
    """
    targets = policy.selectExpr(
        "sku_id", "reorder_point", "service_level_target AS target"
    )
    cycles = clean_cycles(stock_cycles, "closed_at")
    window_starts = f"transform(sequence(0, {window_weeks - 1}), back -> {_build_week_start_sql('closed_at')} - 7 * back)"
    windows = join_lookup(
        cycles, targets, "sku_id", "cycle_id", history=history
    ).selectExpr("*", f"explode({window_starts}) AS window_start")
    keys = ["sku_id", "window_start"]
    job = build_upsert_job(count_stockouts(windows, *keys), keys, folder)

    def read_shortfalls() -> DataFrame:
        service_levels = job.result().selectExpr(
            "*", f"{ACHIEVED_SERVICE_LEVEL_EXPR} AS achieved"
        )
        return (
            service_levels.join(targets, "sku_id")
            .filter("achieved < target")
            .select(*service_levels.columns)
        )

    return replace(job, result=read_shortfalls)
