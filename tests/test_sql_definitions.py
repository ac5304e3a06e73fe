"""Compare each job and report expressible in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stockwright.plans import (
    baskets,
    baskets_sql,
    delays,
    delays_sql,
    forecasting,
    forecasting_sql,
    freight,
    freight_sql,
    ingestion,
    ingestion_sql,
    inventory,
    inventory_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    suppliers,
    suppliers_sql,
)
from stockwright.session import session_settings
from stockwright.sources.storage import materialize
from tests.support import LARGE_DATA_CONF, assert_matches_sql

SQL_DEFINITIONS = {
    forecasting.demand_series_audit: forecasting_sql.DEMAND_SERIES_AUDIT,
    forecasting.recent_demand: forecasting_sql.RECENT_DEMAND,
    forecasting.demand_features: forecasting_sql.DEMAND_FEATURES,
    forecasting.holdout_split: forecasting_sql.HOLDOUT_SPLIT,
    forecasting.holt_winters_fitted: forecasting_sql.HOLT_WINTERS_FITTED,
    forecasting.holt_winters_forecast: forecasting_sql.HOLT_WINTERS_FORECAST,
    forecasting.forecast_accuracy: forecasting_sql.FORECAST_ACCURACY,
    inventory.plan_inventory: inventory_sql.REPLENISHMENT_PLAN,
    inventory.replenishment_plan: inventory_sql.REPLENISHMENT_PLAN,
    inventory.publish_ranked_plan: inventory_sql.RANKED_PLAN,
    inventory.replay_inventory_policy: inventory_sql.POLICY_SIMULATION,
    inventory.safety_stock: inventory_sql.SAFETY_STOCK,
    inventory.abc_classify: inventory_sql.ABC_CLASSIFY,
    inventory.abc_summary: inventory_sql.ABC_SUMMARY,
    inventory.top_value_skus: inventory_sql.TOP_VALUE_SKUS,
    inventory.abc_migration: inventory_sql.ABC_MIGRATION,
    inventory.expected_service_level: inventory_sql.EXPECTED_SERVICE_LEVEL,
    inventory.service_level_audit: inventory_sql.SERVICE_LEVEL_AUDIT,
    inventory.abc_service_gaps: inventory_sql.ABC_SERVICE_GAPS,
    inventory.demand_histogram: inventory_sql.DEMAND_HISTOGRAM,
    inventory.observed_reorder_point: inventory_sql.OBSERVED_REORDER_POINT,
    inventory.demand_driven_reorder_point: inventory_sql.DEMAND_DRIVEN_REORDER_POINT,
    delays.delay_design: delays_sql.DELAY_DESIGN,
    delays.delay_level_coverage: delays_sql.LEVEL_COVERAGE,
    suppliers.assess_suppliers: suppliers_sql.VENDOR_SCORECARD,
    suppliers.vendor_defect_rates: suppliers_sql.VENDOR_DEFECT_RATES,
    suppliers.p_chart_limits: suppliers_sql.P_CHART_LIMITS,
    suppliers.p_chart_points: suppliers_sql.P_CHART_POINTS,
    suppliers.worst_vendor_chart: suppliers_sql.WORST_VENDOR_CHART,
    suppliers.spc_summary: suppliers_sql.SPC_SUMMARY,
    suppliers.run_rule: suppliers_sql.RUN_RULE,
    suppliers.extreme_vendors: suppliers_sql.BEST_AND_WORST_VENDORS,
    suppliers.proportion_test_vs_best: suppliers_sql.PROPORTION_TEST_VS_BEST,
    suppliers.quarterly_quality_scores: suppliers_sql.QUARTERLY_QUALITY_SCORES,
    suppliers.lead_time_test: suppliers_sql.LEAD_TIME_TEST,
    freight.align_design: freight_sql.ALIGN_DESIGN,
    freight.freight_residuals: freight_sql.FREIGHT_RESIDUALS,
    freight.regression_metrics: freight_sql.REGRESSION_METRICS,
    freight.lane_quotes: freight_sql.LANE_QUOTES,
    freight.lane_quote_bands: freight_sql.LANE_QUOTE_BANDS,
    segments.standardize: segments_sql.STANDARDIZE,
    baskets.baskets: baskets_sql.BASKETS,
    baskets.item_support: baskets_sql.ITEM_SUPPORT,
    baskets.pair_support: baskets_sql.PAIR_SUPPORT,
    baskets.association_rules: baskets_sql.ASSOCIATION_RULES,
    baskets.top_rules: baskets_sql.TOP_RULES,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.colocation_partners: baskets_sql.COLOCATION_PARTNERS,
    baskets.colocation_groups: baskets_sql.COLOCATION_GROUPS,
    ingestion.load_inputs: ingestion_sql.INPUT_PROFILE,
    ingestion.quarantine_shipments: ingestion_sql.SHIPMENT_ROUTES,
    ingestion.export_results: ingestion_sql.EXPORTED_SKU_VALUES,
    streams.demand_history_upsert: forecasting_sql.LATEST_LOADS,
    streams.sku_master_merge: inventory_sql.UPDATED_MASTER,
    streams.vendor_totals_upsert: streams_sql.VENDOR_TOTALS,
    streams.stream_demand_features: streams_sql.NEXT_WEEK_FEATURES,
    streams.stream_lane_quotes: freight_sql.DATED_LANE_QUOTES,
    streams.stream_control_alerts: streams_sql.CONTROL_ALERTS,
    streams.stream_run_rule: streams_sql.RUN_STATUS,
    streams.stream_weekly_lead_times: streams_sql.WEEKLY_LEAD_TIMES,
    streams.stream_stockouts: streams_sql.SERVICE_SHORTFALLS,
    streams.stream_basket_pairs: streams_sql.BASKET_PAIRS,
}

parametrize_plans = pytest.mark.parametrize(
    "plan", SQL_DEFINITIONS, ids=lambda plan: plan.__name__
)


def run_selected(request, spark, inputs):
    """Run the selected tests' plans concurrently, since small jobs spend most of their time waiting."""

    def run_plan(plan):
        return materialize(plan(spark, inputs))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        plans = [test.callspec.params["plan"] for test in reversed(tests)]
        return {plan: pool.submit(run_plan, plan) for plan in plans}


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_inputs):
    return run_selected(request, spark, small_inputs)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_inputs):
    with session_settings(spark, LARGE_DATA_CONF):
        return run_selected(request, spark, odd_inputs)


@parametrize_plans
def test_matches_sql_on_sample_tables(on_sample_tables, small_inputs, plan):
    assert_matches_sql(
        on_sample_tables[plan].result(), SQL_DEFINITIONS[plan], small_inputs
    )


@parametrize_plans
def test_matches_sql_on_edge_cases_with_hot_keys(on_odd_rows, odd_inputs, plan):
    assert_matches_sql(on_odd_rows[plan].result(), SQL_DEFINITIONS[plan], odd_inputs)
