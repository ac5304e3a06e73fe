"""Regression tests for physical plan properties that matter at scale."""

import pytest

from stockwright.plans import baskets, forecasting, freight, inventory, suppliers


@pytest.fixture
def plan_of(spark, odd_inputs, capsys):
    def explain(report):
        report(spark, odd_inputs).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (inventory.replenishment_plan, 1),
        (inventory.replay_inventory_policy, 2),
        (inventory.safety_stock, 0),
        (inventory.expected_service_level, 0),
        (inventory.top_value_skus, 1),
        (freight.lane_quotes, 0),
        (freight.train_test_split, 0),
        (forecasting.demand_features, 2),
        (forecasting.demand_series_audit, 2),
        (forecasting.forecast_accuracy, 2),
        (suppliers.vendor_defect_rates, 2),
        (suppliers.spc_summary, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_reports_have_expected_shuffle_count_and_no_expensive_operators(
    plan_of, report, shuffles
):
    plan = plan_of(report)
    assert plan.count(") Exchange") == shuffles
    for operator in ("Python", "Pandas", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan


def test_all_demand_features_share_one_window(plan_of):
    assert plan_of(forecasting.demand_features).count(") Window") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<txn_id:string,item:string>" in plan_of(baskets.baskets)
    assert "GreaterThan(sample_size,0)" in plan_of(suppliers.vendor_defect_rates)
    assert "promo_flag" not in plan_of(forecasting.holt_winters_forecast)
    assert "category" not in plan_of(inventory.expected_service_level)
