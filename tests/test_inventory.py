"""Tests for inventory policy calculations and the inventory job's output tables."""

import math

import pyarrow.parquet as pq
import pytest

from stockwright.operators import demand, inventory
from stockwright.plans import inventory as plans
from stockwright.plans import inventory_sql
from stockwright.session import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    make_input_df,
)

BASE_SKU_ROW = {
    "sku_id": "A",
    "annual_demand_units": 3600,
    "unit_cost_inr": 200,
    "ordering_cost_inr": 400,
    "holding_rate_pct": 20,
    "lead_time_days": 9,
    "daily_demand_std": 4.0,
    "service_level_target": 0.95,
}


def test_replenishment_plan_with_normal_and_zero_order_quantity(spark):
    skus = make_input_df(
        spark,
        "skus",
        [BASE_SKU_ROW, {**BASE_SKU_ROW, "sku_id": "B", "ordering_cost_inr": 0}],
    )
    assert_rows_equal(
        inventory.build_replenishment_plan(skus),
        [
            ("A", None, "A", 3600, 200, 720_000, 268, 13.4, 20, 110, 5373, 6160, 0.95),
            ("B", None, "C", 3600, 200, 720_000, 0, None, 20, 110, None, 800, 0.95),
        ],
    )


@pytest.mark.parametrize(
    ("values", "classes"),
    [
        ([70, 20, 10], "ABC"),
        ([80, 10, 10], "BBC"),
        ([0, 0], "CC"),
        ([2**62] * 4, "AABC"),
    ],
)
def test_abc_class_boundaries(spark, values, classes):
    sku_values = create_small_dataframe(
        spark, enumerate(values), "sku_id int, annual_value_inr bigint"
    )
    ranked = inventory.abc_classify(sku_values).orderBy("value_rank").collect()
    assert "".join(row.abc_class for row in ranked) == classes


def test_histogram_bin_edges_and_constant_demand(spark):
    demands = [("A", 0), ("A", 3), ("A", 119), ("A", 120), ("B", 7), ("B", 7)]
    rows = [
        {"cycle_id": i, "sku_id": sku, "lead_time_demand": qty}
        for i, (sku, qty) in enumerate(demands)
    ]
    assert_rows_equal(
        inventory.build_demand_histogram(
            inventory.clean_cycles(make_input_df(spark, "stock_cycles", rows))
        ),
        [
            ("A", 0, 0.0, 3.0, 1),
            ("A", 1, 3.0, 6.0, 1),
            ("A", 39, 117.0, 120.0, 2),
            ("B", 20, 7.0, 7.025, 2),
        ],
    )


def make_stock_cycles_df(spark, **demand_by_sku):
    pairs = [
        (sku, qty) for sku, quantities in demand_by_sku.items() for qty in quantities
    ]
    rows = [
        {"cycle_id": i, "sku_id": sku, "lead_time_demand": qty}
        for i, (sku, qty) in enumerate(pairs)
    ]
    return inventory.clean_cycles(make_input_df(spark, "stock_cycles", rows))


def make_sku_master_df(spark, **unit_costs):
    rows = [
        {**BASE_SKU_ROW, "sku_id": sku, "unit_cost_inr": cost}
        for sku, cost in unit_costs.items()
    ]
    return make_input_df(spark, "skus", rows)


def make_weekly_demand_df(spark, **series):
    rows = [
        (series_id, week, qty)
        for series_id, weeks in series.items()
        for week, qty in weeks.items()
    ]
    return create_small_dataframe(
        spark, rows, "series_id string, week_no long, demand_cartons long"
    )


def test_expected_service_level_meets_every_target(spark, odd_inputs):
    rows = plans.expected_service_level(spark, odd_inputs).collect()
    assert rows and all(row.expected_service >= row.target - 1e-12 for row in rows)


def test_abc_migration_lists_reclassified_added_and_removed_skus(spark):
    old_skus = make_sku_master_df(spark, a=60, b=25, c=10, d=5)
    new_skus = make_sku_master_df(spark, a=60, b=10, c=25, e=5)
    assert_rows_equal(
        inventory.compute_abc_migration(old_skus, new_skus),
        [("b", "B", "C"), ("c", "C", "B"), ("d", "C", None), ("e", None, "C")],
    )


def test_service_gaps_by_abc_class(spark):
    plan = inventory.build_replenishment_plan(
        make_sku_master_df(spark, a=40, b=30, c=20, d=10)
    )
    cycles = make_stock_cycles_df(
        spark, a=[110, 111, 90, 150], b=[110], c=[0], unknown=[999]
    )
    assert_rows_equal(
        inventory.compute_abc_service_gaps(plan, cycles),
        [("A", 2, 5, 2, 0.6, 1), ("B", 1, 1, 0, 1.0, 0), ("C", 1, 0, 0, None, 0)],
    )


def test_observed_reorder_points(spark):
    cycles = make_stock_cycles_df(spark, a=range(200, 0, -10), b=[7, -2, 7, 5])
    assert_rows_equal(
        inventory.compute_observed_reorder_point(
            make_sku_master_df(spark, a=1, b=1, c=1), cycles
        ),
        [("a", 0.95, 20, 190), ("b", 0.95, 4, 7)],
    )


def test_demand_driven_reorder_point(spark):
    # The last 52 weeks alternate 131 and 145 (7,176 total), so nine-day lead time demand is 179.4.
    demand_by_week = {0: 9999} | {week: 131 + 14 * (week % 2) for week in range(1, 53)}
    annual_summary = demand.summarize_latest_year(
        make_weekly_demand_df(spark, a=demand_by_week, b=dict.fromkeys(range(51), 5))
    )
    assert_rows_equal(
        inventory.compute_demand_driven_reorder_point(
            make_sku_master_df(spark, a=1, b=1), annual_summary
        ),
        [("a", 7176, math.sqrt(7 * 52 / 51), 110, 194, 84)],
    )


def test_policy_simulation_with_backorders_missing_weeks_and_returns(spark):
    # Stock starts at 378. Orders of 268 and 536 in weeks 1 and 2 arrive in weeks 3 and 4, so the
    # weekly closing balances are 110, -490, -272, 284 and 184.
    weekly_demand = make_weekly_demand_df(
        spark, a={1: 268, 2: 600, 3: 50, 7: -20, 8: 100}, b={1: 0}, unknown={1: 5}
    )
    assert_rows_equal(
        inventory.simulate_policy(
            make_sku_master_df(spark, a=200, b=200, idle=200), weekly_demand
        ),
        [
            ("a", 268, 110, 5, 2, 804, 540, 2, 1 - 540 / 1018, 578 / 5),
            ("b", 268, 110, 1, 0, 0, 0, 0, None, 378.0),
        ],
    )


def test_stored_plan_is_globally_sorted_across_files(
    spark, odd_inputs, as_if_huge, tmp_path
):
    plans.plan_inventory(spark, odd_inputs, str(tmp_path))
    files = sorted((tmp_path / "Replenishment_Plan").glob("*.parquet"))
    stored_skus = [
        sku for file in files for sku in pq.read_table(file)["sku_id"].to_pylist()
    ]
    pareto = spark.read.parquet(f"{tmp_path}/details/Pareto").select(
        "value_rank", "sku_id"
    )
    assert len(files) > 1
    assert_rows_equal(pareto, enumerate(stored_skus, 1))


def test_plan_is_sorted_by_annual_value_descending(spark, odd_inputs):
    values = [
        row.annual_value_inr
        for row in plans.replenishment_plan(spark, odd_inputs).collect()
    ]
    assert values == sorted(values, reverse=True)


def test_job_accounts_for_every_sku_and_rerun_overwrites_output(
    spark, small_inputs, odd_inputs, tmp_path
):
    plans.plan_inventory(spark, small_inputs, str(tmp_path))
    planned = collect_by_key(
        plans.plan_inventory(spark, odd_inputs, str(tmp_path)), "sku_id"
    )

    unplannable = collect_by_key(
        spark.read.parquet(f"{tmp_path}/details/Unplannable_SKUs"), "sku_id"
    )
    all_skus = collect_by_key(
        spark.read.parquet(f"{odd_inputs}/skus.parquet"), "sku_id"
    )
    assert sorted([*planned, *unplannable]) == sorted(all_skus)
    assert all(row.faulty_columns for row in unplannable.values())

    summary = spark.read.parquet(f"{tmp_path}/ABC_Summary")
    assert_matches_sql(summary, inventory_sql.ABC_SUMMARY, odd_inputs)
    (service_check,) = spark.read.parquet(f"{tmp_path}/Service_Check").collect()
    assert service_check.sku_id == min(
        planned, key=lambda sku: (-planned[sku].annual_value_inr, sku)
    )
