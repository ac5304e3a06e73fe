"""Inventory planning job and reports on stock policies and service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import demand, inventory, master_data
from stockwright.operators.ordering import add_stored_position
from stockwright.sources.tables import Results, publish_results, read_input


def build_inventory_results(skus: DataFrame) -> Results:
    """Build the plan, ABC summary, Pareto curve, top-SKU service check and invalid SKU report."""
    pareto = inventory.build_pareto_curve(skus)
    plan = inventory.build_ranked_plan(skus, pareto)
    top_sku = inventory.add_reorder_point(inventory.get_top_value_skus(skus, 1))
    return {
        "Replenishment_Plan": plan,
        "ABC_Summary": inventory.summarize_abc_classes(plan),
        "Service_Check": inventory.compute_expected_service_level(top_sku),
        "details/Pareto": pareto,
        "details/Unplannable_SKUs": inventory.find_invalid_skus(skus),
    }


def plan_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish inventory results and return each SKU's order quantity, reorder point and costs."""
    results = build_inventory_results(read_input(spark, input_dir, "skus"))
    return publish_results(results, output_dir)["Replenishment_Plan"]


def _load_stock_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    return inventory.build_stock_policy(read_input(spark, input_dir, "skus"))


def _load_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    return inventory.clean_cycles(read_input(spark, input_dir, "stock_cycles"))


def replenishment_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the planner-facing replenishment plan, sorted by descending annual value."""
    return inventory.build_replenishment_plan(read_input(spark, input_dir, "skus"))


def publish_ranked_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the value-sorted plan and Pareto curve; return each SKU's row position and rank."""
    skus = read_input(spark, input_dir, "skus")
    pareto = inventory.build_pareto_curve(skus)
    tables = {
        "Replenishment_Plan": inventory.build_ranked_plan(skus, pareto),
        "Pareto": pareto,
    }
    plan, pareto = publish_results(tables, output_dir).values()
    plan_columns = "position", "sku_id", "EOQ", "safety_stock", "reorder_point"
    plan_with_position = add_stored_position(plan).select(*plan_columns)
    return plan_with_position.join(pareto, "sku_id").select(
        *plan_columns, *pareto.drop("sku_id").columns
    )


def safety_stock(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each SKU's service factor, safety stock and reorder point, even without cost data."""
    return inventory.build_partial_stock_policy(read_input(spark, input_dir, "skus"))


def abc_classify(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the Pareto curve of annual value with each SKU's ABC class."""
    return inventory.build_pareto_curve(read_input(spark, input_dir, "skus"))


def abc_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize SKU count, value share and holding cost per ABC class."""
    return inventory.summarize_abc_classes(
        inventory.build_replenishment_plan(read_input(spark, input_dir, "skus"))
    )


def top_value_skus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 15 SKUs by annual value in each category."""
    top_skus = inventory.get_top_value_skus(
        read_input(spark, input_dir, "skus"), keys=("category",)
    )
    return top_skus.select("sku_id", "category", "rank", "annual_value_inr")


def abc_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the SKUs that are added, removed or reclassified by changes to the SKU master."""
    skus = read_input(spark, input_dir, "skus")
    updated_skus = master_data.apply_changes(
        skus, read_input(spark, input_dir, "sku_changes")
    )
    return inventory.compute_abc_migration(skus, updated_skus)


def expected_service_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each rounded policy's service level for normally distributed lead-time demand."""
    return inventory.compute_expected_service_level(
        _load_stock_policy(spark, input_dir)
    )


def replay_inventory_policy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simulate each policy on actual weekly demand; report orders, shortages and on-hand stock."""
    weekly_demand = demand.get_current_demand(read_input(spark, input_dir, "demand"))
    return inventory.simulate_policy(
        read_input(spark, input_dir, "skus"), weekly_demand
    )


def service_level_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the service level each SKU's reorder point achieves over its historical cycles."""
    return inventory.audit_service_levels(
        _load_stock_policy(spark, input_dir), _load_cycles(spark, input_dir)
    )


def abc_service_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each ABC class met its service level targets over historical cycles."""
    plan = inventory.build_replenishment_plan(read_input(spark, input_dir, "skus"))
    return inventory.compute_abc_service_gaps(plan, _load_cycles(spark, input_dir))


def demand_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a 40-bin histogram of lead-time demand for each SKU."""
    return inventory.build_demand_histogram(_load_cycles(spark, input_dir))


def observed_reorder_point(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the reorder point that would have met each SKU's target in its historical cycles."""
    skus = read_input(spark, input_dir, "skus")
    return inventory.compute_observed_reorder_point(
        skus, _load_cycles(spark, input_dir)
    )


def demand_driven_reorder_point(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare reorder points from the latest year of demand with those from the SKU master."""
    demand_stats = demand.summarize_latest_year(
        demand.get_current_demand(read_input(spark, input_dir, "demand"))
    )
    return inventory.compute_demand_driven_reorder_point(
        read_input(spark, input_dir, "skus"), demand_stats
    )
