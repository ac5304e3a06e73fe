"""Tests for the service level audit when the SKU table is too large to broadcast."""

from stockwright.operators import inventory
from tests.support import assert_rows_equal


def test_audit_uses_shuffled_hash_join_to_avoid_sorting(spark, as_if_huge, capsys):
    policy = spark.range(4).selectExpr(
        "string(id) AS sku_id",
        "0.9D AS service_level_target",
        "1 AS safety_stock",
        "10 * id AS reorder_point",
    )
    cycles = spark.range(90).selectExpr(
        "string(id % 3) AS sku_id", "id AS cycle_id", "id DIV 3 AS lead_time_demand"
    )
    audit = inventory.audit_service_levels(policy, cycles)
    audit.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Inner" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
    expected = [("0", 30, 29), ("1", 30, 19), ("2", 30, 9), ("3", 0, 0)]
    assert_rows_equal(audit["sku_id", "cycles", "stockouts"], expected)
