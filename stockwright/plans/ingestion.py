"""Jobs that profile, validate, route and export tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockwright.operators import delays, inventory
from stockwright.operators.profiling import profile_columns
from stockwright.session import map_concurrently
from stockwright.sources.storage import materialize, new_work_folder_path
from stockwright.sources.tables import (
    FORMATS,
    publish_results,
    read_input,
    write_results,
)

ANALYSIS_INPUTS = (
    "demand",
    "skus",
    "shipments",
    "inspections",
    "lead_times",
    "freight",
    "lanes",
    "sku_profile",
    "basket_lines",
)


def load_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the analysis inputs with their declared schemas and profile column completeness."""

    def profile_table(table: str) -> DataFrame:
        df = read_input(spark, input_dir, table)
        return profile_columns(df).selectExpr(f"'{table}' AS table_name", "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, profile_table, ANALYSIS_INPUTS)
    )


def quarantine_shipments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each shipment to the History, Live or Quarantine table and return its status."""
    validated = materialize(
        delays.validate_shipments(read_input(spark, input_dir, "shipments"))
    )
    status_by_table = {"History": "history", "Live": "live", "Quarantine": "rejected"}
    tables = {
        name: validated.filter(f"status = '{status}'")
        for name, status in status_by_table.items()
    }
    published = reduce(
        DataFrame.unionByName, publish_results(tables, output_dir).values()
    )
    return published.select("shipment_id", "status", "reason", "copies")


def export_results(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the ``sku_values`` table in each supported format and read the exports back."""
    skus = read_input(spark, input_dir, "skus")
    results = {
        "sku_values": inventory.add_annual_value(skus).select(
            "sku_id", "category", "annual_value_inr", "service_level_target"
        ),
        "category_counts": skus.groupBy("category").agg(expr("count(*) AS skus")),
    }
    export_dir = output_dir or new_work_folder_path(spark, "export")

    def export(fmt: str) -> DataFrame:
        exported = write_results(
            results, f"{export_dir}/{fmt}", fmt, only=["sku_values"]
        )["sku_values"]
        return exported.selectExpr(f"'{fmt}' AS file_format", "*")

    return reduce(DataFrame.unionByName, map_concurrently(spark, export, FORMATS))
