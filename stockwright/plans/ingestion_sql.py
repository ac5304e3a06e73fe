"""DuckDB SQL queries for the profiling, routing and export jobs."""

from stockwright.plans.ingestion import ANALYSIS_INPUTS
from stockwright.sources.schemas import SCHEMAS


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    is_non_finite = f"NOT isfinite({column})" if data_type == "double" else "false"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
           count(*) - count({column}) AS null_count, count(*) FILTER ({is_non_finite}) AS non_finite_count
    FROM {table}
    """


INPUT_PROFILE = "UNION ALL".join(
    _column_profile_sql(table, column, data_type)
    for table in ANALYSIS_INPUTS
    for column, data_type in SCHEMAS[table].items()
)

SHIPMENT_ROUTES = """
SELECT shipment_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN delayed IS NULL THEN 'live'
            ELSE 'history' END AS status,
       reason, count(*) AS copies
FROM (SELECT *, CASE WHEN distance_km IS NULL THEN 'distance_km'
                     WHEN isfinite(congestion_index) IS NOT TRUE THEN 'congestion_index'
                     WHEN weather IS NULL THEN 'weather'
                     WHEN truck_age_yrs IS NULL THEN 'truck_age_yrs'
                     WHEN border_toll_halts IS NULL THEN 'border_toll_halts'
                     WHEN isfinite(load_tonnes) IS NOT TRUE THEN 'load_tonnes'
                     WHEN carrier IS NULL THEN 'carrier'
                     WHEN festival_window IS NULL THEN 'festival_window'
                     WHEN delayed NOT IN (0, 1) THEN 'delayed' END AS reason
      FROM shipments)
GROUP BY 1, 2, 3
"""

EXPORTED_SKU_VALUES = """
SELECT unnest(['csv', 'parquet']) AS file_format, sku_id, category,
       annual_demand_units * unit_cost_inr AS annual_value_inr, service_level_target
FROM skus
"""
