"""Schema definitions for the input tables."""

from __future__ import annotations

SKU_NUMERIC_COLUMNS = {
    "annual_demand_units": "bigint",
    "unit_cost_inr": "bigint",
    "ordering_cost_inr": "bigint",
    "holding_rate_pct": "bigint",
    "lead_time_days": "bigint",
    "daily_demand_std": "double",
    "service_level_target": "double",
}
SHIPMENT_FEATURES = {
    "distance_km": "bigint",
    "congestion_index": "double",
    "weather": "string",
    "truck_age_yrs": "bigint",
    "border_toll_halts": "bigint",
    "load_tonnes": "double",
    "carrier": "string",
    "festival_window": "int",
}
COST_FACTORS = {
    "distance_km": "bigint",
    "weight_tonnes": "double",
    "fuel_index": "double",
    "toll_plazas": "bigint",
    "vehicle_type": "string",
    "region": "string",
    "monsoon_flag": "int",
}
PROFILE_FEATURES = {
    "weekly_picks": "bigint",
    "unit_value_inr": "bigint",
    "demand_cv": "double",
    "lead_time_days": "bigint",
}
UPLOAD_SCHEMA = {
    "source_file": "string",
    "kind": "string",
    "uploaded_at": "timestamp_ntz",
    "content": "binary",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "demand": {
        "series_id": "string",
        "week_no": "bigint",
        "week_start": "date",
        "demand_cartons": "bigint",
        "promo_flag": "int",
        "festival_flag": "int",
        "loaded_at": "timestamp_ntz",
    },
    "skus": {"sku_id": "string", "category": "string", **SKU_NUMERIC_COLUMNS},
    "sku_changes": {
        "change_id": "bigint",
        "sku_id": "string",
        "changed_at": "timestamp_ntz",
        "retired": "boolean",
        "category": "string",
        **SKU_NUMERIC_COLUMNS,
    },
    "stock_cycles": {
        "cycle_id": "bigint",
        "sku_id": "string",
        "lead_time_demand": "bigint",
        "closed_at": "timestamp_ntz",
    },
    "shipments": {
        "shipment_id": "string",
        **SHIPMENT_FEATURES,
        "delayed": "int",
        "dispatched_at": "timestamp_ntz",
    },
    "inspections": {
        "inspection_id": "bigint",
        "vendor": "string",
        "week": "bigint",
        "sample_size": "bigint",
        "defects": "bigint",
        "recorded_at": "timestamp_ntz",
    },
    "lead_times": {
        "shipment_ref": "string",
        "vendor": "string",
        "lead_time_days": "double",
        "received_at": "timestamp_ntz",
    },
    "freight": {
        "shipment_id": "string",
        **COST_FACTORS,
        "total_cost_inr": "bigint",
        "invoiced_at": "timestamp_ntz",
    },
    "lanes": {"lane": "string", **COST_FACTORS, "requested_at": "timestamp_ntz"},
    "sku_profile": {"sku_id": "string", **PROFILE_FEATURES},
    "basket_lines": {
        "txn_id": "string",
        "item": "string",
        "scanned_at": "timestamp_ntz",
    },
    "workbooks": UPLOAD_SCHEMA,
    "logistics_workbooks": UPLOAD_SCHEMA,
}


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def numeric(schema: dict[str, str]) -> tuple[str, ...]:
    """Return the numeric column names in schema order."""
    return tuple(
        name for name, dtype in schema.items() if dtype in ("int", "bigint", "double")
    )


def get_categorical_columns(schema: dict[str, str]) -> tuple[str, ...]:
    """Return the string column names in schema order."""
    return tuple(name for name, dtype in schema.items() if dtype == "string")


def get_event_time_column(table: str) -> str | None:
    """Return the name of the table's event-time column, or None for master data."""
    return next(
        (name for name, dtype in SCHEMAS[table].items() if dtype == "timestamp_ntz"),
        None,
    )
