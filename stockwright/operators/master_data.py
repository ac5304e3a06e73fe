"""Change data capture (CDC) for the SKU master.

Master rows and change records are both treated as SKU versions, and the latest version is kept.
Retirements are retained as tombstones, so a late-arriving older change cannot reactivate a SKU.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockwright.sources.schemas import SCHEMAS


def to_change_records(skus_df: DataFrame) -> DataFrame:
    """Convert master rows to change records that sort before any actual change."""
    return skus_df.selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "false AS retired",
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest record per SKU by ``changed_at``, breaking ties by highest ``change_id``."""
    return (
        versions.groupBy("sku_id")
        .agg(
            expr(
                "max_by(struct(* EXCEPT (sku_id)), struct(changed_at, change_id)) AS newest"
            )
        )
        .select("sku_id", "newest.*")
    )


def get_active_skus(latest_df: DataFrame) -> DataFrame:
    """Return the non-retired SKUs in the master schema, each with its ``last_change_id``."""
    return latest_df.filter("NOT retired").selectExpr(
        *SCHEMAS["skus"], "change_id AS last_change_id"
    )


def apply_changes(skus_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply upserts and retirements to the master, tolerating duplicate and out-of-order changes."""
    return get_active_skus(
        newest_versions(to_change_records(skus_df).unionByName(changes_df))
    )
