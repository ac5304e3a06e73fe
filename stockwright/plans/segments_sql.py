"""DuckDB SQL query for the standardized SKU profile."""

from stockwright.operators.segments import FEATURES

VALID_PROFILE_CTE = f"""
profile AS (
    SELECT * FROM sku_profile WHERE {" AND ".join(f"isfinite({f}::DOUBLE)" for f in FEATURES)}
)"""


def _standardize_sql(feature: str) -> str:
    stddev = f"nullif(stddev_pop({feature}) OVER (), 0)"
    return (
        f"coalesce(({feature} - avg({feature}) OVER ()) / {stddev}, 0) AS z_{feature}"
    )


STANDARDIZE = f"""
WITH {VALID_PROFILE_CTE} SELECT sku_id, {", ".join(map(_standardize_sql, FEATURES))} FROM profile
"""
