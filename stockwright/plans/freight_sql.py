"""DuckDB SQL queries for the freight regression reports."""

from stockwright.operators.freight import NUMERIC_FEATURES
from stockwright.plans.common_sql import rounded, whole

_COMPLETE_FEATURES_CONDITION = f"""coalesce({" AND ".join(f"isfinite({column}::DOUBLE)" for column in NUMERIC_FEATURES)}
    AND vehicle_type IS NOT NULL AND region IS NOT NULL, false)"""


def _encoded(table: str) -> str:
    return f"""
    SELECT *, [{", ".join(NUMERIC_FEATURES)}]
              || list_transform(vehicles[2:], lambda level: (level = vehicle_type)::DOUBLE)
              || list_transform(regions[2:], lambda level: (level = region)::DOUBLE) AS features,
           list_contains(vehicles, vehicle_type) AND list_contains(regions, region) AS known_levels
    FROM (SELECT *, (SELECT list_sort(list(DISTINCT vehicle_type)) FROM train) AS vehicles,
                 (SELECT list_sort(list(DISTINCT region)) FROM train) AS regions
          FROM {table})"""


def _prediction_sql(table: str) -> str:
    return f"""
    SELECT *,
           beta[1] + list_sum(list_transform(features, lambda x, i: x * beta[i + 1])) AS predicted
    FROM (SELECT *, (SELECT beta FROM solution) AS beta FROM ({_encoded(table)}))"""


def _regression_cte(train_condition: str = "true") -> str:
    """Build CTEs that solve the training set's normal equations by Gauss-Jordan elimination."""
    return f"""
RECURSIVE history AS (
    SELECT *, row_number() OVER (ORDER BY invoiced_at DESC, shipment_id DESC)
              <= ceil(count(*) OVER () / 4) AS newest
    FROM (SELECT DISTINCT * FROM freight WHERE total_cost_inr IS NOT NULL AND {_COMPLETE_FEATURES_CONDITION})
),
train AS (SELECT * FROM history WHERE {train_condition}),
terms AS (
    SELECT shipment_id, generate_subscripts(x, 1) AS i, unnest(x) AS x, len(x) AS width
    FROM (SELECT *, [1] || features || [total_cost_inr] AS x FROM ({_encoded("train")}))
),
elimination(step, width, i, j, v) AS (
    SELECT 1, a.width, a.i, b.i, fsum(a.x * b.x)
    FROM terms a JOIN terms b USING (shipment_id) WHERE a.i < a.width GROUP BY 2, 3, 4
    UNION ALL
    SELECT step + 1, width, i, j, if(i = step, v / corner, v - beside * above / corner)
    FROM (SELECT *, max(v) FILTER (i = step AND j = step) OVER () AS corner,
                 max(v) FILTER (j = step) OVER (PARTITION BY i) AS beside,
                 max(v) FILTER (i = step) OVER (PARTITION BY j) AS above
          FROM elimination WHERE step < width)
),
solution AS (SELECT list(v ORDER BY i) AS beta FROM elimination WHERE step = width AND j = width)"""


ALIGN_DESIGN = f"""
WITH {_regression_cte()}
SELECT lane, features, known_levels FROM ({_encoded("lanes")}) WHERE {_COMPLETE_FEATURES_CONDITION}
"""

FREIGHT_RESIDUALS = f"""
WITH {_regression_cte()}
SELECT shipment_id, total_cost_inr AS actual, {whole("predicted")} AS fitted,
       actual - fitted AS residual
FROM ({_prediction_sql("history")})
"""

DATED_LANE_QUOTES = f"""
WITH {_regression_cte()}
SELECT lane, requested_at::DATE AS request_date,
       CASE WHEN NOT {_COMPLETE_FEATURES_CONDITION} THEN 'incomplete' WHEN known_levels THEN 'quoted'
            ELSE 'unseen_level' END AS status,
       CASE WHEN status = 'quoted' THEN {whole("predicted")} END AS OLS_quote_inr
FROM ({_prediction_sql("lanes")})
"""

LANE_QUOTES = f"SELECT * EXCLUDE (request_date) FROM ({DATED_LANE_QUOTES})"

REGRESSION_METRICS = f"""
WITH {_regression_cte("NOT newest")},
errors AS (
    SELECT total_cost_inr AS actual, unnest(['ols', 'mean']) AS model,
           total_cost_inr - unnest([predicted, (SELECT avg(total_cost_inr) FROM train)]) AS e
    FROM ({_prediction_sql("history")}) WHERE newest AND known_levels
)
SELECT model, count(*) AS test_rows, {rounded("1 - avg(e * e) / var_pop(actual)", 3)} AS R2_test,
       {rounded("sqrt(avg(e * e))", 0)} AS RMSE_inr,
       {rounded("100 * avg(abs(e) / nullif(actual, 0))", 2)} AS MAPE_pct
FROM errors GROUP BY model
"""

LANE_QUOTE_BANDS = f"""
WITH {_regression_cte("NOT newest")},
errors AS (
    SELECT vehicle_type, count(*) AS n, nullif((count(*) + 1) // 20, 0) AS outermost,
           list_sort(list(total_cost_inr - predicted)) AS sorted
    FROM ({_prediction_sql("history")}) WHERE newest AND known_levels GROUP BY vehicle_type
),
quotes AS (
    SELECT lane, vehicle_type, CASE WHEN {_COMPLETE_FEATURES_CONDITION} AND known_levels THEN predicted END AS cost
    FROM ({_prediction_sql("lanes")})
)
SELECT lane, vehicle_type, {whole("cost")} AS quote_inr,
       {whole("(cost + sorted[outermost])")} AS low_inr,
       {whole("(cost + sorted[-outermost])")} AS high_inr, coalesce(n, 0) AS held_out_rows
FROM quotes LEFT JOIN errors USING (vehicle_type)
"""
