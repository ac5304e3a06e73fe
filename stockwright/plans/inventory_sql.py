"""DuckDB SQL queries for the inventory reports."""

from stockwright.plans.common_sql import normal_cdf, rounded, whole
from stockwright.plans.forecasting_sql import WEEKS_CTE

UPDATED_MASTER = """
SELECT *, NULL::BIGINT AS last_change_id FROM skus ANTI JOIN sku_changes USING (sku_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, retired), change_id AS last_change_id FROM sku_changes
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT retired
"""


def abc_classification_sql(sku_table: str) -> str:
    """Build a query for the valid SKUs in ``sku_table``, with annual values and ABC classes."""
    return f"""
    SELECT *, annual_demand_units * unit_cost_inr AS annual_value_inr,
           row_number() OVER by_value AS value_rank,
           sum(annual_demand_units * unit_cost_inr) OVER by_value
               / nullif(sum(annual_demand_units * unit_cost_inr) OVER (), 0) AS cum_value_share,
           CASE WHEN cum_value_share <= 0.70 THEN 'A' WHEN cum_value_share <= 0.90 THEN 'B'
                ELSE 'C' END AS abc_class
    FROM {sku_table}
    WHERE annual_demand_units >= 0 AND unit_cost_inr > 0 AND ordering_cost_inr >= 0
      AND holding_rate_pct > 0 AND lead_time_days >= 0 AND daily_demand_std >= 0
      AND isfinite(daily_demand_std) AND service_level_target > 0 AND service_level_target < 1
    WINDOW by_value AS (ORDER BY annual_demand_units * unit_cost_inr DESC, sku_id)"""


# Compute service factors (z-scores) by inverting the normal CDF with Newton's method.
POLICY_CTE = f"""
RECURSIVE newton(service_level_target, step, z) AS (
    SELECT DISTINCT service_level_target, 0, 0::DOUBLE FROM skus
    WHERE service_level_target > 0 AND service_level_target < 1
    UNION ALL
    SELECT service_level_target, step + 1,
           z - ({normal_cdf("z")} - service_level_target) * sqrt(2 * pi()) * exp(z * z / 2)
    FROM newton WHERE step < 30
),
factors AS (SELECT service_level_target, z FROM newton WHERE step = 30),
policy AS (
    SELECT *, daily_demand_std * sqrt(lead_time_days) AS sigma,
           ceil(z * sigma)::BIGINT AS safety_stock,
           ceil(annual_demand_units / 360 * lead_time_days + safety_stock)::BIGINT AS reorder_point,
           unit_cost_inr * holding_rate_pct / 100 AS h,
           {whole("sqrt(2 * annual_demand_units * ordering_cost_inr / h)")} AS EOQ,
           {whole("(EOQ / 2 + safety_stock) * h")} AS annual_holding_cost
    FROM ({abc_classification_sql("skus")}) JOIN factors USING (service_level_target)
)"""

CYCLES_CTE = """
finished AS (
    SELECT DISTINCT * FROM stock_cycles WHERE sku_id IS NOT NULL AND lead_time_demand IS NOT NULL
)"""

_AUDIT_CTE = f"""
{POLICY_CTE}, {CYCLES_CTE},
audit AS (
    SELECT sku_id, service_level_target AS target, safety_stock, reorder_point, abc_class,
           count(cycle_id) AS cycles,
           count(*) FILTER (lead_time_demand > reorder_point) AS stockouts,
           (cycles - stockouts) / nullif(cycles, 0) AS achieved
    FROM policy LEFT JOIN finished USING (sku_id) GROUP BY 1, 2, 3, 4, 5
)"""

REPLENISHMENT_PLAN = f"""
WITH {POLICY_CTE}
SELECT sku_id, category, abc_class, annual_demand_units, unit_cost_inr, annual_value_inr, EOQ,
       {rounded("annual_demand_units / nullif(EOQ, 0)", 1)} AS orders_per_year,
       safety_stock, reorder_point,
       {whole("annual_demand_units / nullif(EOQ, 0) * ordering_cost_inr")} AS annual_ordering_cost,
       annual_holding_cost, service_level_target
FROM policy
"""

SAFETY_STOCK = f"""
WITH {POLICY_CTE}
SELECT sku_id, z,
       CASE WHEN daily_demand_std >= 0 AND isfinite(daily_demand_std) AND lead_time_days >= 0
            THEN daily_demand_std * sqrt(lead_time_days) END AS sigma,
       ceil(z * sigma)::BIGINT AS safety_stock,
       CASE WHEN annual_demand_units >= 0
            THEN ceil(annual_demand_units / 360 * lead_time_days + safety_stock)::BIGINT
       END AS reorder_point
FROM skus LEFT JOIN factors USING (service_level_target)
"""

ABC_CLASSIFY = f"""
SELECT sku_id, annual_value_inr, value_rank, cum_value_share, abc_class FROM ({abc_classification_sql("skus")})
"""

ABC_SUMMARY = f"""
WITH {POLICY_CTE}
SELECT abc_class, count(*) AS skus,
       {rounded("100 * sum(annual_value_inr) / nullif(sum(sum(annual_value_inr)) OVER (), 0)", 1)}
           AS value_share_pct,
       sum(annual_holding_cost)::BIGINT AS total_holding_inr
FROM policy GROUP BY abc_class
"""

TOP_VALUE_SKUS = f"""
SELECT sku_id, category, row_number() OVER (PARTITION BY category ORDER BY value_rank)::INT AS rank,
       annual_value_inr
FROM ({abc_classification_sql("skus")}) QUALIFY rank <= 15
"""

ABC_MIGRATION = f"""
SELECT sku_id, earlier.abc_class AS old_class, later.abc_class AS new_class
FROM ({abc_classification_sql("skus")}) earlier
FULL JOIN ({abc_classification_sql(f"({UPDATED_MASTER})")}) later USING (sku_id)
WHERE old_class IS DISTINCT FROM new_class
"""

EXPECTED_SERVICE_LEVEL = f"""
WITH {POLICY_CTE}
SELECT sku_id, service_level_target AS target, safety_stock, reorder_point,
       if(sigma = 0, 1, {normal_cdf("cover")}) AS expected_service
FROM (SELECT *, (reorder_point - annual_demand_units / 360 * lead_time_days) / sigma AS cover
      FROM policy)
"""

SERVICE_LEVEL_AUDIT = f"WITH {_AUDIT_CTE} SELECT * EXCLUDE (abc_class) FROM audit"

ABC_SERVICE_GAPS = f"""
WITH {_AUDIT_CTE}
SELECT abc_class, count(*) AS skus, sum(cycles)::BIGINT AS cycles,
       sum(stockouts)::BIGINT AS stockouts,
       sum(cycles - stockouts) / nullif(sum(cycles), 0) AS achieved,
       count(*) FILTER (audit.achieved < target) AS skus_below_target
FROM audit GROUP BY abc_class
"""

DEMAND_HISTOGRAM = f"""
WITH {CYCLES_CTE},
ranges AS (
    SELECT sku_id, if(count(DISTINCT lead_time_demand) = 1, 0.5, 0)::DOUBLE AS pad,
           min(lead_time_demand) - pad AS lo, max(lead_time_demand) + pad AS hi
    FROM finished GROUP BY sku_id
)
SELECT sku_id, bin, lo + bin * (hi - lo) / 40 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 40 AS bin_high, count(*) AS cycles
FROM (SELECT *, least(floor(40 * (lead_time_demand - lo) / (hi - lo)), 39)::INT AS bin
      FROM finished JOIN ranges USING (sku_id))
GROUP BY sku_id, bin, lo, hi
"""

OBSERVED_REORDER_POINT = f"""
WITH {CYCLES_CTE}
SELECT sku_id, service_level_target AS target, count(*) AS cycles,
       list_sort(list(lead_time_demand))[ceil(service_level_target * count(*))::BIGINT]
           AS observed_reorder_point
FROM skus JOIN finished USING (sku_id)
WHERE service_level_target > 0 AND service_level_target < 1
GROUP BY sku_id, service_level_target
"""

DEMAND_DRIVEN_REORDER_POINT = f"""
WITH {POLICY_CTE}, {WEEKS_CTE},
observed AS (
    SELECT series_id AS sku_id, sum(demand_cartons)::BIGINT AS observed_annual_demand,
           stddev_samp(demand_cartons) / sqrt(7) AS observed_daily_std
    FROM weeks WHERE n >= 52 AND n - i < 52 GROUP BY series_id
)
SELECT observed.*, reorder_point,
       ceil(observed_annual_demand / 360 * lead_time_days
            + ceil(z * (observed_daily_std * sqrt(lead_time_days))))::BIGINT AS new_reorder_point,
       new_reorder_point - reorder_point AS change_units
FROM observed JOIN policy USING (sku_id)
"""

RANKED_PLAN = f"""
WITH {POLICY_CTE}
SELECT value_rank AS position, sku_id, EOQ, safety_stock, reorder_point, annual_value_inr,
       value_rank, cum_value_share, abc_class
FROM policy
"""

# Simulate one week per recursive step, tracking open orders in a list.
POLICY_SIMULATION = f"""
WITH {POLICY_CTE}, {WEEKS_CTE},
replay(sku_id, i, stock, pending, wanted, shortage, ordered) AS (
    SELECT sku_id, 0::BIGINT, reorder_point + EOQ, []::BIGINT[][], 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM policy WHERE EOQ > 0
    UNION ALL
    SELECT sku_id, turn, closing, list_append(waiting, [due, placed]), demand_cartons,
           greatest(0, demand_cartons - greatest(0, opening)), placed
    FROM (
        SELECT sku_id, weeks.i AS turn, demand_cartons,
               week_no + greatest(1, ceil(lead_time_days / 7))::BIGINT AS due,
               [o FOR o IN pending IF o[1] > week_no] AS waiting,
               stock + coalesce(list_sum([o[2] FOR o IN pending IF o[1] <= week_no]), 0) AS opening,
               opening - demand_cartons AS closing,
               stock - demand_cartons + coalesce(list_sum([o[2] FOR o IN pending]), 0) AS cover,
               if(cover > reorder_point, 0, ((reorder_point - cover) // EOQ + 1) * EOQ) AS placed
        FROM replay JOIN policy USING (sku_id)
        JOIN weeks ON series_id = sku_id AND weeks.i = replay.i + 1
    )
)
SELECT sku_id, EOQ, reorder_point, count(*) AS weeks, count(*) FILTER (ordered > 0) AS orders,
       sum(ordered)::BIGINT AS units_ordered, sum(shortage)::BIGINT AS short_units,
       count(*) FILTER (shortage > 0) AS stockout_weeks,
       1 - sum(shortage) / nullif(sum(greatest(wanted, 0)), 0) AS fill_rate,
       avg(greatest(stock, 0)) AS mean_on_hand
FROM replay JOIN policy USING (sku_id) WHERE i > 0 GROUP BY 1, 2, 3
"""
