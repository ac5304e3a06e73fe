"""DuckDB batch queries for the expected final output of the streaming jobs."""

from stockwright.operators.demand import LAGS
from stockwright.plans.baskets_sql import PAIRS_CTE
from stockwright.plans.forecasting_sql import WEEKS_CTE
from stockwright.plans.inventory_sql import CYCLES_CTE, POLICY_CTE
from stockwright.plans.suppliers_sql import (
    DELIVERIES_CTE,
    LOTS_CTE,
    DEFECT_AGGREGATES,
    p_chart_cte,
)

_MONITORING_CTE = p_chart_cte(baseline="week <= 52", monitored="week > 52")

VENDOR_TOTALS = f"WITH {LOTS_CTE} SELECT vendor, week, {DEFECT_AGGREGATES} FROM lots GROUP BY vendor, week"

NEXT_WEEK_FEATURES = f"""
WITH {WEEKS_CTE}
SELECT series_id, max(week_no) + 1 AS week_no,
       {", ".join(f"max(demand_cartons) FILTER (i + {lag} = n + 1) AS lag_{lag}" for lag in LAGS)},
       avg(demand_cartons) FILTER (n >= 4 AND n - i < 4) AS roll_mean_4,
       avg(demand_cartons) FILTER (n >= 13 AND n - i < 13) AS roll_mean_13
FROM weeks GROUP BY series_id
"""

CONTROL_ALERTS = f"""
WITH {_MONITORING_CTE}
SELECT inspection_id, vendor, week, p_hat, if(p_hat < LCL, 'low', 'high') AS side,
       if(p_hat < LCL, LCL, UCL) AS crossed_limit
FROM points WHERE beyond_limits
"""

RUN_STATUS = f"""
WITH {_MONITORING_CTE}
SELECT vendor, count(*) AS points, coalesce(max(run_length), 0) AS longest_run,
       arg_max(coalesce(run_length, 0), i) AS current_run, current_run >= 8 AS alarm
FROM points LEFT JOIN runs USING (vendor, i) GROUP BY vendor
"""

WEEKLY_LEAD_TIMES = f"""
WITH {DELIVERIES_CTE}
SELECT vendor, date_trunc('week', received_at)::DATE AS week_start, count(*) AS deliveries,
       count(*) FILTER (lead_time_days > 5) AS over_promise, avg(lead_time_days) AS mean_lead_time,
       max(lead_time_days) AS max_lead_time
FROM deliveries GROUP BY 1, 2
"""

SERVICE_SHORTFALLS = f"""
WITH {POLICY_CTE}, {CYCLES_CTE}
SELECT sku_id, window_start, count(*) AS cycles,
       count(*) FILTER (lead_time_demand > reorder_point) AS stockouts,
       (cycles - stockouts) / cycles AS achieved
FROM (SELECT *, date_trunc('week', closed_at)::DATE - unnest([0, 7, 14, 21]) AS window_start
      FROM finished JOIN policy USING (sku_id))
GROUP BY sku_id, window_start, service_level_target HAVING achieved < service_level_target
"""

BASKET_PAIRS = f"""
WITH {PAIRS_CTE}
SELECT item AS item_a, partner AS item_b, baskets FROM pairs WHERE item < partner AND baskets >= 5
"""
