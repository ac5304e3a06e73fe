"""DuckDB SQL equivalents of the supplier reports."""

from stockwright.plans.common_sql import normal_cdf, rounded, t_upper_tail

LOTS_CTE = """
lots AS (
    SELECT DISTINCT *, defects / sample_size AS p_hat FROM inspections
    WHERE vendor IS NOT NULL AND week IS NOT NULL AND sample_size > 0
      AND defects BETWEEN 0 AND sample_size
)"""

DELIVERIES_CTE = """
deliveries AS (
    SELECT DISTINCT * FROM lead_times
    WHERE vendor IS NOT NULL AND isfinite(lead_time_days) AND lead_time_days >= 0
)"""

DEFECT_AGGREGATES = """
count(*) AS lots, sum(sample_size)::BIGINT AS sampled, sum(defects)::BIGINT AS defects,
sum(defects) / sum(sample_size) AS defect_rate"""


def p_chart_cte(baseline: str = "true", monitored: str = "true") -> str:
    """Build CTEs for baseline control limits, monitored points and runs above the centre line."""
    return f"""
{LOTS_CTE},
limits AS (
    SELECT vendor, p_bar, p_bar + 3 * s AS UCL, greatest(p_bar - 3 * s, 0) AS LCL
    FROM (SELECT vendor, sum(defects) / sum(sample_size) AS p_bar,
                 sqrt(p_bar * (1 - p_bar) / (sum(sample_size) / count(*))) AS s
          FROM lots WHERE {baseline} GROUP BY vendor)
),
points AS (
    SELECT inspection_id, vendor, week, p_hat, p_bar, UCL, LCL,
           p_hat NOT BETWEEN LCL AND UCL AS beyond_limits,
           row_number() OVER (PARTITION BY vendor ORDER BY week, inspection_id) AS i
    FROM lots JOIN limits USING (vendor) WHERE {monitored}
),
runs AS (
    SELECT vendor, arg_min(inspection_id, i) AS first_inspection_id, min(week) AS first_week,
           max(week) AS last_week, count(*) AS run_length, max(i) AS i
    FROM (SELECT *, i - row_number() OVER (PARTITION BY vendor ORDER BY i) AS island
          FROM points WHERE p_hat > p_bar)
    GROUP BY vendor, island
)"""


def _minmax_score_sql(column: str, window_spec: str = "") -> str:
    min_expr = f"min({column}) OVER ({window_spec})"
    max_expr = f"max({column}) OVER ({window_spec})"
    return rounded(
        f"100 * (1 - ({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0))", 1
    )


_RATES_CTE = f"{LOTS_CTE}, rates AS (SELECT vendor, {DEFECT_AGGREGATES} FROM lots GROUP BY vendor)"

VENDOR_DEFECT_RATES = f"WITH {_RATES_CTE} SELECT * FROM rates"

P_CHART_LIMITS = f"WITH {p_chart_cte()} SELECT * FROM limits"

P_CHART_POINTS = f"WITH {p_chart_cte()} SELECT * EXCLUDE (i) FROM points"

WORST_VENDOR_CHART = f"""
{P_CHART_POINTS} WHERE vendor = (SELECT vendor FROM limits ORDER BY p_bar DESC, vendor LIMIT 1)
"""

RUN_RULE = f"WITH {p_chart_cte()} SELECT * EXCLUDE (i) FROM runs WHERE run_length >= 8"

SPC_SUMMARY = f"""
WITH {p_chart_cte()}
SELECT vendor, {rounded("min(p_bar)", 4)} AS p_bar, {rounded("min(UCL)", 4)} AS UCL,
       {rounded("min(LCL)", 4)} AS LCL, count(*) FILTER (beyond_limits) AS points_beyond_limits,
       if(max(run_length) >= 8, 'Yes', 'No') AS upward_run_8
FROM points LEFT JOIN runs USING (vendor, i) GROUP BY vendor
"""

BEST_AND_WORST_VENDORS = f"""
WITH {_RATES_CTE}
(SELECT 'best' AS role, vendor, sampled, defect_rate FROM rates
 ORDER BY defect_rate, vendor LIMIT 1)
UNION ALL
(SELECT 'worst', vendor, sampled, defect_rate FROM rates ORDER BY defect_rate DESC, vendor LIMIT 1)
"""

PROPORTION_TEST_VS_BEST = f"""
WITH {_RATES_CTE},
compared AS (
    SELECT *, vendor = first(vendor) OVER w AS is_best,
           (defects + first(defects) OVER w) / (sampled + first(sampled) OVER w) AS q,
           CASE WHEN NOT is_best AND q > 0 AND q < 1
                THEN (defect_rate - first(defect_rate) OVER w)
                     / sqrt(q * (1 - q) * (1 / sampled + 1 / first(sampled) OVER w)) END AS z
    FROM rates WINDOW w AS (ORDER BY defect_rate, vendor)
)
SELECT vendor, {rounded("defect_rate", 4)} AS defect_rate, {rounded("z", 2)} AS z_vs_best,
       {rounded("p", 4)} AS p_value,
       CASE WHEN is_best THEN 'benchmark' WHEN p < 0.05 THEN 'worse than best'
            ELSE 'not distinguishable' END AS verdict_at_5pct
FROM (SELECT *, 2 * (1 - {normal_cdf("z")}) AS p FROM compared)
"""

LEAD_TIME_TEST = f"""
WITH {DELIVERIES_CTE},
moments AS (
    SELECT vendor, nullif(count(*) - 1, 0) AS dof, avg(lead_time_days) AS mean,
           stddev_samp(lead_time_days) AS deviation,
           CASE WHEN count(DISTINCT lead_time_days) > 1
                THEN (mean - 5) / (deviation / sqrt(count(*))) END AS t
    FROM deliveries GROUP BY vendor
)
SELECT vendor, {rounded("mean", 2)} AS mean_lead_time, {rounded("deviation", 2)} AS std_dev,
       {rounded("t", 2)} AS t_stat, {rounded("p", 4)} AS one_sided_p,
       if(p < 0.05, 'breaches promise', 'consistent with promise') AS verdict_at_5pct
FROM (SELECT *, {t_upper_tail("t", "dof")} AS p FROM moments)
"""

VENDOR_SCORECARD = f"""
WITH {_RATES_CTE}, {DELIVERIES_CTE},
times AS (
    SELECT vendor, {rounded("avg(lead_time_days)", 2)} AS mean_lead_time
    FROM deliveries GROUP BY vendor
)
SELECT vendor, defect_rate, mean_lead_time, {_minmax_score_sql("defect_rate")} AS quality_score,
       {_minmax_score_sql("mean_lead_time")} AS delivery_score,
       {rounded("0.6 * quality_score + 0.4 * delivery_score", 1)} AS composite,
       CASE WHEN composite > 70 THEN 'Preferred' WHEN composite > 40 THEN 'Develop'
            WHEN composite <= 40 THEN 'Exit/PIP' END AS tier
FROM rates LEFT JOIN times USING (vendor)
"""

QUARTERLY_QUALITY_SCORES = f"""
WITH {LOTS_CTE},
scores AS (
    SELECT vendor, quarter_no, defect_rate,
           {_minmax_score_sql("defect_rate", "PARTITION BY quarter_no")} AS quality_score
    FROM (SELECT vendor, floor((week - 1) / 13)::BIGINT + 1 AS quarter_no, {DEFECT_AGGREGATES}
          FROM lots GROUP BY 1, 2)
)
SELECT s.*, {rounded("s.quality_score - earlier.quality_score", 1)} AS score_change
FROM scores s
LEFT JOIN scores earlier ON earlier.vendor = s.vendor AND earlier.quarter_no = s.quarter_no - 1
"""
