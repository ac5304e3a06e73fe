"""DuckDB SQL queries for the demand reports."""

from stockwright.plans.common_sql import rounded, whole

LATEST_LOADS = """
SELECT * FROM demand
QUALIFY row_number() OVER (PARTITION BY series_id, week_no ORDER BY loaded_at DESC) = 1
"""

WEEKS_CTE = f"""
weeks AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY week_no) AS i,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM ({LATEST_LOADS}) WHERE demand_cartons IS NOT NULL
)"""

DEMAND_SERIES_AUDIT = f"""
WITH {WEEKS_CTE},
raw AS (
    SELECT series_id, sum(copies)::BIGINT AS raw_rows, count(*) FILTER (loads > 1) AS restated_weeks
    FROM (SELECT series_id, count(*) AS copies, count(DISTINCT loaded_at) AS loads
          FROM demand GROUP BY series_id, week_no)
    GROUP BY series_id
),
usable AS (
    SELECT series_id, count(*) AS n, min(week_no) AS first_week, max(week_no) AS last_week,
           max(gap) AS gap
    FROM (SELECT *, lead(week_no) OVER (PARTITION BY series_id ORDER BY i) - week_no - 1 AS gap
          FROM weeks)
    GROUP BY series_id
)
SELECT raw.*, coalesce(n, 0) AS weeks, first_week, last_week,
       coalesce(last_week - first_week + 1 - n, 0) AS missing_weeks,
       coalesce(gap, 0) AS longest_gap,
       CASE WHEN n >= 130 THEN 'backtest' WHEN n >= 104 THEN 'forecast_only'
            ELSE 'too_short' END AS status
FROM raw LEFT JOIN usable USING (series_id)
"""

RECENT_DEMAND = (
    f"WITH {WEEKS_CTE} SELECT * EXCLUDE (loaded_at, i, n) FROM weeks WHERE n - i < 10"
)

DEMAND_FEATURES = f"""
WITH {WEEKS_CTE}
SELECT series_id, week_no, demand_cartons, promo_flag, festival_flag,
       {", ".join(f"lag(demand_cartons, {k}) OVER w AS lag_{k}" for k in (1, 2, 4, 13, 52))},
       avg(demand_cartons) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_mean_4,
       avg(demand_cartons) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS roll_mean_13,
       ((week_no % 52 + 52) % 52)::INT AS week_of_year,
       sin(2 * pi() * week_of_year / 52) AS sin_w, cos(2 * pi() * week_of_year / 52) AS cos_w
FROM weeks WINDOW w AS (PARTITION BY series_id ORDER BY i)
QUALIFY i > 52 AND promo_flag IS NOT NULL AND festival_flag IS NOT NULL
"""

HOLDOUT_SPLIT = f"""
WITH {WEEKS_CTE}
SELECT series_id, week_no, demand_cartons, (n - i + 1)::INT AS rows_from_end,
       if(n - i < 26, 'test', 'train') AS split
FROM weeks
"""

FORECAST_ACCURACY = f"""
WITH {WEEKS_CTE},
holdout AS (
    SELECT series_id, demand_cartons AS actual, unnest(['seasonal_naive', 'last_value']) AS model,
           unnest([i - 52, n - 26]) AS i
    FROM weeks WHERE n >= 78 AND n - i < 26
)
SELECT series_id, model,
       {rounded("100 * avg(abs(actual - demand_cartons) / nullif(actual, 0))", 2)}
           AS MAPE_holdout_pct,
       {rounded("sqrt(avg((actual - demand_cartons) ^ 2))", 1)} AS RMSE_holdout
FROM holdout JOIN weeks USING (series_id, i)
GROUP BY series_id, model
"""

# Seasonal components form a FIFO queue: each step pops the first and appends its updated value.
_HOLT_WINTERS_CTE = f"""
RECURSIVE {WEEKS_CTE},
starts AS (
    SELECT series_id, avg(demand_cartons) FILTER (i <= 52) AS first_mean,
           avg(demand_cartons) FILTER (i > 52) AS second_mean,
           list(demand_cartons ORDER BY i) FILTER (i <= 52) AS first_season
    FROM weeks WHERE n >= 104 AND i <= 104 GROUP BY series_id
),
smoothed(series_id, i, fitted, level, trend, seasonals) AS (
    SELECT series_id, 0::BIGINT, NULL::DOUBLE, first_mean, (second_mean - first_mean) / 52,
           list_transform(first_season, lambda y: y - first_mean)
    FROM starts
    UNION ALL
    SELECT series_id, i + 1, expected, level + (trend + 0.3 * e), trend + 0.03 * e,
           list_append(seasonals[2:], seasonals[1] + 0.2 * e)
    FROM (SELECT s.*, level + trend + seasonals[1] AS expected, demand_cartons - expected AS e
          FROM smoothed s JOIN weeks w ON w.series_id = s.series_id AND w.i = s.i + 1)
)"""

HOLT_WINTERS_FITTED = f"""
WITH {_HOLT_WINTERS_CTE}
SELECT series_id, week_no, demand_cartons AS actual, fitted, level, trend
FROM smoothed JOIN weeks USING (series_id, i)
"""

HOLT_WINTERS_FORECAST = f"""
WITH {_HOLT_WINTERS_CTE},
ends AS (
    SELECT *, stddev_pop(demand_cartons - fitted) OVER (PARTITION BY series_id) AS deviation
    FROM smoothed JOIN weeks USING (series_id, i) QUALIFY i = n
)
SELECT series_id, week_no + h AS week_no,
       {whole("level + h * trend + seasonals[h]")} AS forecast_cartons,
       {whole("forecast_cartons - 1.96 * deviation")} AS lo_95,
       {whole("forecast_cartons + 1.96 * deviation")} AS hi_95
FROM (SELECT *, unnest(range(1, 13)) AS h FROM ends)
"""
