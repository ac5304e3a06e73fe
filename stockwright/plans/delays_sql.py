"""DuckDB reference queries for the delay models' training data and scorable shipments."""

from stockwright.operators.delays import FOREST_SETTINGS, NUMERIC_FEATURES


def _standardize_sql(column: str) -> str:
    stddev_expr = f"(SELECT coalesce(nullif(stddev_pop({column}), 0), 1) FROM history)"
    return f"({column} - (SELECT avg({column}) FROM history)) / {stddev_expr} AS z_{column}"


_HISTORY_CTE = f"""
WITH complete AS (
    SELECT DISTINCT * FROM shipments
    WHERE {" AND ".join(f"isfinite({column}::DOUBLE)" for column in NUMERIC_FEATURES)}
      AND weather IS NOT NULL AND carrier IS NOT NULL
),
history AS (SELECT * FROM complete WHERE delayed IN (0, 1))"""

DELAY_DESIGN = f"""{_HISTORY_CTE}
SELECT shipment_id, {", ".join(map(_standardize_sql, NUMERIC_FEATURES))},
       list_transform(weathers[2:], lambda level: (level = weather)::INT)
           || list_transform(carriers[2:], lambda level: (level = carrier)::INT) AS indicators,
       list_contains(weathers, weather) AND list_contains(carriers, carrier) AS known_levels
FROM (SELECT *, (SELECT list_sort(list(DISTINCT weather)) FROM history) AS weathers,
             (SELECT list_sort(list(DISTINCT carrier)) FROM history) AS carriers
      FROM complete)
WHERE weathers IS NOT NULL
"""

LEVEL_COVERAGE = f"""{_HISTORY_CTE},
book AS (
    SELECT DISTINCT *, shipment_id IN (SELECT shipment_id FROM history) AS labelled FROM shipments
),
levels AS (
    SELECT 'weather' AS feature, weather AS level, labelled, delayed FROM book
    UNION ALL SELECT 'carrier', carrier, labelled, delayed FROM book
)
SELECT feature, level, count(*) AS shipments, count(*) FILTER (labelled) AS history_rows,
       avg(delayed) FILTER (labelled) AS delayed_share,
       -- Up to {FOREST_SETTINGS.max_rows} labelled shipments, the trees are grown on all of them.
       history_rows AS fitted_rows,
       CASE WHEN history_rows = 0 THEN 'unseen'
            WHEN history_rows < {FOREST_SETTINGS.min_leaf} THEN 'thin'
            ELSE 'learned' END AS status
FROM levels WHERE level IS NOT NULL
GROUP BY feature, level
"""

# Random forest outputs that must not depend on the training sample or seed.
SCORABLE_SHIPMENTS = f"""{_HISTORY_CTE}
SELECT DISTINCT shipment_id, delayed,
       shipment_id IN (SELECT shipment_id FROM complete
                       WHERE weather IN (SELECT weather FROM history)
                         AND carrier IN (SELECT carrier FROM history)) AS scored
FROM shipments
"""

FOREST_FEATURES = f"""{_HISTORY_CTE}
SELECT unnest({list(NUMERIC_FEATURES)}) AS feature
UNION SELECT 'weather_' || weather FROM history WHERE weather > (SELECT min(weather) FROM history)
UNION SELECT 'carrier_' || carrier FROM history WHERE carrier > (SELECT min(carrier) FROM history)
"""

SPLIT_SIZES = f"""{_HISTORY_CTE}
SELECT count(*) - (count(*) + 3) // 4 AS train_rows, (count(*) + 3) // 4 AS test_rows FROM history
"""
