"""Test Holt-Winters against a reference implementation and backtest both forecasting models."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from stockwright.models.trees import BoostingSettings
from stockwright.operators import demand
from stockwright.plans import forecasting as plans
from stockwright.plans.forecasting_sql import WEEKS_CTE
from stockwright.session import session_settings, create_small_dataframe
from tests.support import LARGE_DATA_CONF, collect_by_key, connect_duckdb

FAST_BOOSTING_SETTINGS = BoostingSettings(trees=25, rate=0.3)


def make_weekly_demand_df(spark, **series):
    rows = [
        (series_id, week, int(value), 0, int(week % 52 == 3))
        for series_id, values in series.items()
        for week, value in enumerate(values, 1)
    ]
    flag_fields = "promo_flag int, festival_flag int"
    schema = f"series_id string, week_no long, demand_cartons long, {flag_fields}"
    return create_small_dataframe(spark, rows, schema)


def load_demand_histories(input_dir):
    query = "SELECT series_id, list(demand_cartons ORDER BY i) FROM weeks GROUP BY series_id"
    return dict(connect_duckdb(input_dir).sql(f"WITH {WEEKS_CTE} {query}").fetchall())


def collect_by_series(df):
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.week_no):
        groups[row.series_id].append(row)
    return groups


def sum_squared_errors(values, alpha, beta, gamma, level, trend, seasonals):
    seasonals, sse = list(seasonals), 0
    for week, value in enumerate(values):
        seasonal = seasonals[week % 52]
        sse += (value - level - trend - seasonal) ** 2
        new_level = alpha * (value - seasonal) + (1 - alpha) * (level + trend)
        seasonals[week % 52] = gamma * (value - level - trend) + (1 - gamma) * seasonal
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return sse


def test_holt_winters_sse_is_correct_and_no_worse_than_grid_search(
    spark, odd_inputs, tmp_path
):
    fits = collect_by_key(
        plans.holt_winters_fit(spark, odd_inputs, str(tmp_path)), "series_id"
    )
    assert fits.keys() == load_demand_histories(odd_inputs).keys()
    assert {fit.status for fit in fits.values()} == {"fitted", "too_short"}
    for series_id, values in load_demand_histories(odd_inputs).items():
        fit = fits[series_id]
        if len(values) < 104:
            assert fit[1:] == (len(values), "too_short", *[None] * 7)
            continue
        assert 0 <= fit.beta <= fit.alpha <= 1 and 0 <= fit.gamma <= 1 - fit.alpha
        assert fit.sse == pytest.approx(sum_squared_errors(values, *fit[3:9]))
        level = np.mean(values[:52])
        initial_state = (
            level,
            (np.mean(values[52:104]) - level) / 52,
            np.array(values[:52]) - level,
        )
        grid = [w for w in product(range(11), repeat=3) if w[1] <= w[0] <= 10 - w[2]]
        assert fit.sse <= min(
            sum_squared_errors(values, *np.array(w) / 10, *initial_state) for w in grid
        )


def follows_last_season(forecasts, history):
    def is_within_tolerance(rows, values):
        abs_errors = [
            abs(row.forecast_cartons - y) for row, y in zip(rows, values[-52:])
        ]
        return np.mean(abs_errors) < np.mean(values) / 3

    return (
        np.mean(
            [
                is_within_tolerance(rows, history[series_id])
                for series_id, rows in forecasts.items()
            ]
        )
        > 0.5
    )


def test_default_job_beats_mean_baseline_and_reports_short_series(
    spark, medium_inputs, tmp_path
):
    forecasts = collect_by_series(
        plans.forecast_demand(spark, medium_inputs, str(tmp_path))
    )
    history = load_demand_histories(medium_inputs)
    assert forecasts.keys() == {
        series_id for series_id, values in history.items() if len(values) >= 104
    }
    assert follows_last_season(forecasts, history)
    for rows in forecasts.values():
        half_widths = {r.hi_95 - r.forecast_cartons for r in rows} | {
            r.forecast_cartons - r.lo_95 for r in rows
        }
        assert len(rows) == 12 and len(half_widths) == 1

    backtests = collect_by_series(spark.read.parquet(f"{tmp_path}/Backtest_26wk"))
    short_series = collect_by_key(
        spark.read.parquet(f"{tmp_path}/details/Short_Series"), "series_id"
    )
    assert backtests.keys() == history.keys() - short_series.keys()
    for model in ("holt_winters", "gradient_boosting"):
        beats_baseline = []
        for series_id, rows in backtests.items():
            assert [row.actual for row in rows] == history[series_id][-26:]
            mean = np.mean(history[series_id][:-26])
            scored_rows = [row for row in rows if row[model] is not None]
            beats_baseline.append(
                sum(
                    abs(r.actual - mean) - abs(r.actual - r[model]) for r in scored_rows
                )
                > 0
            )
        assert np.mean(beats_baseline) > 0.5

    assert spark.read.parquet(f"{tmp_path}/Model_Comparison").count() == 2 * len(
        backtests
    )
    importances = collect_by_key(
        spark.read.parquet(f"{tmp_path}/GB_Feature_Importance"), "feature"
    )
    assert importances.keys() == set(demand.FEATURES)
    assert sum(row.importance for row in importances.values()) == pytest.approx(
        1, abs=0.001
    )
    assert (
        sum(
            importances[name].importance
            for name in demand.LAG_FEATURES + demand.ROLLING_MEAN_FEATURES
        )
        > 0.5
    )


def test_boosting_reports_handle_edge_case_rows(spark, odd_inputs):
    settings = BoostingSettings(trees=5, rate=0.5)
    history = load_demand_histories(odd_inputs)
    forecasts = collect_by_series(
        plans.build_recursive_boosted_forecast(spark, odd_inputs, settings)
    )
    assert forecasts.keys() == {
        series_id for series_id, values in history.items() if len(values) >= 52
    }
    assert follows_last_season(forecasts, history)
    with session_settings(spark, LARGE_DATA_CONF):
        rerun_df = plans.build_recursive_boosted_forecast(spark, odd_inputs, settings)
        assert collect_by_series(rerun_df) == forecasts

    null_flag_predicate = "promo_flag + festival_flag IS NULL"
    query = f"WITH {WEEKS_CTE} SELECT series_id, week_no FROM weeks WHERE {null_flag_predicate}"
    null_flag_keys = set(connect_duckdb(odd_inputs).sql(query).fetchall())
    for row in plans.build_backtest_table(spark, odd_inputs, settings).collect():
        assert (row.gradient_boosting is None) == (row[:2] in null_flag_keys)

    ranked = (
        plans.compute_demand_feature_importance(spark, odd_inputs, settings)
        .orderBy("rank")
        .collect()
    )
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
