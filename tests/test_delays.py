"""Test the delay models against an independent reference fit and on held-out shipments."""

import math
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from stockwright.operators import delays
from stockwright.operators.delays import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from stockwright.plans import delays as plans
from stockwright.plans import ingestion, streams
from stockwright.session import session_settings
from tests import brute_force, odd_rows
from tests.support import assert_rows_equal, collect_by_key, write_inputs

FAST_FOREST_SETTINGS = replace(delays.FOREST_SETTINGS, trees=24, max_depth=6)


def load_labelled_history(input_dir):
    rows = brute_force.read_complete_rows(
        f"{input_dir}/shipments.parquet", NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    return rows[rows.delayed.isin([0, 1])]


def test_odds_ratios_and_streaming_scores_match_reference_fit(spark, odd_inputs):
    history = load_labelled_history(odd_inputs)
    x = brute_force.build_design_matrix(
        brute_force.z_scores(history[[*NUMERIC_FEATURES]]),
        history[[*CATEGORICAL_FEATURES]],
    )
    beta = brute_force.fit_logistic_regression(x.to_numpy(), history.delayed.to_numpy())
    assert_rows_equal(
        plans.odds_ratios(spark, odd_inputs),
        zip(x.columns[1:], np.exp(beta[1:]).round(3)),
    )

    scores = collect_by_key(
        streams.stream_delay_scores(spark, odd_inputs), "shipment_id"
    )
    streamed_risks = [
        scores[shipment_id].delay_risk for shipment_id in history.shipment_id
    ]
    assert streamed_risks == pytest.approx(
        1 / (1 + np.exp(-x.to_numpy() @ beta)), rel=1e-9
    )
    assert len(scores) == 500 and scores["T0050"].delay_risk is None


def test_single_class_yields_no_logistic_model_and_constant_forest_scores(
    spark, tmp_path
):
    rows = [{**row, "delayed": 0} for row in odd_rows.tables()["shipments"][:80]]
    input_dir = write_inputs(tmp_path, shipments=rows)
    assert plans.odds_ratios(spark, input_dir).count() == 0
    risks = {
        row.delay_risk
        for row in plans.score_shipments(
            spark, input_dir, FAST_FOREST_SETTINGS
        ).collect()
    }
    assert risks == {0.0, None}


def test_stratified_split_covers_all_labelled_shipments(spark, odd_inputs):
    assignments = collect_by_key(
        plans.stratified_split(spark, odd_inputs), "shipment_id"
    )
    assert assignments.keys() == set(load_labelled_history(odd_inputs).shipment_id)
    assert sum(row.split == "test" for row in assignments.values()) == math.ceil(
        len(assignments) / 4
    )


def test_scores_are_calibrated_and_match_watchlist(spark, odd_inputs):
    scores = collect_by_key(
        plans.score_shipments(spark, odd_inputs, FAST_FOREST_SETTINGS), "shipment_id"
    )
    complete = brute_force.read_complete_rows(
        f"{odd_inputs}/shipments.parquet", NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    scorable_ids = set(complete.shipment_id[complete.carrier != "Unlabelled"])
    assert len(scores) == 500
    for shipment_id, row in scores.items():
        assert (
            row.scored == (shipment_id in scorable_ids) == (row.delay_risk is not None)
        )
    history = load_labelled_history(odd_inputs)
    risks = [scores[shipment_id].delay_risk for shipment_id in history.shipment_id]
    assert np.mean(risks) == pytest.approx(history.delayed.mean(), abs=0.05)

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        watchlist = (
            plans.risk_watchlist(spark, odd_inputs, FAST_FOREST_SETTINGS)
            .orderBy("rank")
            .collect()
        )
    expected = sorted(
        (-scores[shipment_id].delay_risk, shipment_id) for shipment_id in scorable_ids
    )[:15]
    assert [(-row.delay_risk, row.shipment_id) for row in watchlist] == expected


def test_feature_importance_ranks_informative_features_highest(spark, odd_inputs):
    ranked = collect_by_key(
        plans.compute_delay_feature_importance(spark, odd_inputs, FAST_FOREST_SETTINGS),
        "feature",
    )
    assert {ranked["distance_km"].rank, ranked["congestion_index"].rank} == {1, 2}
    assert ranked["load_tonnes"].importance == 0
    assert sum(row.importance for row in ranked.values()) == pytest.approx(1, abs=0.001)


def test_job_with_default_forest_meets_holdout_auc_threshold(
    spark, medium_inputs, tmp_path
):
    metrics = collect_by_key(
        plans.predict_delays(spark, medium_inputs, str(tmp_path)), "model"
    )
    num_rows = len(load_labelled_history(medium_inputs))
    assert metrics.keys() == {"Logistic Regression", "Random Forest"}
    for row in metrics.values():
        assert (
            row.tn + row.fp + row.fn + row.tp
            == row.test_rows
            == math.ceil(num_rows / 4)
        )
        assert row.train_rows + row.test_rows == num_rows
        assert row.ROC_AUC > 0.75

    rf_metrics = metrics["Random Forest"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/RF_Confusion_Matrix"),
        [
            ("Actual: On-time", rf_metrics.tn, rf_metrics.fp),
            ("Actual: Delayed", rf_metrics.fn, rf_metrics.tp),
        ],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/Risk_Watchlist")
        .filter("delay_risk > 0.6")
        .count()
        == 15
    )
    unlabelled_df = spark.read.parquet(f"{tmp_path}/details/Scored_Shipments").filter(
        "delayed IS NULL"
    )
    assert unlabelled_df.filter("scored").count() > 0


def test_every_shipment_is_routed_to_exactly_one_table(spark, odd_inputs, tmp_path):
    ingestion.quarantine_shipments(spark, odd_inputs, str(tmp_path))
    history, live, quarantined = (
        collect_by_key(spark.read.parquet(f"{tmp_path}/{name}"), "shipment_id")
        for name in ("History", "Live", "Quarantine")
    )
    assert history.keys() == set(load_labelled_history(odd_inputs).shipment_id)
    assert sorted([*history, *live, *quarantined]) == [f"T{i:04}" for i in range(500)]
    assert all(row.reason for row in quarantined.values())


def test_forest_trees_are_fully_grown_on_capped_sample(spark, medium_inputs):
    shipments_df = delays.prepare_shipments(
        spark.read.parquet(f"{medium_inputs}/shipments.parquet")
    )
    settings = replace(delays.FOREST_SETTINGS, trees=4, max_rows=4000)
    forest = delays.fit_delay_forest(
        delays.filter_labelled_shipments(shipments_df), settings
    )
    depths = [
        tree.depth for subforest in forest.groves for tree in subforest.model().trees
    ]
    assert (
        forest.fitted_rows
        == 4000
        < forest.design.rows
        == len(load_labelled_history(medium_inputs))
    )
    assert 10 < min(depths) and max(depths) < settings.max_depth


def compute_expected_quarter_row(train, test):
    """Compute a quarter's expected metrics using an independent fit and pairwise ROC AUC."""
    scorable = test[test.weather.isin(train.weather) & test.carrier.isin(train.carrier)]
    combined = pd.concat([train, scorable])
    train_numeric = train[[*NUMERIC_FEATURES]]
    scales = train_numeric.std(ddof=0).where(train_numeric.nunique() > 1, 1)
    scaled = (combined[[*NUMERIC_FEATURES]] - train_numeric.mean()) / scales
    x = brute_force.build_design_matrix(scaled, combined[[*CATEGORICAL_FEATURES]])
    x_train, x_test = np.split(x.to_numpy(), [len(train)])
    beta = brute_force.fit_logistic_regression(x_train, train.delayed.to_numpy())
    risk = 1 / (1 + np.exp(-x_test @ beta))
    is_delayed = scorable.delayed.to_numpy() == 1
    auc = (np.sign(risk[is_delayed, None] - risk[~is_delayed]).mean() + 1) / 2
    metrics = (
        is_delayed.mean(),
        risk.mean(),
        is_delayed[risk >= 0.5].mean(),
        (risk[is_delayed] >= 0.5).mean(),
        auc,
    )
    return len(train), len(scorable), len(test) - len(scorable), *metrics


def test_each_quarter_is_evaluated_with_model_trained_on_prior_quarters(
    spark, tmp_path
):
    shipments = list(
        {row["shipment_id"]: row for row in odd_rows.tables()["shipments"]}.values()
    )
    quarters = [
        (shipments[:20], datetime(2023, 12, 31, 23, 59), {"delayed": 0}),
        (shipments[20:250], datetime(2024, 1, 1), {}),
        (shipments[250:360], datetime(2024, 6, 30, 23, 59), {}),
        (shipments[360:380], datetime(2024, 4, 1), {"carrier": "Newcomer"}),
        (shipments[380:480], datetime(2024, 11, 5), {}),
        (shipments[480:], datetime(2025, 2, 2), {"weather": "Hail"}),
    ]
    rows = [
        row | {"dispatched_at": ts} | overrides
        for batch, ts, overrides in quarters
        for row in batch
    ]
    input_dir = write_inputs(tmp_path, shipments=rows + rows[::3])
    history = load_labelled_history(input_dir)
    quarter = history.dispatched_at.dt.to_period("Q").dt.start_time.dt.date
    expected = [
        (
            start,
            *compute_expected_quarter_row(
                history[quarter < start], history[quarter == start]
            ),
        )
        for start in (date(2024, 4, 1), date(2024, 10, 1))
    ]
    last_start = date(2025, 1, 1)
    expected.append(
        (
            last_start,
            int((quarter < last_start).sum()),
            0,
            int((quarter == last_start).sum()),
            *[None] * 5,
        )
    )
    assert_rows_equal(plans.monitor_delay_model(spark, input_dir), expected, 1e-7)
