"""Test permutation importance and feature effects against NumPy and single-row predictions."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from stockwright.models.linear import fit_least_squares
from stockwright.operators import delays
from stockwright.operators.explanations import (
    compute_feature_effects,
    compute_permutation_importance,
    build_permuted_rows,
    compute_baseline_values,
)
from stockwright.plans import delays as delay_plans
from stockwright.session import create_small_dataframe
from stockwright.sources.storage import materialize
from stockwright.sources.tables import read_input
from tests.support import assert_rows_equal, collect_by_key

SMALL_FOREST_SETTINGS = replace(delays.FOREST_SETTINGS, trees=3, max_depth=5)
SURCHARGES = {"east": 0, "north": 40, "west": -15}
SCHEMA = "id long, x double, noise double, zone string, y double"


def compute_tariff(x, zone):
    return 10 * x + SURCHARGES[zone]


@pytest.fixture(scope="module")
def priced(spark):
    rng = np.random.default_rng(0)
    zones = rng.choice(list(SURCHARGES), 200, p=[0.2, 0.5, 0.3]).tolist()
    features = zip(
        rng.uniform(0, 50, 200).tolist(), rng.normal(size=200).tolist(), zones
    )
    rows = [
        (n, x, noise, zone, compute_tariff(x, zone))
        for n, (x, noise, zone) in enumerate(features)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def exact_model(priced):
    return fit_least_squares(priced, ["x", "noise"], ["zone"], "y").model


def test_permutation_reorders_only_selected_column(priced, as_if_huge):
    permuted_rows = build_permuted_rows(
        priced.repartition(5), "id", ["x", "zone"]
    ).collect()
    assert_rows_equal(
        build_permuted_rows(priced.coalesce(1), "id", ["x", "zone"]),
        permuted_rows,
        tolerance=0,
    )
    originals = collect_by_key(priced, "id")
    assert Counter(row.feature for row in permuted_rows) == {
        None: 200,
        "x": 200,
        "zone": 200,
    }
    for column in priced.columns:
        permuted_values = [
            row[column] for row in permuted_rows if row.feature == column
        ]
        assert not permuted_values or Counter(permuted_values) == Counter(
            row[column] for row in originals.values()
        )
        assert all(
            row[column] == originals[row.id][column]
            for row in permuted_rows
            if row.feature != column
        )
    assert all(
        row.x != originals[row.id].x for row in permuted_rows if row.feature == "x"
    )


def test_permutation_importance_matches_rmse_of_permuted_rows(
    spark, priced, exact_model
):
    holdout_df = priced.withColumn("y", priced.y + 2)
    errors = {}
    for row in build_permuted_rows(holdout_df, "id", ["x", "noise", "zone"]).collect():
        errors.setdefault(row.feature, []).append(
            row.y - compute_tariff(row.x, row.zone)
        )
    rmse = {
        name: float(np.sqrt(np.mean(np.square(residuals))))
        for name, residuals in errors.items()
    }
    expected = [
        (name, 200, round(rmse[name], 4), round(50 * rmse[name] - 100, 2), rank)
        for rank, name in enumerate(["x", "zone", "noise"], 1)
    ]
    invalid_rows = [
        (-1, None, 0.0, "east", 1.0),
        (-2, 1.0, 0.0, "south", 1.0),
        (-3, 1.0, 0.0, "east", None),
    ]
    with_invalid_df = holdout_df.union(
        create_small_dataframe(spark, invalid_rows, SCHEMA)
    )
    assert_rows_equal(
        compute_permutation_importance(exact_model, with_invalid_df, "id", "y"),
        expected,
    )


def test_linear_model_effects_match_coefficients(spark, priced, exact_model):
    baseline = compute_baseline_values(exact_model.design, priced)
    assert baseline["zone"] == "north"
    rows = [
        (1, 45.0, 3.0, "west", 7.0),
        (2, None, 0.0, "east", 0.0),
        (3, 1.0, 0.0, "south", 0.0),
    ]
    effects_df = compute_feature_effects(
        exact_model, create_small_dataframe(spark, rows, SCHEMA), "id", baseline, 2
    )
    expected = [
        (1, 7.0, "x", "45.0", str(baseline["x"]), 10 * (45 - baseline["x"]), 1),
        (1, 7.0, "noise", "3.0", str(baseline["noise"]), 0.0, 2),
        (1, 7.0, "zone", "west", "north", -55.0, 3),
    ]
    assert_rows_equal(effects_df, expected)


def test_watchlist_explanations_match_per_tree_predictions(spark, odd_inputs):
    shipments_df = materialize(
        delays.prepare_shipments(read_input(spark, odd_inputs, "shipments"))
    )
    history_df = delays.filter_labelled_shipments(shipments_df)
    forest = delays.fit_delay_forest(
        history_df, replace(SMALL_FOREST_SETTINGS, wave_nodes=1)
    )
    history_pdf = history_df.toPandas()
    shipments_by_id = collect_by_key(shipments_df, "shipment_id")
    baseline = {c: round(history_pdf[c].mean(), 3) for c in delays.NUMERIC_FEATURES}
    baseline |= {c: history_pdf[c].mode().min() for c in delays.CATEGORICAL_FEATURES}

    def predict_risk(row):
        levels = forest.design.levels.items()
        features = [row[c] for c in delays.NUMERIC_FEATURES] + [
            row[c] == x for c, xs in levels for x in xs[1:]
        ]
        return np.mean(
            [
                subforest.model().predict(Vectors.dense(features))
                for subforest in forest.groves
            ]
        )

    explanations = delays.explain_watchlist(
        forest, shipments_df, history_df, n=4
    ).collect()
    watchlist = delays.build_risk_watchlist(
        delays.score_shipments(forest, shipments_df), n=4
    ).collect()
    expected_counts = {
        (row.rank, row.shipment_id, row.delay_risk): 8 for row in watchlist
    }
    assert Counter(row[:3] for row in explanations) == expected_counts
    for row in explanations:
        shipment = shipments_by_id[row.shipment_id].asDict()
        expected_effect = predict_risk(shipment) - predict_risk(
            shipment | {row.feature: baseline[row.feature]}
        )
        assert row.effect == pytest.approx(expected_effect, abs=0.00051)
    assert all(row.effect > 0 for row in explanations if row.reason == 1)


def test_distance_and_congestion_have_high_permutation_importance(spark, medium_inputs):
    settings = replace(SMALL_FOREST_SETTINGS, features_per_split="all")
    importance_df = delay_plans.compute_delay_permutation_importance(
        spark, medium_inputs, settings
    )
    features = collect_by_key(importance_df, "feature")
    assert features.keys() == {*delays.NUMERIC_FEATURES, *delays.CATEGORICAL_FEATURES}
    for name in ("distance_km", "congestion_index"):
        assert features[name].rank <= 4 and features[name].rise_pct > 1


def test_rows_unchanged_by_permutation_are_not_rescored(
    priced, exact_model, monkeypatch
):
    scored_counts = []
    original_predict = type(exact_model).predict

    def spy_predict(model, df, output_col):
        scored_counts.append(df.count())
        return original_predict(model, df, output_col)

    monkeypatch.setattr(type(exact_model), "predict", spy_predict)
    north_df = priced.filter("zone = 'north'").withColumn("y", priced.y + 2)
    importances = collect_by_key(
        compute_permutation_importance(exact_model, north_df, "id", "y"), "feature"
    )
    assert scored_counts == [3 * north_df.count()]
    assert importances["zone"][1:4] == (north_df.count(), 2.0, 0.0)
