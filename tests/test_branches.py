"""Test branch-wise random forest training against a recursive reference tree."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from stockwright.models import branches, trees
from stockwright.models.trees import ForestSettings, TreeEnsemble, fit_forest
from stockwright.session import create_small_dataframe
from tests.support import assert_rows_equal

SCHEMA = "id long, a long, b long, zone string, y long"


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(5)
    a, b, zone = (rng.integers(0, high, 600) for high in (40, 7, 3))
    y = 100 * a + 900 * (zone == 1) * b + rng.integers(0, 2000, 600)
    rows = zip(range(600), a.tolist(), b.tolist(), map(str, zone), y.tolist())
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture
def tiny_branches(monkeypatch):
    monkeypatch.setattr(trees, "_MAX_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(branches, "_BYTES_PER_BRANCH", 3000)
    monkeypatch.setattr(branches, "_BYTES_PER_SCORED_BLOCK", 3000)


def predict_with_reference_tree(x, y, x_test, min_leaf, depth):
    """Fit a tree by exhaustive split search and score x_test. Ties resolve to the first split."""
    best_score = Fraction(int(y.sum()) ** 2, len(y))
    split = None
    for feature in range(x.shape[1] if depth else 0):
        for threshold in np.unique(x[:, feature]):
            is_left = x[:, feature] <= threshold
            if min_leaf <= is_left.sum() <= len(y) - min_leaf:
                score = sum(
                    Fraction(int(child.sum()) ** 2, len(child))
                    for child in (y[is_left], y[~is_left])
                )
                if score > best_score:
                    best_score = score
                    split = (is_left, x_test[:, feature] <= threshold)
    y_pred = np.full(len(x_test), y.mean())
    for mask, test_mask in (split, (~split[0], ~split[1])) if split else ():
        y_pred[test_mask] = predict_with_reference_tree(
            x[mask], y[mask], x_test[test_mask], min_leaf, depth - 1
        )
    return y_pred


@pytest.mark.parametrize("depth", [1, 30])
def test_forest_predictions_match_reference_trees(examples, tiny_branches, depth):
    settings = ForestSettings(
        trees=2, min_leaf=4, features_per_split="all", max_depth=depth
    )
    forest = fit_forest(examples, ["a", "b"], ["zone"], "y", "id", settings)
    blocks, _, edges = trees._build_binned_blocks(
        examples, 600, forest.design, "y", ["id"], settings.max_bins
    )
    blocks, params = blocks.collect(), branches.Rules(edges, 4, 4, depth, settings.seed)
    x_test = np.array(
        [(r.a, r.b, r.zone == "1", r.zone == "2") for r in sorted(examples.collect())]
    )
    expected = 0
    for tree_id in range(2):
        bootstrap_samples = [
            np.column_stack([block[1].T, block[2]])[rows.repeat(weights)]
            for block in blocks
            for _, _, rows, weights in branches._iter_bootstrap_samples(
                params, {tree_id: [()]}, block
            )
        ]
        x, y = np.hsplit(np.vstack(bootstrap_samples), [4])
        assert 500 < len(y) < 700
        expected += predict_with_reference_tree(x, y.ravel(), x_test, 4, depth) / 2
    assert_rows_equal(
        forest.predict(examples, "p")["id", "p"], list(enumerate(expected.tolist()))
    )


def test_forest_fits_all_rows_of_large_input_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("MLlib was asked")
    )
    train_df = spark.range(12_000).selectExpr(
        "id", "id % 9 AS x", "string(id % 2) AS zone"
    )
    train_df = train_df.selectExpr("*", "int(x > 4 AND zone = '1') AS y")
    forest = fit_forest(train_df, ["x"], ["zone"], "y", "id", ForestSettings(trees=3))
    assert forest.fitted_rows == 12_000
    expected = [
        (8, "1", 1.0),
        (8, "0", 0.0),
        (4, "1", 0.0),
        (None, "1", None),
        (8, "new", None),
    ]
    test_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "x long, zone string"
    )
    assert_rows_equal(forest.predict(test_df, "p"), expected, tolerance=0)
    assert forest.predict(test_df.filter("x IS NULL"), "p").first().p is None


def test_repartitioning_and_reloading_preserve_forest(
    spark, examples, tiny_branches, monkeypatch, tmp_path
):
    def fit_model(df, settings):
        return fit_forest(df, ["a", "b"], ["zone"], "y", "id", settings)

    monkeypatch.setattr(trees, "_SHUFFLED_BYTES_PER_GROVE", 15_000)
    base_settings = ForestSettings(trees=4)
    store_settings = replace(base_settings, forest_store=f"{tmp_path}/store")
    baseline = fit_model(examples, base_settings)
    fit_model(examples.repartition(5), store_settings)
    monkeypatch.setattr(
        branches, "grow_trees", lambda *_: pytest.fail("a grove was grown twice")
    )
    fit_model(examples, store_settings).save(spark, f"{tmp_path}/saved")
    reloaded = TreeEnsemble.load(spark, f"{tmp_path}/saved")
    assert [subforest.trees for subforest in reloaded.groves] == [2, 2]
    assert_rows_equal(
        reloaded.predict(examples, "p"),
        baseline.predict(examples, "p").collect(),
        tolerance=0,
    )
    importances = baseline.feature_importance(spark).collect()
    assert_rows_equal(reloaded.feature_importance(spark), importances)
    assert sum(row.importance for row in importances) == pytest.approx(1, abs=0.001)


def test_subforests_share_passes_for_initial_splits(
    examples, tiny_branches, monkeypatch
):
    def fit_predict():
        forest = fit_forest(
            examples, ["a", "b"], ["zone"], "y", "id", ForestSettings(trees=3)
        )
        return forest.predict(examples, "p").collect()

    def spy_split(blocks, count, tree_ids, params):
        tree_batches.append(tree_ids)
        return original_split(blocks, count, tree_ids, params)

    expected = fit_predict()
    tree_batches = []
    original_split = branches.split_crowded
    monkeypatch.setattr(branches, "split_crowded", spy_split)
    monkeypatch.setattr(trees, "_SHUFFLED_BYTES_PER_GROVE", 1)
    monkeypatch.setattr(trees, "_GROVES_PER_PASS", 2)
    assert_rows_equal(fit_predict(), expected, tolerance=0)
    assert tree_batches == [[0, 1], [2]]
