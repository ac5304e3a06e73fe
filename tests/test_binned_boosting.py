"""Test gradient boosting on binned blocks for large inputs and for parity with MLlib."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from stockwright.models import boosting, trees
from stockwright.models.trees import BoostingSettings, TreeEnsemble, fit_boosting
from stockwright.operators import demand
from stockwright.session import create_small_dataframe
from tests.support import assert_rows_equal

FEATURE_COLUMNS = ["a", "b", "flag"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(3)
    a, b, flag = (rng.integers(0, high, 3000) for high in (20, 9, 2))
    y = a**2 + 40 * flag * np.sin(b) + rng.normal(0, 5, 3000)
    rows = zip(range(3000), a.tolist(), b.tolist(), flag.tolist(), y.tolist())
    return create_small_dataframe(
        spark, rows, "id long, a long, b long, flag long, y double"
    )


def test_boosting_fits_all_rows_of_large_input_without_mllib(spark, monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("MLlib was asked to fit")
    )
    train_df = spark.range(510_000).selectExpr(
        "id", "id % 8 AS x", "10 * (id % 8) AS y"
    )
    model = fit_boosting(train_df, ["x"], "y", ["id"], BoostingSettings(trees=2))
    assert model.fitted_rows == 510_000
    predictions_df = model.predict(train_df, "p").select("x", "p").distinct()
    assert_rows_equal(predictions_df, [(x, 10.0 * x) for x in range(8)])


def test_predictions_match_mllib_without_subsampling(
    spark, examples, monkeypatch, tmp_path
):
    settings = BoostingSettings(trees=6, rate=0.4, subsample=1.0)
    expected_df = fit_boosting(
        examples, FEATURE_COLUMNS, "y", ["id"], settings
    ).predict(examples, "p")
    monkeypatch.setattr(trees, "_MAX_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 4)
    fit_boosting(examples, FEATURE_COLUMNS, "y", ["id"], settings).save(
        spark, str(tmp_path)
    )
    actual_df = TreeEnsemble.load(spark, str(tmp_path)).predict(examples, "p")
    expected_by_id = dict(expected_df["id", "p"].collect())
    assert dict(actual_df["id", "p"].collect()) == pytest.approx(
        expected_by_id, abs=1e-6
    )
