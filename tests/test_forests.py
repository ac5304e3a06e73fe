"""Tests for random forests that exceed the sample size, heap or broadcast limits."""

from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrameWriter
from stockwright.models import trees as tree_models
from stockwright.models.trees import (
    ForestSettings,
    GrowthPlan,
    TreeEnsemble,
    sample_forest_rows,
)
from stockwright.operators import delays, freight
from stockwright.operators.partial_sums import aggregate_partial_sums
from stockwright.plans import delays as delay_plans
from stockwright.plans import delays_sql
from stockwright.plans import freight as freight_plans
from stockwright.sources import storage
from stockwright.sources.tables import read_input
from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_by_key,
    write_inputs,
)

SAMPLED_FOREST_SETTINGS = replace(delays.FOREST_SETTINGS, trees=8, max_rows=60)
RARE_CARRIERS = [f"Rare {i:02}" for i in range(20)]
GIGABYTE = 2**30


@pytest.fixture(scope="module")
def rare_levels(tmp_path_factory):
    """Write shipments with twenty extra carriers that each occur once, on long, congested hauls."""
    rows = odd_rows.tables()["shipments"]
    high_risk_values = {"distance_km": 9000, "congestion_index": 10.0, "delayed": 1}
    base_row = next(row for row in rows if None not in row.values()) | high_risk_values
    rare_rows = [
        base_row | {"shipment_id": f"A {name}", "carrier": name}
        for name in RARE_CARRIERS
    ]
    return write_inputs(tmp_path_factory.mktemp("rare"), shipments=rows + rare_rows)


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Redirect intermediate data to a per-test scratch directory."""
    monkeypatch.setattr(storage, "shared_folder", lambda spark: f"{tmp_path}/scratch")
    return tmp_path / "scratch"


@pytest.fixture
def columns_written(monkeypatch):
    """Record the column names of each Parquet write during the test."""
    columns_per_write = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        columns_per_write.append(writer._df.columns)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return columns_per_write


@pytest.fixture
def groves_grown(monkeypatch):
    """Record the seed of each sub-forest that MLlib fits during the test."""
    seeds = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, train_df):
        seeds.append(estimator.getSeed())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    return seeds


def test_sampled_forest_keeps_all_levels_and_bounds_tree_size(spark, rare_levels):
    shipments = delays.prepare_shipments(read_input(spark, rare_levels, "shipments"))
    history = delays.filter_labelled_shipments(shipments)
    forest = delays.fit_delay_forest(history, SAMPLED_FOREST_SETTINGS)
    assert set(forest.design.levels["carrier"]) == {
        row.carrier for row in history.collect()
    }
    assert (forest.design.rows, forest.fitted_rows) == (history.count(), 60)
    max_nodes = 2 * SAMPLED_FOREST_SETTINGS.max_rows // SAMPLED_FOREST_SETTINGS.min_leaf
    assert all(1 < subforest.nodes < max_nodes for subforest in forest.groves)


def test_unsampled_levels_do_not_affect_fitted_trees(spark, rare_levels, tmp_path):
    shipments = delays.prepare_shipments(read_input(spark, rare_levels, "shipments"))
    history = delays.filter_labelled_shipments(shipments)
    sample = sample_forest_rows(history, "shipment_id", SAMPLED_FOREST_SETTINGS)
    delays.fit_delay_forest(history, SAMPLED_FOREST_SETTINGS).save(spark, str(tmp_path))
    forest = TreeEnsemble.load(spark, str(tmp_path))
    baseline = delays.fit_delay_forest(sample, SAMPLED_FOREST_SETTINGS)
    assert len(forest.idle_terms) > 10 and not baseline.idle_terms
    assert_rows_equal(
        forest.predict(sample, "risk"), baseline.predict(sample, "risk").collect(), 0
    )
    used_features = forest.feature_importance(spark).filter("importance > 0")
    assert_rows_equal(
        used_features,
        baseline.feature_importance(spark).filter("importance > 0").collect(),
    )


@pytest.mark.parametrize("max_rows", [1, 60])
def test_sampling_does_not_restrict_scoring_or_watchlist(spark, rare_levels, max_rows):
    settings = replace(SAMPLED_FOREST_SETTINGS, max_rows=max_rows)
    scores = storage.materialize(
        delay_plans.score_shipments(spark, rare_levels, settings)
    )
    assert_matches_sql(
        scores.drop("delay_risk"), delays_sql.SCORABLE_SHIPMENTS, rare_levels
    )
    risks = sorted(
        (-row.delay_risk, row.shipment_id) for row in scores.collect() if row.scored
    )
    watchlist = (
        delay_plans.risk_watchlist(spark, rare_levels, settings)
        .orderBy("rank")
        .collect()
    )
    assert [(-row.delay_risk, row.shipment_id) for row in watchlist] == risks[:15]
    assert any(row.carrier in RARE_CARRIERS for row in watchlist)


def test_unsampled_levels_have_zero_feature_importance(spark, rare_levels):
    ranked = delay_plans.compute_delay_feature_importance(
        spark, rare_levels, SAMPLED_FOREST_SETTINGS
    )
    assert_matches_sql(
        ranked.select("feature"), delays_sql.FOREST_FEATURES, rare_levels
    )
    importances = {row.feature: row.importance for row in ranked.collect()}
    assert {importances[f"carrier_{name}"] for name in RARE_CARRIERS} == {0}
    assert sum(importances.values()) == pytest.approx(1, abs=0.001)


def test_level_coverage_reports_unsampled_levels(spark, rare_levels):
    coverage = delay_plans.delay_level_coverage(
        spark, rare_levels, SAMPLED_FOREST_SETTINGS
    )
    reference_sql = (
        f"SELECT * EXCLUDE (fitted_rows, status) FROM ({delays_sql.LEVEL_COVERAGE})"
    )
    assert_matches_sql(
        coverage.drop("fitted_rows", "status"), reference_sql, rare_levels
    )
    carriers = collect_by_key(coverage.filter("feature = 'carrier'"), "level")
    assert (
        sum(row.fitted_rows for row in carriers.values())
        == SAMPLED_FOREST_SETTINGS.max_rows
    )
    assert {carriers[name].status for name in RARE_CARRIERS} == {"thin"}
    assert min(carriers[name].fitted_rows for name in RARE_CARRIERS) == 0
    assert carriers["Unlabelled"].status == "unseen"


def test_batched_scoring_writes_full_rows_once(
    spark, odd_inputs, scratch, columns_written
):
    invoices = read_input(spark, odd_inputs, "freight")
    small_forest = freight.fit_freight_forest(
        freight.clean_invoices(invoices), ForestSettings(trees=5)
    )
    forest = replace(small_forest, groves=small_forest.groves * 4)
    expected = forest.predict(invoices, "cost").collect()
    assert columns_written == []

    batched_forest = replace(forest, wave_nodes=1)
    assert len(batched_forest.waves) == 20
    assert_rows_equal(batched_forest.predict(invoices, "cost"), expected, tolerance=0)
    first_write, *later_writes = columns_written
    assert "_row_0" in first_write and {tuple(columns) for columns in later_writes} == {
        ("_id", "_sum")
    }
    remaining_prefixes = sorted(
        folder.name.partition("-")[0] for folder in scratch.iterdir()
    )
    assert remaining_prefixes == ["sums", "table"]


def test_prediction_equals_mean_of_tree_predictions(spark, odd_inputs):
    history = freight.clean_invoices(read_input(spark, odd_inputs, "freight"))
    forest = freight.fit_freight_forest(history, ForestSettings(trees=11, wave_nodes=1))
    trees = [tree for subforest in forest.groves for tree in subforest.model().trees]
    encoded = forest.design.encode(forest.predict(history, "cost"))
    for cost, features in encoded.selectExpr("cost", forest.design.features()).take(15):
        expected = sum(tree.predict(Vectors.dense(features)) for tree in trees) / 11
        assert cost == pytest.approx(expected, rel=1e-14)


def test_node_budgets_do_not_affect_quotes(spark, odd_inputs, as_if_huge):
    def collect_quotes(max_nodes):
        settings = replace(
            freight.FOREST, trees=4, growing_nodes=max_nodes, wave_nodes=max_nodes
        )
        return freight_plans.model_freight(
            spark, odd_inputs, settings=settings
        ).collect()

    expected = collect_quotes(10**6)
    assert {row.RF_quote_inr is None for row in expected} == {True, False}
    assert_rows_equal(collect_quotes(1), expected)


def test_scoring_batches_are_packed_by_actual_node_count(spark, odd_inputs, tmp_path):
    history = freight.clean_invoices(read_input(spark, odd_inputs, "freight"))
    forest = freight.fit_freight_forest(history, ForestSettings(trees=1, wave_nodes=10))
    subforests = [
        replace(forest.groves[0], nodes=nodes) for nodes in (4, 6, 1, 25, 3, 3)
    ]
    batches = replace(forest, groves=subforests).waves
    assert [[subforest.nodes for subforest in batch] for batch in batches] == [
        [4, 6],
        [1],
        [25],
        [3, 3],
    ]
    forest.save(spark, str(tmp_path))
    loaded = TreeEnsemble.load(spark, str(tmp_path))
    assert (loaded.wave_nodes, loaded.fitted_rows) == (10, history.count())


def test_training_concurrency_is_independent_of_scoring_batch_size():
    def make_plan(heap_gb, cores, **budgets):
        return GrowthPlan.of(
            4_000_000, replace(freight.FOREST, **budgets), heap_gb * GIGABYTE, cores
        )

    assert (
        make_plan(64, 4000).concurrent_fits
        == make_plan(64, 4000, wave_nodes=1).concurrent_fits
        == 28
    )
    assert make_plan(64, 90).concurrent_fits == 10
    assert make_plan(64, 4000, growing_nodes=6_000_000).concurrent_fits == 3
    assert make_plan(1, 4000).concurrent_fits == 1
    assert make_plan(1, 8)[:2] == make_plan(64, 4000)[:2] == (9, 400)
    assert (
        make_plan(64, 8).shelved
        and not GrowthPlan.of(300, freight.FOREST, GIGABYTE, 8).shelved
    )


def test_resumed_fit_trains_only_missing_subforests(
    spark, odd_inputs, tmp_path, monkeypatch, groves_grown
):
    history = storage.materialize(
        freight.clean_invoices(read_input(spark, odd_inputs, "freight"))
    )
    base_settings = replace(freight.FOREST, trees=3)
    checkpoint_settings = replace(base_settings, forest_store=str(tmp_path))

    def failing_write_json(spark, path, value, original_write=tree_models.write_json):
        if path.endswith("grove-1.json"):
            raise OSError("a failure made up for the test")
        original_write(spark, path, value)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(tree_models, "write_json", failing_write_json)
        freight.fit_freight_forest(history, checkpoint_settings)
    groves_grown.clear()
    resumed = freight.fit_freight_forest(
        history.repartition(3), replace(checkpoint_settings, growing_nodes=1)
    )
    assert groves_grown == [base_settings.seed + (1 << 32)]
    baseline = freight.fit_freight_forest(history, base_settings)
    assert_rows_equal(
        resumed.predict(history, "cost"), baseline.predict(history, "cost").collect(), 0
    )
    assert_rows_equal(
        resumed.feature_importance(spark),
        baseline.feature_importance(spark).collect(),
        0,
    )


def test_stored_forest_is_not_reused_when_data_or_settings_change(
    spark, odd_inputs, tmp_path, groves_grown
):
    history = storage.materialize(
        freight.clean_invoices(read_input(spark, odd_inputs, "freight"))
    )
    settings = ForestSettings(trees=1, max_depth=2, forest_store=str(tmp_path))
    is_first = (history.shipment_id == history.first().shipment_id).cast("long")
    modified_history = history.withColumn(
        freight.COST_COLUMN, history[freight.COST_COLUMN] + is_first
    )
    freight.fit_freight_forest(history, settings)
    freight.fit_freight_forest(modified_history, settings)
    freight.fit_freight_forest(history, replace(settings, min_leaf=9))
    assert len(groves_grown) == len(list(tmp_path.iterdir())) == 3


def test_new_unlabelled_shipments_are_scored_without_retraining(
    spark, odd_inputs, tmp_path, groves_grown
):
    settings = replace(
        SAMPLED_FOREST_SETTINGS, trees=2, forest_store=f"{tmp_path}/forests"
    )
    initial_scores = delay_plans.score_shipments(spark, odd_inputs, settings).collect()
    rows = odd_rows.tables()["shipments"]
    unlabelled_rows = [
        row | {"shipment_id": f"new {n}", "delayed": None}
        for n, row in enumerate(rows[:50])
    ]
    updated_inputs = write_inputs(tmp_path / "later", shipments=unlabelled_rows + rows)
    groves_grown.clear()
    scores = storage.materialize(
        delay_plans.score_shipments(spark, updated_inputs, settings)
    )
    assert groves_grown == []
    assert_matches_sql(
        scores.drop("delay_risk"), delays_sql.SCORABLE_SHIPMENTS, updated_inputs
    )
    assert_rows_equal(
        scores.filter("shipment_id NOT LIKE 'new %'"), initial_scores, tolerance=0
    )


@pytest.mark.parametrize("count", [1, 3, 8])
def test_partial_sums_are_exact_with_bounded_intermediate_storage(
    spark, scratch, count
):
    def generate_partial_sums():
        for i in range(count):
            assert len(list(scratch.glob("sums-*"))) < 3
            yield spark.range(i, 10).selectExpr(
                "id", "0.1::DECIMAL(20, 5) AS x", "1 AS more"
            )

    totals = aggregate_partial_sums(
        generate_partial_sums(), "id", "x", parts_per_fold=3
    )
    assert_rows_equal(
        totals, [(key, Decimal("0.1") * min(key + 1, count)) for key in range(10)]
    )
    (folder,) = scratch.iterdir()
    assert pq.read_table(folder).column_names == ["id", "x"]
