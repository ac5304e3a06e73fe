"""Shipment delay prediction job and model reports.

The ``settings`` argument configures the random forest, including its sample size (``max_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.linear import LinearModel
from stockwright.models.trees import Cases, ForestSettings
from stockwright.operators import delays, evaluation, splits
from stockwright.operators.delays import FOREST_SETTINGS
from stockwright.operators.explanations import compute_permutation_importance
from stockwright.session import run_concurrently
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Results, publish_results, read_input

LOGISTIC = "Logistic Regression"
RANDOM_FOREST = "Random Forest"


def _score_test_set(test_df: DataFrame, logistic: LinearModel) -> DataFrame:
    """Return each test row's label, logistic score and existing ``forest`` score.

    If the training set has only one class, no logistic model is fitted and both models predict
    that class.
    """
    scored = logistic.predict(
        test_df.fillna(0, "forest"), "logistic", unseen_as_first=True
    )
    return materialize(
        scored.selectExpr(
            "delayed AS label", "coalesce(logistic, forest) AS logistic", "forest"
        )
    )


def build_delay_results(
    raw_shipments: DataFrame, settings: ForestSettings = FOREST_SETTINGS
) -> Results:
    """Train both classifiers, compare them on the test set, explain them and score shipments."""
    spark = raw_shipments.sparkSession
    shipments = materialize(delays.prepare_shipments(raw_shipments))
    labelled_df = splits.stratified_split(
        delays.filter_labelled_shipments(shipments), "shipment_id", "delayed"
    )
    train_df = materialize(labelled_df.filter("split = 'train'"))
    test_df = labelled_df.filter("split = 'test'")
    logistic, forest = run_concurrently(
        spark,
        lambda: delays.fit_delay_logistic(train_df),
        lambda: delays.fit_delay_forest(train_df, settings),
    )

    # Every test row needs a score, so treat unseen categories as the first (reference) level.
    test_request = Cases(test_df, "forest", unseen_as_first=True)
    test_df, predictions = forest.predict_together(
        test_request, delays.build_shipment_scoring_input(shipments)
    )
    test_df = _score_test_set(test_df, logistic)
    scored = delays.to_delay_risks(predictions)
    scores_by_model = evaluation.model_comparison(
        test_df, {LOGISTIC: "logistic", RANDOM_FOREST: "forest"}, "score"
    )
    comparison = evaluation.classification_metrics(scores_by_model, "model").selectExpr(
        "model",
        f"{forest.design.rows}L AS train_rows",
        "cases AS test_rows",
        "* EXCEPT (model, cases)",
    )
    return {
        "Model_Comparison": comparison,
        "RF_Confusion_Matrix": evaluation.confusion_matrix(
            test_df.withColumnRenamed("forest", "score")
        ),
        "Logit_Odds_Ratios": delays.compute_odds_ratios(spark, logistic),
        "RF_Importance": forest.feature_importance(spark),
        "Risk_Watchlist": delays.build_risk_watchlist(scored),
        "details/Scored_Shipments": scored,
        "details/ROC_Curves": evaluation.roc_curve(scores_by_model, "model"),
        "details/Level_Coverage": delays.compute_level_coverage(
            shipments, train_df, settings
        ),
    }


def predict_delays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST_SETTINGS,
) -> DataFrame:
    """Publish both classifiers' results and the watchlist, and return the model comparison."""
    results = build_delay_results(read_input(spark, input_dir, "shipments"), settings)
    return publish_results(results, output_dir)["Model_Comparison"]


def _load_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    return delays.prepare_shipments(read_input(spark, input_dir, "shipments"))


def stratified_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split labelled shipments into 75% train and 25% test, stratified by ``delayed``."""
    labelled_df = delays.filter_labelled_shipments(
        _load_shipments(spark, input_dir)
    ).select("shipment_id", "delayed")
    return splits.stratified_split(labelled_df, "shipment_id", "delayed")


def delay_design(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize and encode shipment features using statistics from the labelled shipments."""
    return delays.encode_delay_features(_load_shipments(spark, input_dir))


def odds_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the logistic delay model and return each feature's odds ratio."""
    labelled_df = delays.filter_labelled_shipments(_load_shipments(spark, input_dir))
    return delays.compute_odds_ratios(spark, delays.fit_delay_logistic(labelled_df))


def score_shipments(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return the random forest's delay risk for every shipment, including those in transit."""
    scored = _fit_and_score_shipments(spark, input_dir, settings)
    return scored.select("shipment_id", "delayed", "scored", "delay_risk")


def risk_watchlist(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return the 15 shipments with the highest delay risk."""
    return delays.build_risk_watchlist(
        _fit_and_score_shipments(spark, input_dir, settings)
    )


def watchlist_reasons(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Return each feature's contribution to the delay risk of each watchlist shipment."""
    shipments = materialize(_load_shipments(spark, input_dir))
    labelled_df = delays.filter_labelled_shipments(shipments)
    return delays.explain_watchlist(
        delays.fit_delay_forest(labelled_df, settings), shipments, labelled_df
    )


def compute_delay_feature_importance(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Rank the delay features by random forest feature importance."""
    labelled_df = delays.filter_labelled_shipments(_load_shipments(spark, input_dir))
    return delays.fit_delay_forest(labelled_df, settings).feature_importance(spark)


def compute_delay_permutation_importance(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Rank the delay features by permutation importance on the test set."""
    labelled_df = delays.filter_labelled_shipments(_load_shipments(spark, input_dir))
    labelled_df = splits.stratified_split(labelled_df, "shipment_id", "delayed")
    train_df = labelled_df.filter("split = 'train'")
    test_df = labelled_df.filter("split = 'test'")
    forest = delays.fit_delay_forest(train_df, settings)
    return compute_permutation_importance(forest, test_df, "shipment_id", "delayed")


def delay_level_coverage(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST_SETTINGS
) -> DataFrame:
    """Report which weather and carrier levels are learned, rare or unseen (and so not scorable)."""
    shipments = materialize(_load_shipments(spark, input_dir))
    return delays.compute_level_coverage(
        shipments, delays.filter_labelled_shipments(shipments), settings
    )


def monitor_delay_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest the logistic model's delay predictions, refitting it before each quarter."""
    return delays.evaluate_model_by_quarter(read_input(spark, input_dir, "shipments"))


def _fit_and_score_shipments(
    spark: SparkSession, input_dir: str, settings: ForestSettings
) -> DataFrame:
    shipments = materialize(_load_shipments(spark, input_dir))
    forest = delays.fit_delay_forest(
        delays.filter_labelled_shipments(shipments), settings
    )
    return delays.score_shipments(forest, shipments)
