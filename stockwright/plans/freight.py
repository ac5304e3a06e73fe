"""Freight cost modeling job and model reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwright.models import design
from stockwright.models.trees import Cases, ForestSettings
from stockwright.operators import evaluation, splits
from stockwright.operators import freight as costs
from stockwright.operators.freight import COST_COLUMN, FOREST
from stockwright.operators.skew import add_global_aggregates
from stockwright.session import run_concurrently
from stockwright.sources.storage import materialize
from stockwright.sources.tables import Results, publish_results, read_input

REGRESSION = "OLS multiple regression"
RANDOM_FOREST = "Random Forest"

_QUOTE_COLUMNS = (
    "lane",
    "distance_km",
    "weight_tonnes",
    "vehicle_type",
    "monsoon_flag",
    "OLS_quote_inr",
    "RF_quote_inr",
)


def build_freight_results(
    freight: DataFrame, lanes: DataFrame, settings: ForestSettings = FOREST
) -> Results:
    """Fit both models, compare them on held-out invoices, and quote every lane with each."""
    invoices = splits.train_test_split(costs.clean_invoices(freight), "shipment_id")
    train = materialize(invoices.filter("split = 'train'"))
    test = invoices.filter("split = 'test'")
    fit_tasks = lambda: costs.fit_freight_regression(
        train
    ), lambda: costs.fit_freight_forest(train, settings)
    ols_fit, forest = run_concurrently(freight.sparkSession, *fit_tasks)

    test_request = Cases(test.withColumnRenamed(COST_COLUMN, "actual"), "forest")
    lane_request = costs.build_lane_scoring_input(
        costs.quote_lanes(lanes, ols_fit.model)
    )
    test, quotes = forest.predict_together(test_request, lane_request)
    test = ols_fit.model.predict(test, "ols")
    summary = add_global_aggregates(
        costs.compute_ols_fit_stats(train, ols_fit),
        costs.compute_ols_diagnostics(train, ols_fit),
        tests="first(struct(*))",
    )
    prediction_columns = {REGRESSION: "ols", RANDOM_FOREST: "forest"}
    return {
        "Model_Comparison": evaluation.regression_metrics(test, prediction_columns),
        "OLS_Cost_Drivers": costs.summarize_ols_coefficients(
            freight.sparkSession, ols_fit
        ),
        "OLS_Summary": summary.selectExpr("* EXCEPT (tests)", "tests.*"),
        "Lane_Quotes": costs.to_forest_quotes(quotes).selectExpr(*_QUOTE_COLUMNS),
        "details/Test_Residuals": evaluation.residuals(
            test, "actual", "ols", "shipment_id"
        ),
    }


def model_freight(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = FOREST,
) -> DataFrame:
    """Publish the freight cost drivers, model reports and lane quotes, and return the quotes."""
    results = build_freight_results(
        read_input(spark, input_dir, "freight"),
        read_input(spark, input_dir, "lanes"),
        settings,
    )
    return publish_results(results, output_dir)["Lane_Quotes"]


def _load_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    return costs.clean_invoices(read_input(spark, input_dir, "freight"))


def train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign invoices to a reproducible random split, holding out 25% for testing."""
    return splits.train_test_split(
        _load_invoices(spark, input_dir).select("shipment_id"), "shipment_id"
    )


def align_design(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode new lanes to match the design matrix used to train the freight models."""
    design_spec = design.Design.fit(
        _load_invoices(spark, input_dir),
        costs.NUMERIC_FEATURES,
        costs.CATEGORICAL_FEATURES,
    )
    return design.align_design(
        read_input(spark, input_dir, "lanes"), design_spec, "lane"
    )


def ols_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each cost driver's OLS coefficient in rupees, with uncertainty estimates."""
    return costs.summarize_ols_coefficients(
        spark, costs.fit_freight_regression(_load_invoices(spark, input_dir))
    )


def ols_fit_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute OLS goodness-of-fit statistics on the invoices."""
    invoices = materialize(_load_invoices(spark, input_dir))
    return costs.compute_ols_fit_stats(invoices, costs.fit_freight_regression(invoices))


def ols_diagnostics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check OLS residual normality, residual independence and design matrix conditioning."""
    invoices = materialize(_load_invoices(spark, input_dir))
    return costs.compute_ols_diagnostics(
        invoices, costs.fit_freight_regression(invoices)
    )


def freight_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the OLS residual of each invoice to help detect overbilling."""
    invoices = materialize(_load_invoices(spark, input_dir))
    fitted = costs.fit_freight_regression(invoices).model.predict(invoices, "expected")
    return evaluation.residuals(fitted, COST_COLUMN, "expected", "shipment_id")


def _load_chronological_split(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    order_by = ["invoiced_at", "shipment_id"]
    invoices = materialize(
        splits.chronological_split(_load_invoices(spark, input_dir), order_by)
    )
    return invoices.filter("split = 'train'"), invoices.filter("split = 'test'")


def regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare OLS with a mean baseline on a chronological train/test split."""
    train, test = _load_chronological_split(spark, input_dir)
    test = (
        costs.fit_freight_regression(train)
        .model.predict(test, "ols")
        .filter("known_levels")
    )
    test = add_global_aggregates(
        test.withColumnRenamed(COST_COLUMN, "actual"), train, mean=f"avg({COST_COLUMN})"
    )
    return evaluation.regression_metrics(test, {"ols": "ols", "mean": "mean"})


def predict_invoice_costs(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Return the random forest prediction and train/test label for each invoice."""
    invoices = splits.train_test_split(_load_invoices(spark, input_dir), "shipment_id")
    forest = costs.fit_freight_forest(invoices.filter("split = 'train'"), settings)
    return forest.predict(invoices, "predicted").selectExpr(
        "shipment_id", "split", f"{COST_COLUMN} AS actual", "predicted"
    )


def lane_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lane's OLS quote, or a status explaining why it cannot be quoted."""
    model = costs.fit_freight_regression(_load_invoices(spark, input_dir)).model
    quotes = costs.quote_lanes(read_input(spark, input_dir, "lanes"), model)
    return quotes.select("lane", "status", "OLS_quote_inr")


def lane_quote_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quote lanes with OLS fitted on older invoices, calibrating 90% intervals on the newest."""
    train, test = _load_chronological_split(spark, input_dir)
    model = costs.fit_freight_regression(train).model
    lanes = read_input(spark, input_dir, "lanes")
    return costs.compute_quote_intervals(
        model.predict(lanes, "cost"), model.predict(test, "cost")
    )


def compute_forest_quote_intervals(
    spark: SparkSession, input_dir: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Return the same random forest quotes as ``model_freight``, with 90% prediction intervals."""
    invoices = splits.train_test_split(_load_invoices(spark, input_dir), "shipment_id")
    forest = costs.fit_freight_forest(invoices.filter("split = 'train'"), settings)
    lane_request = costs.build_lane_scoring_input(read_input(spark, input_dir, "lanes"))
    test_request = Cases(invoices.filter("split = 'test'"), "cost")
    return costs.compute_quote_intervals(
        *forest.predict_together(lane_request, test_request)
    )
